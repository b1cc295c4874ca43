-- uses: call_benchmark
SELECT * FROM call_benchmark WHERE ratio > 20 OR ratio < 0 OR max_ratio > 50 OR max_ratio < 0
