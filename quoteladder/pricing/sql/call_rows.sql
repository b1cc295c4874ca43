-- uses: worldwide_calls
SELECT * FROM worldwide_calls WHERE region IN ('Americas', 'Unspecified')
