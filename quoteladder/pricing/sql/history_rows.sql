-- uses: reasonable_rows, latest_round
SELECT *, round = (FROM latest_round) AS is_current
FROM reasonable_rows
WHERE round >= (FROM latest_round) - 6
