-- uses: answered_numbers
SELECT asked AS a, answered AS b FROM answered_numbers WHERE asked <> answered
UNION
SELECT answered, asked FROM answered_numbers WHERE asked <> answered
