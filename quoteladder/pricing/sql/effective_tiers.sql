-- uses: ladder_tiers
SELECT quote_id, quantity, price FROM ladder_tiers WHERE is_effective
