"""Price, stock and catalog trends over time.

Quotes are first reduced to one row per offer and round, or per offer and day. Window and array
sizes are therefore bounded by the number of rounds or days, regardless of scrape frequency.
"""
