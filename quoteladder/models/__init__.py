"""Models that predict missing prices, part categories and next-round prices.

All models are fitted on the full history with Spark aggregations or MLlib. The value being
predicted is always withheld to avoid target leakage.
"""
