"""Demand analytics: click totals, part samples and product categories."""
