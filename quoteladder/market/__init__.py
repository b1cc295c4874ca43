"""Current market analytics: distributors, prices and stock levels for each part."""
