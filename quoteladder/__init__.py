"""Price-quantity analytics on the tiered quotes of component distributors."""

__version__ = "0.1.0"
