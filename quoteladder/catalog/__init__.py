"""Entity resolution for part numbers and manufacturer names."""
