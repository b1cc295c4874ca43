"""Data I/O: explicit schemas, monthly partitions, exports and crash-safe tables."""
