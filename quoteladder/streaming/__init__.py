"""Structured Streaming jobs over file sources.

Quotes can arrive weeks late and must still be processed, so most jobs can't evict state with a
watermark. They keep their state in partitioned Parquet tables instead of the state store, and
each batch reads only the affected partitions.
"""
