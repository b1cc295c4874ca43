"""Idempotent end-to-end batch jobs that read stored inputs and persist their outputs."""
