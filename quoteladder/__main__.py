"""CLI entry point for ``python -m quoteladder`` and ``spark-submit``."""

from quoteladder.cli import main

main()
