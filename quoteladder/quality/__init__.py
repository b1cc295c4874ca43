"""Data quality checks and screening reports for scraped quotes."""
