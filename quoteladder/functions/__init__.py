"""Column expressions for text, dates, numbers and price ladders. All of them run in the JVM."""
