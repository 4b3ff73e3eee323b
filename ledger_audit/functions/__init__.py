"""Column expressions for dates, text, labels and links, using only built-in Spark functions (no UDFs)."""
