"""Column expressions for dates, money and text, using only built-in Spark functions (no UDFs)."""
