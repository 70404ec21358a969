"""Column expressions for names, dates, amounts and CSV fields, all built from Spark functions."""
