"""Column expressions. All are built-in Spark functions, usable in batch and streaming plans."""
