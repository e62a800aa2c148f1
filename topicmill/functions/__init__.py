"""Column expressions for text and vectors, and array helpers that run on executors."""
