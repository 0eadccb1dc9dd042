"""Column-expression helpers. Everything here builds native Spark expressions."""
