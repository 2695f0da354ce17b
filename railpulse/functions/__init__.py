"""Column-level helpers built from Spark's built-in expressions (one vectorized pandas UDF for Unicode
normalization, which Spark has no built-in for)."""
