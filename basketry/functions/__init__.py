"""Column-level business rules built from Spark's own expressions."""
