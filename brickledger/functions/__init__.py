"""Column expressions. Each takes and returns a ``Column`` without triggering a Spark job."""
