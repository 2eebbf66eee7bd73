"""Column expressions that use only Spark built-ins and work in both batch and streaming queries."""
