"""Column expressions for row-level business logic, using built-in Spark functions."""
