"""Column expressions; each compiles to built-in Spark expressions."""
