"""Column expressions that use only Spark built-in functions, so they support code generation."""
