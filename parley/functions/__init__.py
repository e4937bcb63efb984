"""Column expressions. Everything here is a native Spark expression, so it stays inside whole-stage codegen."""
