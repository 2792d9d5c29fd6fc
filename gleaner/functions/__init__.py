"""Column functions: built-in Spark expressions that run inside whole-stage codegen."""
