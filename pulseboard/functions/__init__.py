"""Column-level helpers: pure Spark expressions that stay inside whole-stage codegen."""
