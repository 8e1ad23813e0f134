"""Column -> Column building blocks: missing-value tokens, number and date
parsing, and great-circle distance. All are built-in Spark expressions, so they
run inside whole-stage code generation."""
