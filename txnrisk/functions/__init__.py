"""Column-expression helpers and row-local feature expressions."""
