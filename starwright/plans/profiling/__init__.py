"""Data profiling: column statistics and structure inferred from table values."""
