"""Column profiling and validation rule inference."""
