"""Column expressions and per-group NumPy helpers."""
