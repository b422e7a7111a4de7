"""Column-level helpers shared by the operators (rounding, time, symbols, JSON)."""
