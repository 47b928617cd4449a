"""DataFrame building blocks: merges, constraints, skew-safe joins and windows, graphs."""
