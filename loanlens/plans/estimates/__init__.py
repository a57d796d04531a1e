"""Low-cost, sketch-based estimates for exploring very large tables."""
