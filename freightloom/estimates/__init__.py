"""Approximations with known error bounds, for queries too expensive to compute exactly."""
