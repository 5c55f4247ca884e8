"""Reusable transformations that operate on DataFrames rather than paths."""
