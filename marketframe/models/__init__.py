"""Transformation layer: staging views over the three stored tables, and four marts built on them."""
