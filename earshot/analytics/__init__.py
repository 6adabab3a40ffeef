"""Analytical queries over the star schema."""
