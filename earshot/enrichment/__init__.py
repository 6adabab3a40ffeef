"""Podcast metadata lookups by iTunes id, and parsing of the responses."""
