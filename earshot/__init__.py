"""Earshot: a podcast-review warehouse and its analytics, written as Spark jobs."""
