"""Atomic output writes and scratch space on shared storage."""
