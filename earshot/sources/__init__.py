"""Readers and line formats for source tables and staging files."""
