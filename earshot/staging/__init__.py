"""Extract source tables to files and bulk load those files into staging tables."""
