"""Data quality reports on what a load would drop, duplicate or modify."""
