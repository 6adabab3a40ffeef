"""Build, incrementally update and export the star schema."""
