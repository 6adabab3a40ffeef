"""Models fitted to the reviews and their metadata."""
