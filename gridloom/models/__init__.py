"""Models fitted to stored results."""
