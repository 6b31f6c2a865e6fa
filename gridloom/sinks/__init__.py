"""Text output: combined CSV exports and folders of individually named files."""
