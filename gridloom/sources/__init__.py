"""Data sources: folders of result files, archived result files, and Parquet tables."""
