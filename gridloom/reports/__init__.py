"""Read-only checks for folders, staged batches and the warehouse."""
