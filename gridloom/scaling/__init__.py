"""Utilities that keep jobs parallel when keys are heavily skewed."""

# Maximum number of rows from one group that a single task should sort or hold in memory.
ROWS_PER_TASK = 200_000
