"""Structured Streaming jobs: loading arriving capture files and merging
arriving snapshots, both restartable from a checkpoint."""
