"""Structured Streaming jobs: each reads newly landed data, keeps its progress in a checkpoint folder
and can be stopped and restarted without losing or repeating input."""
