"""Readers and writers: stored tables, raw dialogue file trees, split folders, training CSV, trainer logs."""
