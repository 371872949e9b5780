"""Incremental updates to stored tables from edits, restatements and new loads."""
