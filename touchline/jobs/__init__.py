"""Batch jobs that read and write stored tables. All jobs except publishing are idempotent."""
