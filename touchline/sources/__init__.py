"""Readers and writers: input tables, match files, sheets, notes, topics and stored outputs."""
