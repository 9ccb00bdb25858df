"""Structured Streaming jobs for the event topic. All jobs resume from their checkpoints."""
