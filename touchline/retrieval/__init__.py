"""Retrieve context passages for each match from Markdown notes."""
