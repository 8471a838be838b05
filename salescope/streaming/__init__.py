"""Streaming jobs over landing files of raw sale rows."""
