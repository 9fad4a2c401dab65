"""Uploaded hotel content: parse the files, then embed their text."""
