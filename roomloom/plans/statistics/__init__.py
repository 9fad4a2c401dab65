"""Sketch-based approximate feed statistics and models trained on the catalogue."""
