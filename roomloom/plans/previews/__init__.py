"""Previews that run individual export steps on full feeds to trace where a value changed."""
