"""Rooms across runs: the current catalogue, its history and reports on both."""
