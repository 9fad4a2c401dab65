"""Incremental jobs that read their input tables as file streams.

Each run processes the data that arrived since the previous run, updates the tables under ``output``
and exits, so it can be scheduled at any interval. Late data is never dropped, which rules out
watermarks; state is therefore kept in stored tables rather than in executor memory.
"""
