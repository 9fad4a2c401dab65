"""Reusable scalar functions from ``Column`` to ``Column``."""
