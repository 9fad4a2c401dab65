"""Domain-agnostic ``DataFrame`` transformations."""
