"""Event planning queries on the catalogue: room availability and seating capacity."""
