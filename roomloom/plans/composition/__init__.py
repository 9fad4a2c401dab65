"""Combined rooms: component hierarchies of any depth and the rollups derived from them."""
