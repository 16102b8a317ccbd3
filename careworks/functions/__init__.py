"""Column-level helpers: each takes and returns a Column, so Catalyst sees them."""
