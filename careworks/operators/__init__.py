"""Table-level building blocks shared by the warehouse layers."""
