"""Column-level building blocks: parsing, labels, rounded statistics."""
