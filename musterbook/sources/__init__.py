"""Storage I/O for CSV feeds, published layers and scratch tables."""
