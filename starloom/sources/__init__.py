"""Storage layer: feed schemas, CSV files, table stores and scratch space."""
