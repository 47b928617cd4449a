"""Storage layer: the warehouse, input datasets and the shared scratch folder."""
