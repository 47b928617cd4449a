"""A card-transaction warehouse with fraud detection, built on PySpark."""
