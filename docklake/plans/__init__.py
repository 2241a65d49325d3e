"""Warehouse models, defined as lazy DataFrame transformations. This package does not write data."""
