"""Data I/O: schemas, landing files, geometry encodings and warehouse tables."""
