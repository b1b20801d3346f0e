"""Data I/O: schema definitions, source tables, CSV extracts and stored results."""
