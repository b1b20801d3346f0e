"""Data quality audits for source tables and on-board equipment."""
