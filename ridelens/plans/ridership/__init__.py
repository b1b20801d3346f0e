"""Ridership by rider type, time and location, and its relationship to service levels."""
