"""Operational performance: reliability, running times, crowding and fleet utilization."""
