"""Ridership, punctuality and service analytics for bus networks, on Apache Spark."""

from ridelens.config import Rules, Scope
from ridelens.session import build_session
from ridelens.sources.tables import Tables

__all__ = ["Rules", "Scope", "Tables", "build_session"]
