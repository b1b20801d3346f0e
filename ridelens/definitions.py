"""Reference SQL implementations of the jobs.

The queries favour clarity over performance and run on DuckDB against views named after the
operational tables. The test suite validates the Spark jobs against their results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path


def load_sql_definition(job: Callable) -> str | None:
    """Load ``<job>.sql`` from the job's directory with the common views, or ``None`` if missing."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        prepend_common_views(sql_path.read_text("utf-8"))
        if sql_path.is_file()
        else None
    )


def prepend_common_views(query: str) -> str:
    """Prepend the common views to ``query`` to make it self-contained."""
    views = (files("ridelens.operators") / "common_views.sql").read_text("utf-8")
    return f"{views}SELECT * FROM (\n{query})"
