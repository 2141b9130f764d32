"""Access to the reference SQL that specifies each job's expected output."""

import inspect
from collections.abc import Callable
from pathlib import Path


def load_specification_sql(job: Callable) -> str | None:
    """Return the DuckDB query in ``<job name>.sql`` next to the job's module, or None if it has no SQL equivalent.

    The query reads the staging tables as views. It favors clarity over performance and
    omits surrogate keys, whose values are arbitrary.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
