"""Reference SQL for validating query results with DuckDB.

Each package stores its statements in its ``sql`` folder. They run against a dataset's tables,
each registered under its own name. ``{{package/name}}`` includes another file, and
``{{package/name source}}`` also substitutes that file's ``{{source}}`` placeholder.
"""

import re
from importlib.resources import files


def load_expected_sql(package: str, name: str, source: str | None = None) -> str:
    """Load ``waybill/<package>/sql/<name>.sql`` and recursively expand its includes."""
    sql = (files("waybill") / package / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    if source:
        sql = sql.replace("{{source}}", source)
    return re.sub(
        r"\{\{(\w+)/(\w+)(?: (\w+))?\}\}",
        lambda match: load_expected_sql(*match.groups()),
        sql,
    )
