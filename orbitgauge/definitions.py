"""Reference SQL, in the DuckDB dialect, that defines each job's expected output from the input tables.

Each query is stored in a ``sql`` directory next to its job and is written for clarity, not scale. Tests
validate the Spark jobs against these queries. A query declares its dependencies in a ``-- uses:`` line.
"""

import re
from importlib.resources import files

_SQL_DIRS = (files("orbitgauge.plans") / "sql", files("orbitgauge.streaming") / "sql")
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def list_definition_names() -> list[str]:
    return sorted(
        entry.name.removesuffix(".sql")
        for sql_dir in _SQL_DIRS
        for entry in sql_dir.iterdir()
    )


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for the named definition, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    paths = [
        path for sql_dir in _SQL_DIRS if (path := sql_dir / f"{name}.sql").is_file()
    ]
    if not paths:
        raise KeyError(f"No SQL definition is named {name!r}")
    sql = paths[0].read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            ctes |= _resolve_dependencies(dependency)
    return ctes | {name: sql}
