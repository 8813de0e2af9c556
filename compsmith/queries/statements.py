"""Reference DuckDB SQL that defines each query's expected result as simply as possible.

Each ``<name>.sql`` file next to the queries defines one relation over the stored tables. A
``-- uses: a, b`` line declares the other relations it depends on.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> list[str]:
    """Return the sorted names of all relations that have a SQL file."""
    return sorted(path.stem for path in Path(__file__).parent.glob("*/*.sql"))


def statement(name: str) -> str:
    """Build a self-contained SQL statement for the relation, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{relation} AS (\n{sql})"
        for relation, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    sql_by_name: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            sql_by_name |= _load_with_dependencies(dependency)
    return sql_by_name | {name: sql}
