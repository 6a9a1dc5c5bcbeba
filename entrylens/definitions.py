"""Reference implementations of the exact queries in DuckDB SQL.

The statements are stored in the `sql` directory next to each query's code. They are written for clarity rather than
scale, and the tests compare the Spark jobs against them. A statement can declare dependencies in a `-- uses:` line,
or inline another statement in full with `${name}` to run it on different input.
"""

import re
from collections.abc import Iterator
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_sql_query(name: str) -> str:
    """Build a single query over the input tables, with the named statement and its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_render_sql(cte_name)})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _render_sql(name: str) -> str:
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: build_sql_query(match[1]),
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )


def _resolve_dependencies(name: str) -> Iterator[str]:
    for line in re.findall(
        r"^-- uses: (.*)$", _SQL_FILES[name].read_text(encoding="utf-8"), re.MULTILINE
    ):
        for dependency in line.split(", "):
            yield from _resolve_dependencies(dependency)
    yield name
