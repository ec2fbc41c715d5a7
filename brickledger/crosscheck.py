"""Reference implementations of the queries in plain DuckDB SQL.

Each statement has its own file in a ``sql`` directory next to the queries, and runs against views
named after the tables in a data directory. They are written for clarity, not for scale, and the
tests compare every query with its reference SQL. A statement may select from another by name.
"""

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("plans", "jobs", "streaming")


def expected_sql(name: str) -> str:
    """Return self-contained reference SQL for ``name``, with its dependencies included as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_load_sql_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in _PACKAGES
        for path in (files("brickledger") / package / "sql").iterdir()
    }


def _resolve_dependencies(name: str) -> list[str]:
    referenced_tables = re.findall(
        r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_statements()[name]
    )
    direct_deps = [
        table for table in referenced_tables if table in _load_sql_statements()
    ]
    all_deps = [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))
