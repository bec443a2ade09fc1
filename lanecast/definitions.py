"""Reference implementations of the queries in DuckDB SQL, used to verify the Spark plans.

Each `sql/<name>.sql` next to the queries holds one SELECT, which favours a literal implementation
over speed. A `-- uses: a, b` directive declares the statements it depends on, and a
`-- replaces: a by b` directive substitutes `b` for `a` throughout those dependencies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_REPLACES = re.compile(r"^-- replaces: (\w+) by (\w+)$", re.MULTILINE)
_MACRO_PATTERN = re.compile(r"\{(\w+): ([^{}]+)\}")


def _round_half_even_sql(scale: int) -> str:
    scaled = f"(({{0}}) * {scale})"
    return (
        f"(CASE WHEN abs({scaled} - floor({scaled}) - 0.5) <= 1e-9 * {scale}"
        f" THEN floor({scaled}) + abs(floor({scaled}) % 2) ELSE round({scaled}) END / {scale})"
    )


# Shared SQL expressions, referenced in a statement as `{macro: argument}`.
_SQL_MACROS = {
    "time": (
        r"CASE WHEN regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')"
        " AND left({0}, 4) BETWEEN '1678' AND '2261'"
        " THEN try_strptime({0}, '%Y-%m-%d %H:%M:%S') END"
    ),
    "number": (
        r"CASE WHEN regexp_full_match({0}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
        " AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END"
    ),
    # The first non-null value ordered by line rank `r`, breaking ties by the smallest value.
    "first": "first({0} ORDER BY r, {0}) FILTER ({0} IS NOT NULL)",
    "filled": "if(isfinite({0}), {0}, coalesce(median({0}) FILTER (isfinite({0})) OVER (), 0))",
    "blend": "greatest(0, 0.5 * list_avg({0}[-28:]) + 0.3 * list_avg({0}[-7:]) + 0.2 * {0}[-7])",
    "tone": (
        "CASE WHEN {0} >= 66 - 1e-9 THEN 'High' WHEN {0} >= 38 - 1e-9 THEN 'Medium' ELSE 'Low' END"
    ),
    **{
        f"round{decimals}": _round_half_even_sql(10**decimals)
        for decimals in range(1, 5)
    },
}


def is_defined(name: str) -> bool:
    return name in _FILES


def get_query_sql(name: str) -> str:
    """Return self-contained SQL for the named query, over views named after the input tables."""
    return render_sql(_FILES[name].read_text(encoding="utf-8"))


def render_sql(statement: str) -> str:
    """Prepend the dependencies of `statement` as CTEs and expand all macros."""
    dependencies = dict(
        _resolve_dependencies(statement, dict(_REPLACES.findall(statement)))
    )
    if dependencies:
        ctes = ",\n".join(
            f"{name} AS (\n{cte_sql})" for name, cte_sql in dependencies.items()
        )
        statement = f"WITH {ctes}\nSELECT * FROM (\n{statement})"
    return _MACRO_PATTERN.sub(
        lambda match: _SQL_MACROS[match[1]].format(match[2]), statement
    )


def _resolve_dependencies(
    statement: str, overrides: Mapping[str, str]
) -> Iterator[tuple[str, str]]:
    for line in _USES.findall(statement):
        for name in line.split(", "):
            cte_sql = _FILES[overrides.get(name, name)].read_text(encoding="utf-8")
            yield from _resolve_dependencies(cte_sql, overrides)
            yield name, cte_sql
