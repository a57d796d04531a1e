"""DuckDB reference SQL for independently verifying the results of the Spark queries.

``NAME.sql`` is stored next to the code for query ``NAME`` and reads the snapshot tables as views.
It favours a direct implementation of the definition over performance. A file can read the results
of other files by declaring them as dependencies, e.g. ``-- uses: clean_loans, clean_customers``.
It can also call these macros on a column: ``present`` (null if missing), ``as_number``,
``as_integer`` and ``first_digits_of``.
"""

import re
from functools import cache
from pathlib import Path

from loanlens.functions.values import MISSING_MARKERS

_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in ("", *MISSING_MARKERS))
_NULL_IF_MISSING_SQL = (
    f"(CASE WHEN {{0}}::VARCHAR NOT IN ({_MISSING_MARKERS_SQL}) THEN {{0}} END)"
)
_NUMBER_PATTERN = r"^[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?)))[[:space:]]*$"
_INTEGER_PATTERN = r"^[[:space:]]*([+-]?\d+)[[:space:]]*$"

_MACROS = {
    "present": _NULL_IF_MISSING_SQL,
    "as_number": f"TRY_CAST(regexp_extract({{0}}, '{_NUMBER_PATTERN}', 1) AS DOUBLE)",
    "as_integer": f"TRY_CAST(regexp_extract({{0}}, '{_INTEGER_PATTERN}', 1) AS BIGINT)",
    "first_digits_of": f"TRY_CAST(regexp_extract({_NULL_IF_MISSING_SQL}, '[0-9]+') AS DOUBLE)",
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_MACROS)})\(([\w.]+)\)")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_COMMENT_PATTERN = re.compile(r"^\s*--.*\n", re.MULTILINE)


@cache
def _load_sql_sources() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a SQL file's transitive dependencies in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_sources()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )


def has_duckdb_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Approximate and model-based queries do not."""
    return name in _load_sql_sources()


def build_duckdb_sql(name: str) -> str:
    """Build a self-contained DuckDB statement that returns the same rows as the Spark query."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_COMMENT_PATTERN.sub('', _load_sql_sources()[cte_name])})"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    expanded_ctes = _MACRO_CALL_PATTERN.sub(
        lambda match: _MACROS[match[1]].format(match[2]), ctes
    )
    return f"WITH {expanded_ctes}\nSELECT * FROM {name}"
