"""Reference DuckDB queries that the tests use to verify each Spark job's output.

The queries live in a ``sql`` directory next to the jobs, each named after its result. They favour
clear correctness over performance. They may use the macros in ``functions.sql`` and the views
in ``relations.sql``, which this module inlines to make each query self-contained.
"""

import re
from functools import cache
from pathlib import Path

MODULE_DIR = Path(__file__).parent


@cache
def statement_files() -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {path.stem: path for path in sorted(MODULE_DIR.parent.glob("*/sql/*.sql"))}


def load_statement(name: str) -> str:
    """Load a statement as standalone SQL. It expects views named after the data directory's tables."""
    return build_standalone_sql(statement_files()[name].read_text(encoding="utf-8"))


def build_standalone_sql(sql: str) -> str:
    """Prepend the shared views that the statement depends on as CTEs, and expand the shared macros."""
    ctes: list[str] = []
    for name, body in reversed(
        _load_definitions("relations.sql", r"VIEW (\w+)").items()
    ):
        if any(re.search(rf"\b{name}\b", text) for text in [sql, *ctes]):
            ctes.insert(0, f"{name} AS MATERIALIZED ({body})")
    if ctes:
        sql = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})"

    macros = _load_definitions("functions.sql", r"MACRO (\w+)\(arg\)")
    macro_pattern = re.compile(rf"\b({'|'.join(macros)})\(([^()]+)\)")
    while macro_pattern.search(sql):
        sql = macro_pattern.sub(
            lambda match: "(" + re.sub(r"\barg\b", match[2], macros[match[1]]) + ")",
            sql,
        )
    return sql


@cache
def _load_definitions(file_name: str, heading: str) -> dict[str, str]:
    text = (MODULE_DIR / file_name).read_text(encoding="utf-8")
    return dict(re.findall(rf"CREATE {heading} AS\s(.*?);\n", text, re.S))
