"""Stage tables with user-defined Spark SQL templates.

``{schema}.Name`` references a raw table (case-insensitive, as in SQL) and ``{dwh_date}`` is replaced with
the run date. Escape other braces by doubling them. The result must have a ``dwh_date`` column.
"""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from hooplake.errors import InvalidDefinitionError
from hooplake.functions.dates import RUN_DATE, parse_run_date

TABLE_REFERENCE_PATTERN = re.compile(r"\{schema\}\.(`?)(?P<name>\w+)\1")


def extract_source_tables(template: str) -> tuple[str, ...]:
    """Return the distinct table names referenced by a template, preserving their case."""
    names = tuple(
        dict.fromkeys(
            match["name"] for match in TABLE_REFERENCE_PATTERN.finditer(template)
        )
    )
    if not names:
        raise InvalidDefinitionError("the template reads no table as {schema}.Name")
    return names


def run_template(
    template: str, run_date: date | str, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Render and run a SQL template. The run date is validated first to prevent SQL injection."""
    day = parse_run_date(run_date)
    query = TABLE_REFERENCE_PATTERN.sub(r"{table_\g<name>}", template).replace(
        "{dwh_date}", day.isoformat()
    )
    tables = {
        f"table_{name}": sources[name] for name in extract_source_tables(template)
    }
    try:
        df = next(iter(tables.values())).sparkSession.sql(query, **tables)
    except (KeyError, IndexError, ValueError) as error:
        raise InvalidDefinitionError(
            f"the template has an unknown placeholder or a stray brace: {error}"
        ) from error
    if RUN_DATE not in df.columns:
        raise InvalidDefinitionError(f"the template does not select {RUN_DATE}")
    return df.withColumn(RUN_DATE, df[RUN_DATE].cast("date"))


def resolve_identifier(name: str, candidates: Collection[str]) -> str | None:
    """Return the exact match for ``name``, falling back to a case-insensitive match or ``None``."""
    return (
        name
        if name in candidates
        else next((c for c in candidates if c.lower() == name.lower()), None)
    )


@dataclass(frozen=True)
class SqlEntity:
    """A user-defined entity, staged from the raw tables by a SQL template and merged on ``key``."""

    name: str
    key: str
    template: str

    @property
    def sources(self) -> tuple[str, ...]:
        """Names of the raw source tables."""
        return extract_source_tables(self.template)

    @property
    def recipe(self) -> str:
        """A fingerprint that changes whenever the staging logic changes."""
        return self.template

    def stage_day(self, day: date, raw: Mapping[str, DataFrame]) -> DataFrame:
        """Return the staged rows for one run date from the raw tables named in :attr:`sources`."""
        return run_template(self.template, day, raw)
