"""The production layer: each run date is merged by key, and merges never delete a key."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hooplake.errors import InvalidDefinitionError, MissingColumnsError, Refusal
from hooplake.functions.dates import RUN_DATE, parse_run_date
from hooplake.operators.merge import QUARANTINE_FLAG, MergeCounts, plan_merge
from hooplake.operators.shapes import align_to_schema
from hooplake.plans.layers import QUARANTINE
from hooplake.session import run_concurrently, uses_concurrent_writers
from hooplake.sources.scratch import observe_metrics, create_work_folder
from hooplake.sources.warehouse import Table, Version, UncommittedWrite


@dataclass(frozen=True)
class MergeReport:
    """The result of a merge into one table; ``outcome`` is ``created``, ``merged`` or ``refused``."""

    table: str
    run_dates: list[date]
    outcome: str
    counts: MergeCounts

    def __str__(self) -> str:
        counts = ", ".join(
            f"{name}={value}" for name, value in asdict(self.counts).items()
        )
        return f"{' '.join(map(str, self.run_dates))} {self.table} {self.outcome}: {counts}"


class AmbiguousMergeError(Refusal):
    """Raised when a strict merge finds multiple staged rows for a key that exists in the target."""

    def __init__(self, report: MergeReport):
        super().__init__(f"stored keys are staged several times; {report}")
        self.report = report


def get_quarantine_table(table: Table) -> Table:
    """Return the table that holds the rejected rows of ``table``, partitioned by run date."""
    return table.warehouse.table(f"{QUARANTINE}.{table.namespace}_{table.name}")


def merge_run_date(
    run_date: date | str,
    source_df: DataFrame,
    target: Table,
    key: str,
    strict: bool = False,
    origin: str | None = None,
) -> MergeReport:
    """Merge the staged rows for one run date into ``target`` on the column ``key``.

    If the target does not exist, it is created from the rows unchanged. Otherwise columns are matched
    by name and the rules of :mod:`hooplake.operators.merge` apply: rows with ambiguous keys are
    quarantined or, if ``strict``, the whole merge is rejected. The target is committed atomically
    in the last step.
    """
    return merge_run_dates([run_date], source_df, target, key, strict, origin)


def merge_run_dates(
    run_dates: Sequence[date | str],
    source_df: DataFrame,
    target: Table,
    key: str,
    strict: bool = False,
    origin: str | None = None,
) -> MergeReport:
    """Merge up to a month of run dates with a single table rewrite instead of one per date.

    The target and its quarantine match the result of :func:`merge_run_date` for each date, oldest first.
    However, this is a single merge: if ``strict`` rejects it, none of the dates is committed.
    """
    days = sorted(set(map(parse_run_date, run_dates)))
    base = target.current()
    staged_df = align_to_target_schema(
        source_df.filter(F.col(RUN_DATE).isin(days)),
        key,
        base.schema if base else source_df.schema,
    )
    if base is None and len(days) == 1:
        rows, observation = observe_metrics(
            staged_df, staged_rows=F.count("*"), inserted_rows=F.count("*")
        )
        target.publish(target.prepare(None, add=rows, run_dates=days, origin=origin))
        return MergeReport(str(target), days, "created", MergeCounts(**observation.get))

    with create_work_folder(target.spark) as folder:
        plan = plan_merge(
            target.read(base) if base else None, staged_df, key, folder, days
        )
        if strict and plan.counts.ambiguous_keys:
            raise AmbiguousMergeError(
                MergeReport(str(target), days, "refused", plan.counts)
            )
        rows, ambiguous_rows = plan.rows, plan.ambiguous_rows
        # Write both tables in one pass, unless tasks would have to sort every row by its output folder.
        if ambiguous_rows is not None and uses_concurrent_writers(
            plan.all_rows.sparkSession
        ):
            written_dates = {*days, *plan.rewritten_dates}
            rows, ambiguous_rows = target.write_split(
                plan.all_rows,
                QUARANTINE_FLAG,
                get_quarantine_table(target),
                written_dates,
            )
        writes = [
            partial(
                target.prepare,
                base,
                add=rows,
                drop=plan.rewritten_dates,
                run_dates=days,
                origin=origin,
            ),
            partial(
                _prepare_quarantine,
                target,
                base.number + 1 if base else 1,
                days,
                ambiguous_rows,
            ),
        ]
        target_version, quarantine_version = run_concurrently(target.spark, writes)
    if quarantine_version:
        get_quarantine_table(target).publish(quarantine_version)
    target.publish(target_version)
    return MergeReport(str(target), days, "merged" if base else "created", plan.counts)


def find_rollback_version(target: Table) -> Version | None:
    """Return the version preceding the table's latest merge and any reruns of it."""
    latest_run_dates = target.require().run_dates
    return next(
        (
            version
            for version in target.lineage()
            if version.run_dates != latest_run_dates
        ),
        None,
    )


def rollback_last_run(target: Table, several_dates: bool = False) -> list[date]:
    """Roll back the latest merge in a table and its quarantine, and return the reverted run dates.

    Reruns of that merge and any later quarantine recovery are also reverted. A merge covering multiple
    run dates is reverted only if ``several_dates`` is set. No data is read or copied. Each further call
    rolls back one more merge, until the table is empty.
    """
    current = target.require()
    if len(current.run_dates) > 1 and not several_dates:
        raise Refusal(
            f"{target} took {', '.join(map(str, current.run_dates))} in one merge; undo all or none of them"
        )
    if current.run_dates:
        previous = find_rollback_version(target)
        quarantine = get_quarantine_table(target)
        restored = target.prepare_restore(current, previous)
        # Restore the quarantine first, so a retry after a failure between commits completes the same rollback.
        if quarantine_version := quarantine.current():
            matching = (
                version
                for version in quarantine.lineage()
                if previous and _get_target_version(version) <= previous.number
            )
            quarantine.publish(
                quarantine.prepare_restore(quarantine_version, next(matching, None))
            )
        target.publish(restored)
    return current.run_dates


def _get_target_version(quarantine_version: Version) -> int:
    """Return the target table's version number recorded in a quarantine version's origin."""
    return int((quarantine_version.origin or "@0").rpartition("@")[2])


def align_to_target_schema(
    staged_df: DataFrame, key: str, schema: StructType
) -> DataFrame:
    """Align staged rows to the target schema. A key type mismatch is rejected because no keys would match."""
    key_types = [
        column.dataType.simpleString()
        for column in [*staged_df.schema, *schema]
        if column.name.lower() == key.lower()
    ]
    if len(key_types) < 2:
        raise MissingColumnsError(
            f"the key column {key} must be in both the source and the table"
        )
    if key_types[0] != key_types[1]:
        raise InvalidDefinitionError(
            f"the key {key} is staged as {key_types[0]} but stored as {key_types[1]}"
        )
    return align_to_schema(staged_df, schema)


def _prepare_quarantine(
    target: Table,
    merged_as: int,
    days: Sequence[date],
    rows: DataFrame | UncommittedWrite | None,
) -> Version | None:
    """Prepare an overwrite of the quarantine partitions for ``days``, so reruns do not duplicate rows."""
    quarantine = get_quarantine_table(target)
    base = quarantine.current()
    if rows is None and not (base and base.folders_of(days)):
        return None
    return quarantine.prepare(
        base, add=rows, drop=days, run_dates=days, origin=f"{target}@{merged_as}"
    )
