"""CLI subcommand handlers. Each handler's docstring is used as its help text."""

import tomllib
from argparse import Namespace
from dataclasses import replace

from pyspark.sql import SparkSession

from hooplake.audits.versions import diff_table_versions
from hooplake.errors import InvalidDefinitionError
from hooplake.functions.dates import RUN_DATE
from hooplake.jobs import all_jobs, parameters, get_job_description
from hooplake.plans import catalog_layers
from hooplake.plans.archive import archive_exports, append_to_landing_log
from hooplake.plans.catalog import copy_to_catalog, merge_into_catalog
from hooplake.plans.current import CurrentSnapshot
from hooplake.plans.entities import ENTITIES
from hooplake.plans.layers import PROD, RAW, STAGING
from hooplake.plans.maintenance import (
    compact,
    recover_quarantined,
    find_unreferenced_folders,
)
from hooplake.plans.pipeline import Pipeline
from hooplake.plans.production import (
    find_rollback_version,
    merge_run_date,
    rollback_last_run,
)
from hooplake.plans.raw import load_raw
from hooplake.plans.staging import stage_entity, stage_with_sql
from hooplake.session import build_session
from hooplake.sources.history import read_table
from hooplake.sources.landing import LENIENT_CSV, STANDARD_CSV, Landing
from hooplake.sources.records import land_records
from hooplake.sources.warehouse import Table, Warehouse
from hooplake.streaming.runner import TriggerConfig


def _spark(args: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        f"hooplake {args.command}", dict(args.conf)
    )


def _build_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_spark(args), args.warehouse)


def _table(args: Namespace) -> Table:
    return _build_warehouse(args).table(args.table)


def _build_landing(args: Namespace) -> Landing:
    return Landing(
        _spark(args), args.landing, STANDARD_CSV if args.standard_csv else LENIENT_CSV
    )


def _build_pipeline(args: Namespace) -> Pipeline:
    try:
        settings = tomllib.loads(args.pipeline.read_text()) if args.pipeline else {}
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise InvalidDefinitionError(
            f"{args.pipeline} cannot be read: {error}"
        ) from error
    pipeline = Pipeline.from_settings(settings)
    return replace(pipeline, strict=True) if args.strict else pipeline


def run(args: Namespace) -> None:
    """Process one run date through the raw, staging and production layers."""
    for report in _build_pipeline(args).run(
        args.run_date, _build_landing(args), _build_warehouse(args), args.resume
    ):
        print(report)


def run_catalog(args: Namespace) -> None:
    """Process one run date through the raw, staging and production tables in the Spark catalog."""
    spark = _spark(args)
    pipeline = _build_pipeline(args)
    raw_layer, staging, production = (
        args.prefix + layer for layer in (RAW, STAGING, PROD)
    )
    catalog_layers.load_raw_tables(
        args.run_date, _build_landing(args), raw_layer, pipeline.exports
    )
    catalog_layers.stage_tables(
        spark, args.run_date, raw_layer, staging, pipeline.entities
    )
    reports = catalog_layers.merge_tables(
        spark, args.run_date, staging, production, pipeline.entities, pipeline.strict
    )
    print(*reports, sep="\n")


def backfill(args: Namespace) -> None:
    """Load every complete day in a date range, oldest first."""
    report = _build_pipeline(args).backfill(
        args.first, args.last, _build_landing(args), _build_warehouse(args)
    )
    for day in sorted([*report.loaded, *report.skipped]):
        print(
            day,
            f"skipped: {report.skipped[day]}" if day in report.skipped else "loaded",
        )


def raw(args: Namespace) -> None:
    """Load one landed CSV file as a raw table."""
    target = _build_warehouse(args).table(args.target or f"{RAW}.{args.export}")
    load_raw(args.run_date, args.export, _build_landing(args), target)


def stage(args: Namespace) -> None:
    """Stage one built-in entity, by default from its raw table into its staging table."""
    entity = replace(
        next(entity for entity in ENTITIES if entity.name == args.entity),
        key_bits=args.key_bits,
    )
    warehouse = _build_warehouse(args)
    source_df = warehouse.table(args.source or f"{RAW}.{entity.export.name}").read_run(
        args.run_date
    )
    stage_entity(
        entity,
        args.run_date,
        source_df,
        warehouse.table(args.target or f"{STAGING}.{entity.name}"),
    )


def stage_sql(args: Namespace) -> None:
    """Stage raw tables with a SQL template, using --warehouse if given and the Spark catalog otherwise."""
    namespace = args.source_namespace
    lenient = args.lenient_casts
    if args.warehouse:
        stage_with_sql(
            args.query,
            args.run_date,
            namespace,
            _build_warehouse(args).table(args.target),
            lenient,
        )
    else:
        catalog_layers.stage_table_with_sql(
            _spark(args), args.query, args.run_date, namespace, args.target, lenient
        )


def merge(args: Namespace) -> None:
    """Merge one staging table into a production table by key."""
    warehouse = _build_warehouse(args)
    source_df = warehouse.table(args.source).read_run(args.run_date)
    target = warehouse.table(args.target)
    print(merge_run_date(args.run_date, source_df, target, args.key, args.strict))


def merge_catalog(args: Namespace) -> None:
    """Merge one staging table into a Spark catalog table whose format supports MERGE."""
    source_df = _build_warehouse(args).table(args.source).read_run(args.run_date)
    print(
        merge_into_catalog(args.run_date, source_df, args.target, args.key, args.format)
    )


def archive(args: Namespace) -> None:
    """Append landed files to the history tables and landing log in a data directory."""
    landing = _build_landing(args)
    added_dates = {
        "landing_records": append_to_landing_log(landing, args.data),
        **archive_exports(landing, args.data),
    }
    for name, days in added_dates.items():
        print(name, *days or ["is up to date"])


def snapshot(args: Namespace) -> None:
    """Materialize a data directory's current box-score lines, games and players to speed up reports."""
    print("stored", *CurrentSnapshot(_spark(args), args.data).store() or ["nothing"])


def land(args: Namespace) -> None:
    """Export a data directory's landing log as CSV files."""
    land_records(read_table(_spark(args), args.data, "landing_records"), args.landing)


def tables(args: Namespace) -> None:
    """List the tables, each with its latest version and the run dates of that version."""
    warehouse = _build_warehouse(args)
    for namespace in warehouse.namespaces():
        for table in warehouse.tables(namespace):
            print(table.state(), *table.require().run_dates)


def versions(args: Namespace) -> None:
    """List the versions in a table's lineage, newest first, with their run dates."""
    for version in _table(args).lineage():
        print(version.number, *version.run_dates)


def show(args: Namespace) -> None:
    """Print the first rows of a table at its current version or a given --version."""
    table = _table(args)
    table.read(table.version(args.version) if args.version else None).show()


def changes(args: Namespace) -> None:
    """Count the keys inserted or changed by a table's latest merge, grouped by changed columns."""
    table = _table(args)
    diff_df = diff_table_versions(
        table, find_rollback_version(table), table.require(), args.key
    )
    diff_df.groupBy("change_type", "changed_columns").count().orderBy(
        "count", ascending=False
    ).show(truncate=False)


def undo(args: Namespace) -> None:
    """Roll back a table's latest merge."""
    print("undid", *rollback_last_run(_table(args), args.several_dates) or ["nothing"])


def recover(args: Namespace) -> None:
    """Merge the quarantined rows that are exact duplicates."""
    print(f"recovered {recover_quarantined(_table(args), args.key)} keys")


def tidy(args: Namespace) -> None:
    """Compact a table's small files and list the folders referenced only by old versions."""
    table = _table(args)
    compact(table)
    for folder in find_unreferenced_folders(table, args.keep):
        print(folder)


def publish(args: Namespace) -> None:
    """Copy a table into a Spark catalog as [catalog.]namespace.name."""
    copy_to_catalog(_table(args), args.target, args.format)


def jobs(args: Namespace) -> None:
    """List the named jobs."""
    for name, job_fn in all_jobs().items():
        print(f"{name:28} {get_job_description(job_fn)}")


def job(args: Namespace) -> None:
    """Run a named job on a data directory; print its first rows or write the full result to --target."""
    job_fn = all_jobs()[args.name]
    if args.target and not args.warehouse:
        raise InvalidDefinitionError("--target needs a --warehouse to be stored in")
    if args.interval and "pace" not in parameters(job_fn):
        raise InvalidDefinitionError(
            f"{args.name} is not a stream and takes no --interval"
        )
    optional_kwargs = {
        "warehouse": args.warehouse,
        "pace": TriggerConfig(args.interval, args.files_per_batch),
    }
    result_df = job_fn(
        _spark(args),
        args.data,
        **{name: optional_kwargs[name] for name in parameters(job_fn)[2:]},
    )
    if args.target:
        partition_by = RUN_DATE if RUN_DATE in result_df.columns else None
        _build_warehouse(args).table(args.target).replace(
            result_df, partition_by=partition_by
        )
    else:
        result_df.show()
