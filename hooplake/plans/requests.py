"""Validate and execute scheduled or manual pipeline run requests."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.dates import RUN_DATE, as_run_date
from hooplake.operators.joins import lookup_join
from hooplake.plans.entities import GAME
from hooplake.plans.pipeline import Pipeline
from hooplake.plans.runs import read_entity_table
from hooplake.sources.exports import EXPORT_NAMES
from hooplake.sources.history import read_tables
from hooplake.sources.landing import Landing
from hooplake.sources.records import export_files, land_records, filter_by_file_name
from hooplake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def check_requests(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``run_date``, ``files_found`` and a validation ``status`` to each request."""
    file_counts = (
        export_files(records).groupBy(F.col(RUN_DATE).alias("run_date")).count()
    )
    joined = lookup_join(
        requests.withColumn("run_date", as_run_date(F.col("date_text"))),
        file_counts,
        "run_date",
    )
    files_found = F.when(
        F.col("run_date").isNotNull(), F.coalesce("count", F.lit(0))
    ).cast("int")
    status = (
        F.when(F.coalesce("date_text", F.lit("")) == "", "missing_date")
        .when(F.col("run_date").isNull(), "bad_date")
        .when(files_found == 0, "no_files")
        .when(files_found < len(EXPORT_NAMES), "incomplete")
        .otherwise("ready")
    )
    return joined.withColumns({"files_found": files_found, "status": status}).drop(
        "count"
    )


def execute_requests(
    checked_requests: DataFrame,
    pipeline: Pipeline,
    landing: Landing,
    warehouse: Warehouse,
) -> None:
    """Execute ready requests in submission order, regardless of run date; log and skip the rest.

    Each request triggers its own Spark jobs, so requests are fetched one partition at a time.
    A consecutive duplicate request is a no-op because every table is already up to date.
    """
    for request in checked_requests.orderBy(
        "requested_at", "request_id"
    ).toLocalIterator():
        if request.status == "ready":
            pipeline.run(request.run_date, landing, warehouse, resume=True)
        else:
            log.warning("refused request %s: %s", request.request_id, request.status)


def validate_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run request has a valid date and that all five of its files have landed.

    ``status`` is ``missing_date``, ``bad_date``, ``no_files``, ``incomplete`` or ``ready``. A run overwrites
    the raw and staging tables, so executing a request that is not ``ready`` would leave them empty or at
    inconsistent dates.
    """
    checked_requests = check_requests(
        *read_tables(spark, data_dir, "run_requests", "landing_records")
    )
    return checked_requests.select("request_id", "run_date", "files_found", "status")


def replay_run_requests(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Replay the run requests for games in submission order and return the production table.

    Requests that are not ready are rejected. A late request for an older date overwrites newer values,
    just as it would have when originally submitted.
    """
    requests, records = read_tables(spark, data_dir, "run_requests", "landing_records")
    landing = land_records(filter_by_file_name(records, GAME.export.name))
    store = Warehouse(spark, warehouse)
    execute_requests(
        check_requests(requests, records), Pipeline.only(GAME), landing, store
    )
    return read_entity_table(store, GAME)
