"""Publish data to a Spark catalog, for the SQL clients and table formats configured there.

A catalog table is named ``[catalog.]namespace.name``.
"""

from datetime import date

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.errors import InvalidDefinitionError
from hooplake.functions.dates import RUN_DATE, parse_run_date
from hooplake.operators.merge import plan_merge
from hooplake.operators.shapes import quoted
from hooplake.plans.production import (
    AmbiguousMergeError,
    MergeReport,
    align_to_target_schema,
)
from hooplake.sources.scratch import create_work_folder
from hooplake.sources.warehouse import Table


def copy_to_catalog(table: Table, name: str, table_format: str = "parquet") -> None:
    """Create or replace a catalog table from a warehouse table, preserving its partitioning."""
    version = table.require()
    target = ensure_namespace(table.spark, name)
    table.read(version).write.saveAsTable(
        target, table_format, "overwrite", version.partition_by
    )


def merge_into_catalog(
    run_date: date | str, source_df: DataFrame, name: str, key: str, table_format: str
) -> MergeReport:
    """Upsert the run date's staged rows into a production catalog table, creating it if needed.

    The ``MERGE`` is delegated to the table format, which must support it; plain Parquet does not.
    Ambiguous keys are detected up front and abort the whole merge.
    """
    day = parse_run_date(run_date)
    spark = source_df.sparkSession
    target = ensure_namespace(spark, name)
    target_df = spark.table(target) if spark.catalog.tableExists(target) else None
    staged_df = align_to_target_schema(
        source_df.filter(F.col(RUN_DATE) == day),
        key,
        (source_df if target_df is None else target_df).schema,
    )
    with create_work_folder(spark) as folder:
        counts = plan_merge(target_df, staged_df, key, folder).counts
    if counts.ambiguous_keys:
        raise AmbiguousMergeError(MergeReport(name, [day], "refused", counts))
    if target_df is None:
        staged_df.writeTo(target).using(table_format).partitionedBy(
            F.col(RUN_DATE)
        ).create()
        return MergeReport(name, [day], "created", counts)

    merge_condition = F.col(f"{target}.{quoted(key)}") == F.col(
        f"_staged.{quoted(key)}"
    )
    upsert = (
        staged_df.alias("_staged")
        .mergeInto(target, merge_condition)
        .whenMatched()
        .updateAll()
        .whenNotMatched()
        .insertAll()
    )
    try:
        upsert.merge()
    except UnsupportedOperationException as error:
        raise InvalidDefinitionError(
            f"the format of {name} cannot merge rows"
        ) from error
    return MergeReport(name, [day], "merged", counts)


def quote_identifier(name: str) -> str:
    """Quote each part of a dot-separated SQL identifier."""
    return ".".join(map(quoted, name.split(".")))


def ensure_namespace(spark: SparkSession, name: str) -> str:
    """Create the table's namespace if it does not exist, and return the quoted table name."""
    namespace = name.rpartition(".")[0]
    if not namespace:
        raise InvalidDefinitionError(f"{name!r} has no namespace")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)}")
    return quote_identifier(name)
