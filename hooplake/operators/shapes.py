"""Helpers for creating and reshaping DataFrames and aligning their schemas."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hooplake.errors import MissingColumnsError


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so reading it starts no Python worker."""
    if not rows:
        return create_empty_df(spark, schema)
    structs = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(structs.cast(f"array<struct<{schema}>>"))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def select_string_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the lowercase ``names`` case-insensitively, filling missing columns with null strings."""
    source_columns = {name.lower(): quoted(name) for name in rows.columns}
    return rows.selectExpr(
        *[
            f"{source_columns.get(name, 'string(NULL)')} AS {quoted(name)}"
            for name in names
        ]
    )


def align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Align ``rows`` to ``schema``, dropping extra columns and raising if any are missing."""
    source_columns = {name.lower() for name in rows.columns}
    if missing := [name for name in schema.names if name.lower() not in source_columns]:
        raise MissingColumnsError(
            f"the source lacks the stored columns {', '.join(missing)}"
        )
    return rows.to(schema)


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown for filters on them.

    Spark pushes a filter below a projection by inlining the projected expressions, once per
    reference. It cannot push one below a generator, so a single-row generator acts as a barrier.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )


def repeat_rows(
    rows: DataFrame, copies_col: str, max_copies: int, per_task: int = 100_000
) -> DataFrame:
    """Replicate each row by the count in ``copies_col``, which must be between 1 and ``max_copies``.

    A row that needs more than ``per_task`` copies is split into chunks, which are repartitioned across
    the cluster before being exploded. Other rows are exploded without a shuffle.
    """
    num_copies = F.col(copies_col)
    if max_copies > per_task:
        chunks_df = (
            rows.filter(num_copies > per_task)
            .withColumn(
                "_done",
                F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(per_task))),
            )
            .repartition(rows.sparkSession.sparkContext.defaultParallelism, "_done")
            .withColumn(
                copies_col, F.least(num_copies - F.col("_done"), F.lit(per_task))
            )
            .drop("_done")
        )
        rows = rows.filter(num_copies <= per_task).unionByName(chunks_df)
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), num_copies))).drop(
        "_copy", copies_col
    )
