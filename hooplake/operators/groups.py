"""Aggregation over high-cardinality keys whose rows are spread across partitions."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F


def group_without_partial_aggregation(rows: DataFrame, *key: str) -> GroupedData:
    """Rebalance, then group by ``key``. Intended for input with only one or two rows per group in each task.

    Spark runs a partial aggregation in every task before the shuffle. On such input this saves almost nothing
    and adds a hash table with nearly one entry per row to the task's memory use. Rebalancing first co-locates
    each group's rows in partitions of the advisory size. The key is wrapped in a struct for the rebalance, so
    Spark does not rely on that partitioning for the grouping and can still split a hot key.
    """
    value_columns = [name for name in rows.columns if name not in key]
    rebalanced = rows.select(F.struct(*key).alias("_group"), *value_columns).hint(
        "rebalance", "_group"
    )
    return rebalanced.select("_group.*", *value_columns).groupBy(*key)
