"""Detect distribution drift in deliveries whose individual values look valid.

Typical causes are swapped columns, a change of unit or a column that is no longer populated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hooplake.functions.casts import as_count
from hooplake.functions.dates import RUN_DATE
from hooplake.quality.values import value_counts
from hooplake.sources.exports import BOX_SCORE_COUNTS
from hooplake.sources.history import read_table


def compute_distribution_drift(
    raw: DataFrame, columns: Sequence[str], leading_digits: int = 2
) -> DataFrame:
    """Compare each column's distribution on each run date with its distribution over all earlier dates.

    ``drift`` is the total variation distance: the fraction of the date's rows that would have to
    change value for the two histograms to match. Values are cast to integers and binned by sign, digit
    count and their first ``leading_digits`` digits. Unparseable values go in a separate bin.
    """
    value = as_count("text").cast("bigint")
    digits = F.abs(value).cast("string")
    bin_key = F.struct(
        F.sign(value), F.length(digits), F.substring(digits, 1, leading_digits)
    )
    bins = (
        value_counts(raw, columns)
        .groupBy("column_name", RUN_DATE, bin_key.alias("bin"))
        .agg(F.sum("rows").alias("rows"))
    )
    # These windows run over aggregated data, with one row per run date and bin.
    prior_window = Window.orderBy(F.unix_date(RUN_DATE)).rangeBetween(
        Window.unboundedPreceding, -1
    )
    bins_with_totals = bins.withColumns(
        {
            "row_count": F.sum("rows").over(
                Window.partitionBy("column_name", RUN_DATE)
            ),
            "earlier_rows": F.sum("rows").over(prior_window.partitionBy("column_name")),
            "earlier_in_bin": F.zeroifnull(
                F.sum("rows").over(prior_window.partitionBy("column_name", "bin"))
            ),
        }
    )
    frequency_diff = F.col("rows") / F.col("row_count") - F.col(
        "earlier_in_bin"
    ) / F.col("earlier_rows")
    return (
        bins_with_totals.filter(F.isnotnull("earlier_rows"))
        .groupBy("column_name", RUN_DATE, "row_count", "earlier_rows")
        .agg(F.sum(F.greatest(frequency_diff, F.lit(0.0))).alias("drift"))
    )


def box_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each box-score stat's distribution drift per delivery, relative to all earlier deliveries."""
    return compute_distribution_drift(
        read_table(spark, data_dir, "player_statistics"),
        ["numminutes", *BOX_SCORE_COUNTS],
    )
