"""Count how often each pair of players appeared for the same team in a game.

Pairs come from a self-join on the roster key. To limit skew, rosters larger than ``band_size`` are
hash-partitioned by player into *bands*, and the join key is salted with each pair of bands.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.nulls import or_zero
from hooplake.graphs.teammates import ROSTER_KEY
from hooplake.operators.joins import lookup_join
from hooplake.plans.current import PLACEHOLDER_IDS, CurrentSnapshot, appearances
from hooplake.sources.scratch import materialize


def compute_partnerships(lines: DataFrame, band_size: int = 1024) -> DataFrame:
    """Aggregate games, wins and combined points for each pair of teammates who appeared in the same game."""
    lines = materialize(
        appearances(lines)
        .filter(~F.col("personid").isin(*PLACEHOLDER_IDS) & F.col("teamid").isNotNull())
        .select(*ROSTER_KEY, "personid", "is_win", or_zero("points").alias("points"))
    )
    band_counts = lines.groupBy(*ROSTER_KEY).agg(
        F.ceil(F.count("*") / band_size).alias("bands")
    )
    salted = (
        lookup_join(lines, materialize(band_counts.filter("bands > 1")), ROSTER_KEY)
        .fillna({"bands": 1})
        .withColumn("own", F.pmod(F.xxhash64("personid"), F.col("bands")))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("bands") - 1)))
    )
    left = salted.withColumnsRenamed({"own": "band_a", "facing": "band_b"}).alias("a")
    right = salted.withColumnsRenamed({"own": "band_b", "facing": "band_a"}).alias("b")
    return (
        left.join(right, [*ROSTER_KEY, "band_a", "band_b"])
        .filter("a.personid < b.personid")
        .groupBy(
            F.col("a.personid").alias("person_a"), F.col("b.personid").alias("person_b")
        )
        .agg(
            F.count("*").alias("games_together"),
            F.count_if(F.col("a.is_win") & F.col("b.is_win")).alias("wins_together"),
            F.sum(F.col("a.points") + F.col("b.points")).alias("points_together"),
        )
    )


def teammate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games, wins and combined points of each pair of teammates.

    Returns one row per pair of players who appeared together at least once, with the smaller id first.
    """
    return compute_partnerships(CurrentSnapshot(spark, data_dir).lines)
