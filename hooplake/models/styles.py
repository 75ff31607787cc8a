"""Player similarity and playing style clustering based on per-minute stats."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.marts.players import QUALIFYING_GAMES, per_36
from hooplake.operators.groups import group_without_partial_aggregation
from hooplake.operators.neighbors import nearest_neighbors
from hooplake.plans.current import CurrentSnapshot, appearances
from hooplake.sources.scratch import materialize_with_metrics

STYLE_COUNTS = (
    "points",
    "assists",
    "blocks",
    "steals",
    "threepointersattempted",
    "reboundsdefensive",
    "reboundsoffensive",
)
NUM_ARCHETYPES = 6
CLUSTERING_SEED = 7


def build_style_profiles(lines: DataFrame) -> DataFrame:
    """Build a ``vector`` of standardized per-36-minute rates for each player with at least ten appearances."""
    rates, metrics = materialize_with_metrics(
        group_without_partial_aggregation(appearances(lines), "personid")
        .agg(
            F.count("*").alias("games_played"),
            *[per_36(name).alias(name) for name in STYLE_COUNTS],
        )
        .filter(F.col("games_played") >= QUALIFYING_GAMES),
        **{f"mean_{name}": F.avg(name) for name in STYLE_COUNTS},
        **{f"spread_{name}": F.stddev_pop(name) for name in STYLE_COUNTS},
    )
    z_scores = [
        (
            (F.col(name) - metrics[f"mean_{name}"]) / stddev
            if (stddev := metrics[f"spread_{name}"])
            else F.lit(0.0)
        )
        for name in STYLE_COUNTS
    ]
    return rates.select("personid", "games_played", F.array(*z_scores).alias("vector"))


def find_most_similar(profiles: DataFrame, num_neighbors: int = 5) -> DataFrame:
    """Return each profile's nearest neighbors, ranked by distance with ties broken by id."""
    neighbors = nearest_neighbors(
        profiles.withColumnRenamed("personid", "id"), len(STYLE_COUNTS), num_neighbors
    )
    return neighbors.toDF("personid", "neighbor_rank", "neighbor_id", "distance")


def cluster_archetypes(profiles: DataFrame) -> DataFrame:
    """Assign each profile to a k-means cluster and compute its distance from the cluster's centroid."""
    points = profiles.withColumn("features", array_to_vector("vector"))
    # MLlib fails if initialization finds fewer than k centroids. Cap k at the number of distinct profiles
    # and allow one init step per cluster: when outliers dominate, a step may find only one centroid.
    num_clusters = min(NUM_ARCHETYPES, profiles.select("vector").distinct().count())
    if num_clusters > 1:
        k_means = KMeans(
            k=num_clusters,
            initSteps=num_clusters,
            seed=CLUSTERING_SEED,
            predictionCol="archetype",
        )
        clustered = k_means.fit(points).transform(points)
    else:
        clustered = points.withColumn("archetype", F.lit(0))
    dims = range(len(STYLE_COUNTS))
    mean_profile = F.array(*[F.avg(F.col("vector")[dim]) for dim in dims])
    centroids = clustered.groupBy("archetype").agg(mean_profile.alias("centre"))
    distance = F.sqrt(
        sum((F.col("vector")[dim] - F.col("centre")[dim]) ** 2 for dim in dims)
    )
    # Safe to broadcast: there is only one centroid per archetype.
    return clustered.join(F.broadcast(centroids), "archetype").select(
        "personid", "games_played", "archetype", distance.alias("distance")
    )


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's five nearest neighbors by per-minute profile.

    Useful for finding replacements and comparable players. Only players with at least ten appearances have a
    profile. The search is exact.
    """
    return find_most_similar(
        build_style_profiles(CurrentSnapshot(spark, data_dir).lines)
    )


def player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the players into six playing styles by their per-minute profile.

    Cluster ids are arbitrary. A large ``distance`` indicates an outlier who fits no cluster well.
    """
    return cluster_archetypes(
        build_style_profiles(CurrentSnapshot(spark, data_dir).lines)
    )
