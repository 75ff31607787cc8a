"""Position classification from a player's height, weight and box scores."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.casts import clip
from hooplake.models.features import shrunk_mean, with_features
from hooplake.models.styles import STYLE_COUNTS
from hooplake.operators.groups import group_without_partial_aggregation
from hooplake.plans.current import CurrentSnapshot, appearances
from hooplake.quality.rules import MOST_MINUTES
from hooplake.sources.exports import POSITIONS
from hooplake.sources.scratch import materialize_with_metrics

HOLDOUT_MODULUS = 5
VALID_SIZE_RANGES = {"height_inches": (48, 100), "weight_pound": (80, 450)}
MAX_STAT_COUNT = 60
PRIOR_MINUTES = 100

Bounds = Mapping[str, tuple[float, float]]


def _build_examples(
    players: DataFrame,
    lines: DataFrame,
    size_ranges: Bounds,
    max_minutes: float,
    max_stat_count: int,
) -> DataFrame:
    """Return the position index (``label``), body size and stat totals of players with at most one position."""
    stat_totals = group_without_partial_aggregation(appearances(lines), "personid").agg(
        F.sum(clip(F.col("minutes"), 0, max_minutes)).alias("minutes"),
        *[
            F.sum(clip(F.col(name), 0, max_stat_count)).alias(name)
            for name in STYLE_COUNTS
        ],
    )
    labels = F.array_compact(
        F.array(
            *[
                F.when(F.col(f"is_{name}"), index)
                for index, name in enumerate(POSITIONS)
            ]
        )
    )
    is_training = (F.size(labels) == 1) & (F.col("player_id") % HOLDOUT_MODULUS != 0)
    sizes = [
        F.when(F.col(name).between(*bounds), F.col(name)).alias(name)
        for name, bounds in size_ranges.items()
    ]
    return (
        players.filter(F.size(labels) <= 1)
        .select(
            "personid",
            F.get(labels, 0).alias("label"),
            is_training.alias("trains"),
            *sizes,
        )
        .join(stat_totals, "personid", "left")
    )


def predict_positions(
    players: DataFrame,
    lines: DataFrame,
    size_ranges: Bounds = VALID_SIZE_RANGES,
    max_minutes: float = MOST_MINUTES,
    max_stat_count: int = MAX_STAT_COUNT,
) -> DataFrame:
    """Predict a position for unlabeled players and for a 20% holdout of those with exactly one position.

    The model is a multinomial logistic regression. Missing heights and weights are imputed with the
    training mean, and per-minute rates are shrunk toward the training rates for players with few minutes.

    No appearances are dropped. To limit the effect of data entry errors, each is clipped to ``max_minutes``
    and ``max_stat_count``, and a height or weight outside ``size_ranges`` is treated as missing.
    """
    input_columns = (*VALID_SIZE_RANGES, *STYLE_COUNTS, "minutes", "label")
    train_values = {
        name: F.when(F.col("trains"), F.col(name)) for name in input_columns
    }
    examples, train_stats = materialize_with_metrics(
        _build_examples(players, lines, size_ranges, max_minutes, max_stat_count),
        lowest_label=F.zeroifnull(F.min(train_values["label"])),
        highest_label=F.zeroifnull(F.max(train_values["label"])),
        **{name: F.zeroifnull(F.avg(train_values[name])) for name in VALID_SIZE_RANGES},
        **{
            name: F.zeroifnull(
                F.sum(train_values[name]) / F.sum(train_values["minutes"])
            )
            for name in STYLE_COUNTS
        },
    )
    sizes = [F.coalesce(name, F.lit(train_stats[name])) for name in VALID_SIZE_RANGES]
    rates = [
        shrunk_mean(F.col(name), F.col("minutes"), train_stats[name], PRIOR_MINUTES)
        for name in STYLE_COUNTS
    ]
    examples = with_features(examples, sizes + rates)

    scoring_set = examples.filter("NOT trains")
    if train_stats["lowest_label"] < train_stats["highest_label"]:
        classifier = LogisticRegression(
            family="multinomial", regParam=0.001, maxIter=30, tol=1e-4
        )
        scoring_set = classifier.fit(examples.filter("trains")).transform(scoring_set)
    else:
        scoring_set = scoring_set.withColumn(
            "prediction", F.lit(train_stats["lowest_label"])
        )
    position_names = F.lit(list(POSITIONS))
    return scoring_set.select(
        "personid",
        F.get(position_names, "label").alias("label"),
        F.get(position_names, F.col("prediction").cast("int")).alias("predicted"),
    )


def position_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on body size and box scores, and predict positions for players who have none.

    A fifth of the labeled players are held out of training and returned with their ``label``, so that
    accuracy can be measured.
    """
    snapshot = CurrentSnapshot(spark, data_dir)
    return predict_positions(snapshot.players, snapshot.lines)
