"""Game reports on rest days, home advantage and attendance."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hooplake.functions.casts import positive_or_null
from hooplake.operators.shapes import create_literal_df
from hooplake.plans.current import CurrentSnapshot, explode_home_away, decided_games

MAX_REST_DAYS = 10


def compute_rest_effect(games: DataFrame) -> DataFrame:
    """Compute wins and average margin by home/away side and days since the team's previous game that season.

    Only a team's first game of the day can have rest days. Games are pre-aggregated by team, date and
    side, so the number of dates in a season bounds the window partition size.
    """
    daily_totals = (
        explode_home_away(decided_games(games))
        .groupBy("teamid", "season", "game_date", "side")
        .agg(
            F.count("*").alias("games"),
            F.count_if(F.col("margin") > 0).alias("wins"),
            F.sum("margin").alias("margin"),
            F.min(F.struct("gameid", "margin")).alias("opener"),
        )
    )
    prev_game_date = F.lag("game_date").over(
        Window.partitionBy("teamid", "season").orderBy("game_date", "opener")
    )
    rest_days = F.datediff("game_date", prev_game_date)
    with_rest_days = daily_totals.withColumn(
        "rest_days",
        F.when(rest_days > MAX_REST_DAYS, MAX_REST_DAYS).otherwise(rest_days),
    )

    # Split each row into its first game, which keeps the rest days, and the remaining games, which get zero.
    margin = F.col("opener.margin")
    first_game = {
        "games": F.lit(1).cast("bigint"),
        "wins": (margin > 0).cast("bigint"),
        "margin": margin,
    }
    rest_splits = F.array(
        F.struct(
            "rest_days", *[value.alias(name) for name, value in first_game.items()]
        ),
        F.struct(
            F.lit(0).alias("rest_days"),
            *[(F.col(name) - first_game[name]).alias(name) for name in first_game]
        ),
    )
    return (
        with_rest_days.select("side", F.inline(rest_splits))
        .filter("games > 0")
        .groupBy("rest_days", "side")
        .agg(
            F.sum("games").alias("team_games"),
            F.sum("wins").alias("wins"),
            (F.sum("margin") / F.sum("games")).alias("avg_margin"),
        )
    )


def roll_up_attendance(games: DataFrame) -> DataFrame:
    """Aggregate attendance by season, game type and home team, with subtotals and a grand total."""
    valid_attendance = positive_or_null("attendance")
    grain = (
        F.when(F.grouping("season") == 1, "all")
        .when(F.grouping("gametype") == 1, "season")
        .when(F.grouping("hometeamid") == 1, "type")
        .otherwise("team")
    )
    rollup_cols = ["season", "gametype", "hometeamid"]
    metrics = {
        "game_count": F.count("gameid"),
        "counted_games": F.count(valid_attendance),
        "total_attendance": F.sum(valid_attendance),
        "avg_attendance": F.avg(valid_attendance),
        "max_attendance": F.max(valid_attendance),
    }
    # Spark's rollup emits no grand total for empty input. A null dummy row forces one without affecting the counts.
    dummy_row = create_literal_df(games.sparkSession, [(None,)], "gameid string")
    return (
        games.unionByName(dummy_row, allowMissingColumns=True)
        .rollup(*rollup_cols)
        .agg(
            grain.alias("grain"),
            *[metric.alias(name) for name, metric in metrics.items()]
        )
        .filter("game_count > 0 OR grain = 'all'")
        .select("grain", *rollup_cols, *metrics)
    )


def rest_day_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of rest days and home advantage on winning.

    One row per side and number of days since the team's previous game. Rest days are capped at 10 and are
    null for the first game of a season.
    """
    return compute_rest_effect(CurrentSnapshot(spark, data_dir).games)


def attendance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and average attendance by season, game type and home team, with subtotals.

    ``grain`` distinguishes subtotals from groups with a null key. Games without a positive attendance are
    included in the game count but excluded from totals and averages.
    """
    return roll_up_attendance(CurrentSnapshot(spark, data_dir).games)
