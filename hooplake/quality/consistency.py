"""Referential integrity and consistency checks across exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.casts import as_count
from hooplake.functions.dates import RUN_DATE
from hooplake.operators.joins import lookup_join
from hooplake.operators.shapes import union_all
from hooplake.plans.current import (
    CurrentSnapshot,
    explode_home_away,
    current_games,
    decided_games,
)
from hooplake.sources.history import read_table, read_tables


def _line_run_date_ranges(player_statistics: DataFrame) -> DataFrame:
    """Return the first and last run date of each box-score line."""
    return (
        player_statistics.dropna(subset=["personid", "gameid"])
        .groupBy("personid", "gameid")
        .agg(F.min(RUN_DATE).alias("first_date"), F.max(RUN_DATE).alias(RUN_DATE))
    )


def _unpivot_foreign_keys(df: DataFrame, **columns: str) -> DataFrame:
    aliased = df.select(
        RUN_DATE,
        *[F.col(column).alias(relation) for relation, column in columns.items()]
    )
    return aliased.unpivot(RUN_DATE, list(columns), "relation", "missing_id")


def find_orphan_ids(
    player_statistics: DataFrame,
    games: DataFrame,
    players: DataFrame,
    team_statistics: DataFrame,
) -> DataFrame:
    """Return the foreign keys in current lines and games that have no parent row on any run date.

    Both sides are reduced to one row per id before the join, so placeholder ids cannot cause skew.
    """
    foreign_keys = _unpivot_foreign_keys(
        _line_run_date_ranges(player_statistics),
        line_player="personid",
        line_game="gameid",
    ).unionByName(
        _unpivot_foreign_keys(
            current_games(games),
            game_home_team="hometeamid",
            game_away_team="awayteamid",
        )
    )
    parent_keys = union_all(
        [
            _unpivot_foreign_keys(players, line_player="personid"),
            _unpivot_foreign_keys(games, line_game="gameid"),
            _unpivot_foreign_keys(
                team_statistics, game_home_team="teamid", game_away_team="teamid"
            ),
        ]
    )
    join_keys = ["relation", "missing_id"]
    counts = foreign_keys.groupBy(join_keys).agg(
        F.count("*").alias("referring_rows"), F.max(RUN_DATE).alias("last_seen")
    )
    return counts.join(parent_keys.select(join_keys).distinct(), join_keys, "left_anti")


def find_score_mismatches(
    games: DataFrame, team_statistics: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return each side of a current game whose score is missing or differs across the three sources."""
    join_keys = ["gameid", "teamid"]
    latest_max_score = F.max(F.struct(RUN_DATE, as_count("teamscore").alias("score")))
    team_scores = team_statistics.groupBy(join_keys).agg(
        latest_max_score["score"].alias("team_score")
    )
    line_totals = lines.groupBy(join_keys).agg(
        F.sum("points").alias("line_points"), F.count("*").alias("line_count")
    )
    scores_match = (F.col("game_score") == F.col("team_score")) & (
        F.col("game_score") == F.col("line_points")
    )
    return (
        explode_home_away(games)
        .withColumnRenamed("scored", "game_score")
        .join(team_scores, join_keys, "left")
        .join(line_totals, join_keys, "left")
        .filter(~scores_match.eqNullSafe(True))
        .fillna({"line_count": 0})
        .select(
            "gameid",
            "side",
            "teamid",
            "game_score",
            "team_score",
            "line_points",
            "line_count",
        )
    )


def count_result_conflicts(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Count current lines whose team did not play or whose win flag is wrong, per decided game and team."""
    team = F.col("teamid")
    home_won = F.col("homescore") > F.col("awayscore")
    won = F.when(team == F.col("hometeamid"), home_won).when(
        team == F.col("awayteamid"), ~home_won
    )
    problem = (
        F.when(won.isNull(), "team_not_in_game")
        .when(won & ~F.col("is_win"), "win_not_marked")
        .when(~won & F.col("is_win"), "loss_marked_as_win")
    )
    return (
        lookup_join(lines, decided_games(games).drop(RUN_DATE), "gameid", "inner")
        .filter(problem.isNotNull())
        .groupBy("gameid", "teamid", problem.alias("problem"))
        .agg(F.count("*").alias("line_count"))
    )


def compute_arrival_lags(player_statistics: DataFrame, games: DataFrame) -> DataFrame:
    """Count lines by first run date and arrival lag in days relative to their game record."""
    arrivals = games.groupBy("gameid").agg(F.min(RUN_DATE).alias("game_arrival"))
    line_counts = (
        _line_run_date_ranges(player_statistics).groupBy("gameid", "first_date").count()
    )
    return (
        line_counts.join(arrivals, "gameid", "left")
        .groupBy(
            "first_date", F.datediff("first_date", "game_arrival").alias("lag_days")
        )
        .agg(F.sum("count").alias("line_count"), F.count("*").alias("game_count"))
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the players, games and teams that are referenced but were never delivered.

    Inner joins silently drop orphaned rows. Returns one row per relation and missing id, with the number of
    current rows that reference it.
    """
    tables = read_tables(
        spark, data_dir, "player_statistics", "games", "players", "team_statistics"
    )
    return find_orphan_ids(*tables)


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List score mismatches between the game file, the team file and the players' box-score lines.

    Returns one row per mismatched home or away side. A score missing from any source counts as a mismatch.
    """
    snapshot = CurrentSnapshot(spark, data_dir)
    return find_score_mismatches(
        snapshot.games, read_table(spark, data_dir, "team_statistics"), snapshot.lines
    )


def line_result_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines whose team or win flag contradicts their game's result, which distorts players' records."""
    snapshot = CurrentSnapshot(spark, data_dir)
    return count_result_conflicts(snapshot.lines, snapshot.games)


def late_arriving_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many days box-score lines arrive before or after their game record.

    This indicates how long a report should wait for a game's data to be complete. ``lag_days`` is null if
    the game record never arrived.
    """
    return compute_arrival_lags(
        *read_tables(spark, data_dir, "player_statistics", "games")
    )
