"""Typed current-state views of box-score lines, games and players, used by reports and models.

A row is *current* if it is the latest for its natural key. IDs are compared as exact strings here, so hash
collisions cannot cause false matches. Spark reads and parses only the columns that a caller uses.
"""

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.casts import as_count, as_date, as_number, is_finite
from hooplake.functions.dates import RUN_DATE, get_season
from hooplake.operators.joins import lookup_join
from hooplake.operators.latest import get_latest_per_key
from hooplake.plans.entities import PLAYER, is_win
from hooplake.session import run_concurrently
from hooplake.sources.exports import BOX_SCORE_COUNTS
from hooplake.sources.files import Location
from hooplake.sources.history import read_table, table_path
from hooplake.sources.warehouse import Table, Warehouse

LINE_KEY = ("gameid", "personid")
REGULAR_SEASON = "Regular Season"
# Player IDs that do not identify a real player: unattributed stats and blank IDs.
PLACEHOLDER_IDS = ("0", "")


def line_stat_columns() -> dict[str, Column]:
    """Return expressions that cast a raw box-score line's ``minutes`` and counts to numbers."""
    return {
        "minutes": as_number("numminutes"),
        **{name: as_count(name) for name in BOX_SCORE_COUNTS},
    }


def current_lines(history: DataFrame) -> DataFrame:
    """Return the latest box-score line per player and game, with ``minutes`` and counts parsed."""
    return get_latest_per_key(history, LINE_KEY, deal_out=True).select(
        "personid",
        "gameid",
        "teamid",
        is_win().alias("is_win"),
        *[column.alias(name) for name, column in line_stat_columns().items()],
        RUN_DATE,
    )


def current_games(history: DataFrame) -> DataFrame:
    """Return the latest row per game, with typed ``game_date``, ``season`` and count columns."""
    return get_latest_per_key(history, ["gameid"], deal_out=True).select(
        "gameid",
        as_date("gamedate").alias("game_date"),
        get_season(as_date("gamedate")).alias("season"),
        "gametype",
        "hometeamid",
        "awayteamid",
        *[
            as_count(name).alias(name)
            for name in ("attendance", "homescore", "awayscore")
        ],
        RUN_DATE,
    )


def current_players(history: DataFrame) -> DataFrame:
    """Return the latest row per player in the staging schema, plus ``personid``."""
    return PLAYER.stage(
        get_latest_per_key(history, ["personid"], deal_out=True), "personid"
    )


class CurrentSnapshot:
    """The current ``lines``, ``games`` and ``players`` of a data directory.

    Deduplicating the history is the most expensive step of most reports. :meth:`store` materializes the
    result once for all of them, and each snapshot is reused until its history table changes.
    """

    _PICKERS = {
        "player_statistics": current_lines,
        "games": current_games,
        "players": current_players,
    }

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    @cached_property
    def lines(self) -> DataFrame:
        return self._read("player_statistics")

    @cached_property
    def games(self) -> DataFrame:
        return self._read("games")

    @cached_property
    def players(self) -> DataFrame:
        return self._read("players")

    def store(self) -> list[str]:
        """Write missing or stale snapshots and return the names of their history tables."""
        stale_tables = [name for name in self._PICKERS if not self._is_stored(name)]
        run_concurrently(
            self._spark, [partial(self._store, name) for name in stale_tables]
        )
        return stale_tables

    def _store(self, name: str) -> None:
        # Fingerprint the source first, so rows added during the write invalidate the snapshot.
        fingerprint = self._stamp(name)
        self._snapshot(name).replace(
            self._pick(name), partition_by=None, origin=fingerprint
        )

    def _read(self, name: str) -> DataFrame:
        return (
            self._snapshot(name).read() if self._is_stored(name) else self._pick(name)
        )

    def _pick(self, name: str) -> DataFrame:
        return self._PICKERS[name](read_table(self._spark, self._data_dir, name))

    def _is_stored(self, name: str) -> bool:
        snapshot = self._snapshot(name)
        return snapshot.exists() and snapshot.came_from(self._stamp(name))

    def _snapshot(self, name: str) -> Table:
        return Warehouse(self._spark, self._data_dir).table(f"current.{name}")

    def _stamp(self, name: str) -> str:
        return Location.of(self._spark, table_path(self._data_dir, name)).stamp()


def appearances(lines: DataFrame) -> DataFrame:
    """Filter current lines to those where the player played: minutes are finite and positive."""
    return lines.filter((F.col("minutes") > 0) & is_finite("minutes"))


def dated_appearances(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Join appearances to their current game's date, season and type, excluding games without a date."""
    dated_games = games.filter(F.col("game_date").isNotNull()).select(
        "gameid", "game_date", "season", "gametype"
    )
    # Without the hint, Spark would estimate size from the compressed files and broadcast millions of games.
    return lookup_join(
        appearances(lines), dated_games.hint("shuffle_hash"), "gameid", "inner"
    )


def decided_games(games: DataFrame) -> DataFrame:
    """Filter current games to those with a date, two different teams and a winner."""
    return games.filter(
        F.col("game_date").isNotNull()
        & (F.col("hometeamid") != F.col("awayteamid"))
        & (F.col("homescore") != F.col("awayscore"))
    )


def explode_home_away(games: DataFrame) -> DataFrame:
    """Explode each current game into two rows, one for the ``home`` team and one for the ``away`` team."""

    def build_team_struct(side: str, opponent_side: str) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            F.col(f"{side}teamid").alias("teamid"),
            F.col(f"{opponent_side}teamid").alias("opponent"),
            F.col(f"{side}score").alias("scored"),
            F.col(f"{opponent_side}score").alias("conceded"),
        )

    sides = F.inline(
        F.array(build_team_struct("home", "away"), build_team_struct("away", "home"))
    )
    margin = F.col("scored").cast("bigint") - F.col("conceded")
    return games.select("gameid", "game_date", "season", "gametype", sides).withColumn(
        "margin", margin
    )
