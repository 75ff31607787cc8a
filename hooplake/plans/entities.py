"""The four production entities, with the casts, renames and keys that build them from raw strings."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.errors import InvalidDefinitionError
from hooplake.functions.casts import as_count, as_date, as_flag, as_number
from hooplake.functions.dates import RUN_DATE
from hooplake.functions.keys import KEY_GENERATORS, KeyGenerator
from hooplake.functions.measures import feet_and_inches, inches_to_cm, pounds_to_kg
from hooplake.operators.shapes import select_string_columns
from hooplake.sources.exports import (
    GAMES,
    PLAYER_STATISTICS,
    PLAYERS,
    POSITIONS,
    TEAM_STATISTICS,
    Export,
)
from hooplake.sources.history import read_table

# Only these exact strings count as a win or add a position to a player's list.
WIN_TEXT = "1"
POSITION_TEXT = "True"

# Maps each box-score count's export column name to its staging column name.
STAGED_COUNT_NAMES = {
    "points": "points",
    "assists": "assists",
    "blocks": "blocks",
    "steals": "steals",
    "fieldgoalsattempted": "score_attempts",
    "fieldgoalsmade": "score_mades",
    "threepointersattempted": "three_points_attempts",
    "threepointersmade": "three_points_made",
    "freethrowsattempted": "free_throw_attempts",
    "freethrowsmade": "free_throw_made",
    "reboundsdefensive": "defence_rebounds",
    "reboundsoffensive": "offense_rebounds",
    "foulspersonal": "fouls",
    "turnovers": "turnovers",
}


@dataclass(frozen=True)
class Entity:
    """Definition of a staging and production table called ``name``, sourced from one export.

    ``key`` is its primary key, the hash of the export's ``ids`` columns, and ``key_bits`` is the width
    of all its hashed keys. ``columns`` takes a key generator and returns the staging expressions by name.
    If ``distinct`` is set, exact duplicate rows are dropped.
    """

    name: str
    export: Export
    key: str
    ids: tuple[str, ...]
    columns: Callable[[KeyGenerator], dict[str, Column]]
    distinct: bool = False
    key_bits: int = 32

    def __post_init__(self) -> None:
        if self.key_bits not in KEY_GENERATORS:
            raise InvalidDefinitionError(
                f"key_bits is {self.key_bits!r}, not one of {list(KEY_GENERATORS)}"
            )

    @property
    def sources(self) -> tuple[str, ...]:
        """Names of the entity's raw source tables."""
        return (self.export.name,)

    @property
    def recipe(self) -> str:
        """A configuration fingerprint that changes when the same raw rows would be staged differently."""
        return f"{self.key_bits}-bit keys"

    def project(self, raw_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Project raw rows to the staging columns, followed by the raw ``extra_columns``."""
        source_df = select_string_columns(
            raw_df,
            list(dict.fromkeys([*self.export.columns, RUN_DATE, *extra_columns])),
        )
        expressions = self.columns(KEY_GENERATORS[self.key_bits])
        return source_df.select(
            *[expr.alias(name) for name, expr in expressions.items()],
            RUN_DATE,
            *extra_columns,
        )

    def stage(self, raw_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Transform raw rows from any run dates into staging rows, deduplicating if ``distinct`` is set."""
        staged_df = self.project(raw_df, *extra_columns)
        return staged_df.distinct() if self.distinct else staged_df

    def stage_day(self, day: date, raw_tables: Mapping[str, DataFrame]) -> DataFrame:
        """Build the staging rows for one run date from the tables named in :attr:`sources`."""
        return self.stage(raw_tables[self.export.name].filter(F.col(RUN_DATE) == day))

    def history(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the entity's raw rows for all run dates."""
        return read_table(spark, data_dir, self.export.history)


def is_win() -> Column:
    """Return a non-null boolean column indicating whether a box-score line is a win."""
    return F.col("win").eqNullSafe(WIN_TEXT)


def _team_columns(key_of: KeyGenerator) -> dict[str, Column]:
    return {
        "team_number": F.col("teamid"),
        "team_id": key_of("teamid"),
        "team_name": F.col("teamname"),
        "team_city": F.col("teamcity"),
    }


def _game_columns(key_of: KeyGenerator) -> dict[str, Column]:
    return {
        "game_id": key_of("gameid"),
        "game_date": as_date("gamedate"),
        "home_team_id": key_of("hometeamid"),
        "away_team_id": key_of("awayteamid"),
        "game_type": F.col("gametype"),
        "attendance": as_count("attendance"),
    }


def _game_stat_columns(key_of: KeyGenerator) -> dict[str, Column]:
    return {
        "id": key_of("personid", "gameid"),
        "player_id": key_of("personid"),
        "game_id": key_of("gameid"),
        "is_win": is_win(),
        "played_minutes": as_number("numminutes"),
        **{
            staged_name: as_count(export_name)
            for export_name, staged_name in STAGED_COUNT_NAMES.items()
        },
    }


def _player_columns(key_of: KeyGenerator) -> dict[str, Column]:
    height = as_number("height")
    weight = as_number("bodyweight")
    positions = [
        F.when(F.col(position) == POSITION_TEXT, position) for position in POSITIONS
    ]
    return {
        "player_id": key_of("personid"),
        "player_number": F.col("personid"),
        "first_name": F.col("firstname"),
        "last_name": F.col("lastname"),
        "full_name": F.concat("firstname", F.lit(" "), "lastname"),
        "birth_date": as_date("birthdate"),
        "home_country": F.col("country"),
        "height_inches": height,
        "height_foot_inches": feet_and_inches(height),
        "height_cm": inches_to_cm(height),
        "weight_pound": weight,
        "weight_kg": pounds_to_kg(weight),
        **{f"is_{position}": as_flag(position) for position in POSITIONS},
        "playing_positions": F.concat_ws(",", *positions),
    }


TEAM = Entity(
    "team", TEAM_STATISTICS, "team_id", ("teamid",), _team_columns, distinct=True
)
GAME = Entity("game", GAMES, "game_id", ("gameid",), _game_columns)
GAME_STAT = Entity(
    "game_stat", PLAYER_STATISTICS, "id", ("personid", "gameid"), _game_stat_columns
)
PLAYER = Entity("player", PLAYERS, "player_id", ("personid",), _player_columns)

ENTITIES = (TEAM, GAME, GAME_STAT, PLAYER)
