"""The five daily export files and their known columns."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Export:
    """The definition of one export file type.

    ``name`` is the file name without ``.csv`` and also the raw table name. ``history`` is
    the table that stores its rows across all run dates. If ``numbered`` is true, each row
    in that table has a ``row_id`` that increases in arrival order.
    """

    name: str
    history: str
    columns: tuple[str, ...]
    numbered: bool = True


BOX_SCORE_COUNTS = (
    "points",
    "assists",
    "blocks",
    "steals",
    "fieldgoalsattempted",
    "fieldgoalsmade",
    "threepointersattempted",
    "threepointersmade",
    "freethrowsattempted",
    "freethrowsmade",
    "reboundsdefensive",
    "reboundsoffensive",
    "foulspersonal",
    "turnovers",
)
POSITIONS = ("guard", "forward", "center")

GAMES = Export(
    "Games",
    "games",
    (
        "gameid",
        "gamedate",
        "hometeamid",
        "awayteamid",
        "gametype",
        "attendance",
        "homescore",
        "awayscore",
    ),
)
PLAYERS = Export(
    "Players",
    "players",
    (
        "personid",
        "firstname",
        "lastname",
        "birthdate",
        "country",
        "height",
        "bodyweight",
        *POSITIONS,
    ),
)
TEAM_STATISTICS = Export(
    "TeamStatistics",
    "team_statistics",
    ("teamid", "teamname", "teamcity", "gameid", "home", "win", "teamscore"),
    numbered=False,
)
TEAM_HISTORIES = Export(
    "TeamHistories",
    "team_histories",
    (
        "teamid",
        "teamcity",
        "teamname",
        "teamabbrev",
        "seasonfounded",
        "seasonactivetill",
        "league",
    ),
    numbered=False,
)
PLAYER_STATISTICS = Export(
    "PlayerStatistics",
    "player_statistics",
    ("personid", "gameid", "teamid", "win", "numminutes", *BOX_SCORE_COUNTS, "remark"),
)

EXPORTS = (GAMES, PLAYERS, TEAM_STATISTICS, TEAM_HISTORIES, PLAYER_STATISTICS)
EXPORT_NAMES = tuple(export.name for export in EXPORTS)
