"""Tests for audits, checks and reports on small synthetic datasets with hand-computed expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from hooplake.jobs import all_jobs
from hooplake.sources.history import SCHEMAS
from tests.awkward import COLLIDING_IDS
from tests.support import assert_same_rows, day, write_table

D1, D2, D3, D4 = map(day, range(1, 5))
JAN_1 = date(2024, 1, 1)
JAN_3 = date(2024, 1, 3)
AUG_1 = date(2024, 8, 1)
# Surrogate keys for the IDs "7:12", "0" and "é".
LINE_7_12 = 1750026115
ID_0 = 735846435
ID_E = 2119106806


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


# One stat line arrives twice, is corrected, then is redelivered. A line with a null player ID arrives once, then twice.
REDELIVERED_TABLES = {
    "player_statistics": rows(
        "dwh_date personid gameid points",
        *[(D1, "7", "12", "10"), (D1, "7", "12", "11"), (D1, None, "12", "1")],
        *[(D2, "7", "12", "12"), (D2, None, "12", "1"), (D2, None, "12", "1")],
        (D4, "7", "12", "12.0"),
    ),
    "games": rows("dwh_date gameid hometeamid", (D2, "12", "A")),
}
# Player 0 changes country, then reverts. The two players with null IDs share a key that no later run updates.
PLAYER_TABLES = {
    "players": rows(
        "dwh_date personid country",
        *[
            (D1, "0", "Peru"),
            (D2, "0", "Chile"),
            (D2, None, "Mali"),
            (D2, None, "Togo"),
        ],
        *[(D3, "0", "Peru"), (D3, "é", None)],
    )
}
DIRTY_TABLES = {
    "player_statistics": rows(
        "personid gameid win points numminutes",
        *[
            ("7", "1", "1", "12.7", "30"),
            ("07", "1", "1.0", "n/a", "71"),
            ("7", "", "True", "-1"),
            ("7", "2", "0"),
        ],
    ),
    "players": rows(
        "personid",
        *[(person_id,) for person_id in [*COLLIDING_IDS, COLLIDING_IDS[0], "7"]],
    ),
}
LANDING_TABLES = {
    "landing_records": rows(
        "file_path header_line record_text",
        ("landing/20250301/Games.csv", "a,b,c", "1,2"),
        ("landing/20250301/Games.csv", "a,b,c", '1,"2,2",3'),
        ("landing/20250303/Games.csv", "A,c,d", '1,"x""y",3'),
        ("landing/20250304/games.csv", "a", ""),
    )
}
# The Ants beat the Bees twice in one season and lose in the next. Game 4 has an invalid date and a tied score.
LEAGUE_TABLES = {
    "games": rows(
        "gameid gamedate hometeamid awayteamid homescore awayscore gametype attendance",
        ("1", "2024-01-01", "0", "é", "1", "2", "Regular Season", "7"),
        ("1", "2024-01-01", "0", "é", "30", "10", "Regular Season", "100"),
        ("2", "2024-01-03", "é", "0", "8", "10", "Regular Season", "0"),
        ("3", "2024-08-01", "0", "é", "3", "9", "Cup", "300"),
        ("4", "soon", "0", "é", "5", "5", "Cup", None),
    ),
    "player_statistics": rows(
        "personid gameid teamid win numminutes points assists fieldgoalsattempted fieldgoalsmade reboundsdefensive",
        ("ana", "1", "0", "1", "30", "20", "10", "15", "10", "4"),
        ("bo", "1", "0", "1", "10", "10", "0", "5", "5", "0"),
        ("cy", "1", "é", "1", "20", "10", "0", "20", "5", "4"),
        ("ana", "2", "0", "1", "30", "10", "2", "5", "5", "0"),
        ("bo", "2", "0.0", "1", "0"),
        ("ana", "3", "é", "0", "12", "6"),
    ),
    "players": rows(
        "personid firstname lastname birthdate country height guard",
        *[
            ("ana", "Ana", "Li", "2000-01-02", "Peru", "50", "True"),
            ("di", "Di", "Wu", None, "Peru", "100", "True"),
        ],
    ),
    "team_statistics": rows(
        "teamid gameid teamname teamscore",
        *[
            ("0", "2", "Ants", "10"),
            ("0", "1", "Gnats", "30"),
            ("é", "1", "Bees", "11"),
        ],
    ),
    "team_histories": rows(
        "teamid teamname seasonfounded seasonactivetill league",
        *[("0", "Gnats", "2000", "2023", "East"), ("0", "Ants", "2024", None, "East")],
        ("é", "Bees", "2024", None, "East"),
    ),
}
TEN_GAME_TABLES = {
    "games": rows(
        "gameid gamedate gametype",
        *[(str(game_id), "2024-01-01", "Regular Season") for game_id in range(10)],
    ),
    "player_statistics": rows(
        "personid gameid points numminutes",
        *[
            (person_id, str(game_id), str(game_id), "9")
            for person_id in ("ana", "bo")
            for game_id in range(10)
        ],
        *[("cy", str(game_id), "1", "9") for game_id in range(10)],
        *[("di", str(game_id), "50", "9") for game_id in range(9)],
    ),
}

# Maps each job name to (input tables, expected rows).
CASES = {
    "merge_ambiguous_keys": (REDELIVERED_TABLES, [("game_stat", D2, 42, 2, 1, D1)]),
    "merge_action_counts": (
        REDELIVERED_TABLES,
        [
            ("game", D2, 1, 0, 0, 0, 0, 1),
            ("game_stat", D1, 2, 0, 0, 0, 0, 3),
            ("game_stat", D2, 0, 1, 0, 1, 0, 3),
            ("game_stat", D4, 0, 0, 1, 0, 1, 3),
        ],
    ),
    "merge_partition_moves": (
        REDELIVERED_TABLES,
        [(D1, None, 3), (D2, D1, 2), (D4, D2, 2)],
    ),
    "duplicate_key_report": (REDELIVERED_TABLES, [("game_stat", LINE_7_12, D1, 2, 2)]),
    "prod_stale_keys": (REDELIVERED_TABLES, [("game_stat", 42, D1, D2, 2, 2)]),
    "box_score_change_feed": (
        REDELIVERED_TABLES,
        [("7", "12", D2, "points", D1, 11.0, 12.0)],
    ),
    "late_arriving_lines": (REDELIVERED_TABLES, [(D1, -1, 1, 1)]),
    "orphan_references": (
        REDELIVERED_TABLES,
        [
            ("line_player", "7", 1, D4),
            ("game_home_team", "A", 1, D2),
            ("game_away_team", None, 1, D2),
        ],
    ),
    "box_score_drift": (
        REDELIVERED_TABLES,
        [("points", D2, 3, 3, 2 / 3), ("points", D4, 1, 6, 5 / 6)],
    ),
    "player_version_history": (
        PLAYER_TABLES,
        [
            ("0", 1, "Peru", D1, D2),
            ("0", 2, "Chile", D2, D3),
            ("0", 3, "Peru", D3, None),
            ("é", 1, None, D3, None),
        ],
    ),
    "prod_last_merge_changes": (
        PLAYER_TABLES,
        [(ID_0, "changed", "home_country", D2, D3), (ID_E, "inserted", None, None, D3)],
    ),
    "quarantine_recovery": (
        {
            "games": rows(
                "dwh_date gameid gametype",
                (D1, "0", "Cup"),
                (D2, "0", "Final"),
                (D2, "0", "Final"),
            )
        },
        [(ID_0, None, 42, 42, "Final", None, D2)],
    ),
    "surrogate_key_collisions": (
        DIRTY_TABLES,
        [("player", COLLIDING_IDS[0], 2, 2), ("player", COLLIDING_IDS[1], 2, 1)],
    ),
    "cast_failure_report": (
        DIRTY_TABLES,
        [("player_statistics", "points", D1, 4, 1, 1, 1, "n/a")],
    ),
    "raw_column_profile": (
        DIRTY_TABLES,
        [("player_statistics", "points", D1, 4, 1, 3, 4, "-1", 1)],
    ),
    "flag_mismatches": (
        DIRTY_TABLES,
        [
            ("player_statistics", 1, "win", "1.0", None, D1),
            ("player_statistics", 2, "win", "True", True, D1),
        ],
    ),
    "id_spelling_variants": (
        DIRTY_TABLES,
        [("player_statistics", "personid", "07", "7", 1, 3, D1)],
    ),
    "landing_completeness": (
        LANDING_TABLES,
        [
            (D1, "Games", 2, None, False),
            (D2, "Games", 0, 2, False),
            (D3, "Games", 1, 2, False),
        ],
    ),
    "landing_schema_drift": (
        LANDING_TABLES,
        [
            ("Games", D3, "a", "recased", "a", 1, "A", 1),
            ("Games", D3, "b", "dropped", "b", 2, None, None),
            ("Games", D3, "c", "moved", "c", 3, "c", 2),
            ("Games", D3, "d", "added", None, None, "d", 3),
        ],
    ),
    "landing_malformed_records": (
        LANDING_TABLES,
        [(0, "short", 2), (2, "inner_quote", None)],
    ),
    "line_result_conflicts": (
        LEAGUE_TABLES,
        [
            ("1", "é", "loss_marked_as_win", 1),
            ("2", "0.0", "team_not_in_game", 1),
            ("3", "é", "win_not_marked", 1),
        ],
    ),
    "score_reconciliation": (
        LEAGUE_TABLES,
        [("1", "away", "é", 10, 11, 10, 1), ("2", "home", "é", 8, None, None, 0)],
    ),
    "team_current_name": (
        LEAGUE_TABLES,
        [("0", ID_0, "Ants", None, JAN_3, 2), ("é", ID_E, "Bees", None, JAN_1, 1)],
    ),
    "team_name_at_game": (
        LEAGUE_TABLES,
        [
            ("1", "home", "Gnats"),
            ("2", "away", "Gnats"),
            ("3", "home", "Ants"),
            ("3", "away", "Bees"),
        ],
    ),
    "team_standings": (
        LEAGUE_TABLES,
        [
            (2023, "0", "East", 2, 0, 40, 18, 1.0, 1),
            (2023, "é", "East", 0, 2, 18, 40, 0.0, 2),
        ],
    ),
    "box_score_wide": (
        LEAGUE_TABLES,
        [
            (
                "ana",
                "2",
                2023,
                JAN_3,
                "Regular Season",
                "Bees",
                "Ants",
                "Ana Li",
                "Peru",
                "guard",
                True,
                30.0,
                10,
                2,
            ),
            (
                "bo",
                "2",
                2023,
                JAN_3,
                "Regular Season",
                "Bees",
                "Ants",
                None,
                None,
                None,
                True,
                0.0,
                None,
                None,
            ),
        ],
    ),
    "rest_day_effect": (
        LEAGUE_TABLES,
        [
            (None, "home", 2, 1, 7.0),
            (None, "away", 2, 1, -7.0),
            (2, "home", 1, 0, -2.0),
            (2, "away", 1, 1, 2.0),
        ],
    ),
    "attendance_rollup": (
        LEAGUE_TABLES,
        [
            ("all", None, None, None, 4, 2, 400, 200.0, 300),
            ("season", 2023, None, None, 2, 1, 100, 100.0, 100),
            ("season", 2024, None, None, 1, 1, 300, 300.0, 300),
            ("season", None, None, None, 1, 0, None, None, None),
        ],
    ),
    "player_season_totals": (
        LEAGUE_TABLES,
        [
            ("ana", 2023, 2, 2, 60.0, 30, 12, 4, 0.75, None),
            ("ana", 2024, 1, 0, 12.0, 6, 0, 0, None, None),
        ],
    ),
    "player_career_summary": (
        LEAGUE_TABLES,
        [
            ("ana", "Ana Li", 3, 36, 20, 1, 0, JAN_1, AUG_1),
            ("di", "Di Wu", 0, 0, None, 0, 0, None, None),
        ],
    ),
    "player_rolling_form": (
        LEAGUE_TABLES,
        [
            ("ana", "1", JAN_1, 1, 20, 20.0, 20),
            ("ana", "2", JAN_3, 2, 10, 15.0, 30),
            ("ana", "3", AUG_1, 3, 6, 12.0, 36),
        ],
    ),
    "player_win_streaks": (
        LEAGUE_TABLES,
        [
            ("ana", 1, 2, JAN_1, JAN_3),
            ("bo", 1, 1, JAN_1, JAN_1),
            ("cy", 1, 1, JAN_1, JAN_1),
        ],
    ),
    "player_team_stints": (
        LEAGUE_TABLES,
        [("ana", 1, "0", JAN_1, JAN_3, 2), ("ana", 2, "é", AUG_1, AUG_1, 1)],
    ),
    "player_usage_rates": (
        LEAGUE_TABLES,
        [
            ("ana", 2023, "0", 2, 20 / 100, 4 / 30, 12 / 66.25, 30 / 40),
            ("ana", 2024, "é", 1, None, None, None, None),
        ],
    ),
    "position_profile": (
        LEAGUE_TABLES,
        [("guard", "Peru", 2, 190.5, None, 72.0, 18.0, 6.0)],
    ),
    "scoring_by_age": (
        LEAGUE_TABLES,
        [(23, 1, 1, 30.0, 24.0), (24, 2, 1, 21.0, 36 * 16 / 42)],
    ),
    "teammate_pairs": (LEAGUE_TABLES, [("ana", "bo", 1, 1, 30)]),
    "team_season_efficiency": (
        LEAGUE_TABLES,
        [
            (2023, "0", 1, 20.0, 150.0, 50.0, 0.75, 0.0, 0.0, 0.0),
            (2023, "é", 1, 20.0, 50.0, 150.0, 0.25, 0.0, 0.0, 0.0),
        ],
    ),
    "season_scoring_leaders": (
        TEN_GAME_TABLES,
        [
            (2023, "ana", None, 10, 4.5, 1),
            (2023, "bo", None, 10, 4.5, 1),
            (2023, "cy", None, 10, 1.0, 3),
        ],
    ),
    "player_master_table": (
        {
            "players": rows(
                "personid firstname lastname birthdate country",
                *[
                    ("017", "Ana", "Li", "2000-01-02", "Peru"),
                    ("900", "Anna", "LI", "2000-01-02", None),
                ],
            ),
            "player_statistics": rows(
                "personid gameid points",
                *[
                    ("17", "1", "5"),
                    ("900.0", "1", "7"),
                    (" 17", "2", "1"),
                    ("0", "1"),
                    ("", "1"),
                ],
            ),
        },
        [
            ("17", 5, "Anna LI", date(2000, 1, 2), "Peru", None, None, 2, 8),
            ("0", 1, *[None] * 5, 1, 0),
        ],
    ),
}
# SQL pipe operators that narrow large results to the hand-computed rows and columns.
RESULT_FILTERS = {
    **dict.fromkeys(
        ["box_score_drift", "cast_failure_report", "raw_column_profile"],
        "WHERE column_name = 'points'",
    ),
    **dict.fromkeys(
        [
            "player_season_totals",
            "player_rolling_form",
            "player_team_stints",
            "player_usage_rates",
        ],
        "WHERE personid = 'ana'",
    ),
    "player_version_history": "SELECT player_number, version_no, home_country, valid_from, valid_to",
    "surrogate_key_collisions": "DROP key_value",
    "landing_completeness": "WHERE table_name = 'Games'",
    "landing_malformed_records": "SELECT row_id, problem, field_count",
    "score_reconciliation": "WHERE gameid < '3'",
    "team_name_at_game": "WHERE league IS NOT NULL |> SELECT gameid, side, team_name",
    "box_score_wide": "WHERE gameid = '2'",
    "attendance_rollup": "WHERE grain IN ('all', 'season')",
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    root = tmp_path_factory.mktemp("cases")

    def run_case(name: str) -> list:
        for table in SCHEMAS:
            write_table(
                root / name / f"{table}.parquet", table, CASES[name][0].get(table, [])
            )
        result_df = all_jobs()[name](spark, str(root / name))
        return spark.sql(
            f"FROM {{whole}} |> {RESULT_FILTERS.get(name, 'SELECT *')}", whole=result_df
        ).collect()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_case, name) for name in CASES}


@pytest.mark.parametrize("name", CASES)
def test_job_output_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name][1])
