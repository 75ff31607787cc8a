"""Tests for staging with built-in entities and SQL templates. All names and IDs are synthetic."""

from datetime import date

import pytest

from hooplake.errors import (
    InvalidDefinitionError,
    InvalidRunDateError,
    MissingTableError,
)
from hooplake.operators.shapes import create_literal_df
from hooplake.plans.entities import ENTITIES, GAME, GAME_STAT, PLAYER, TEAM
from hooplake.plans.staging import stage_entity, stage_with_sql
from tests.support import (
    assert_same_rows,
    day,
    make_history_df,
    get_physical_plan,
    session_with,
)


def test_player_staging_casts_types_and_derives_columns(spark):
    raw_row = {
        "personid": "0",
        "firstname": "Ana",
        "lastname": "Bo",
        "birthdate": "1990-2-3",
        "country": "Utopia",
        "height": "78.5",
        "bodyweight": "225",
        "guard": "true",
        "forward": "True",
        "center": "True",
    }
    assert PLAYER.stage(
        make_history_df(spark, "players", [raw_row])
    ).first().asDict() == {
        "player_id": 735846435,
        "player_number": "0",
        "first_name": "Ana",
        "last_name": "Bo",
        "full_name": "Ana Bo",
        "birth_date": date(1990, 2, 3),
        "home_country": "Utopia",
        "height_inches": 78.5,
        "height_foot_inches": "6,6",
        "height_cm": 199.39,
        "weight_pound": 225.0,
        "weight_kg": 102.06,
        "is_guard": True,
        "is_forward": True,
        "is_center": True,
        "playing_positions": "forward,center",
        "dwh_date": day(1),
    }


def test_missing_player_fields_are_null_but_positions_are_empty_string(spark):
    staged_row = (
        PLAYER.stage(make_history_df(spark, "players", [{"firstname": "Ana"}]))
        .first()
        .asDict()
    )
    non_null_fields = {
        name: value for name, value in staged_row.items() if value is not None
    }
    assert non_null_fields == {
        "player_id": 42,
        "first_name": "Ana",
        "playing_positions": "",
        "dwh_date": day(1),
    }


def test_is_win_requires_exact_string_match(spark):
    stats_df = make_history_df(
        spark,
        "player_statistics",
        [{"win": text} for text in ("1", "1.0", "True", None)],
    )
    assert [row.is_win for row in GAME_STAT.stage(stats_df).collect()] == [
        True,
        False,
        False,
        False,
    ]


def test_team_staging_deduplicates_per_city(spark):
    rows = [
        {"teamid": "0", "teamname": "Owls", "teamcity": city}
        for city in ("Ur", "Ur", None, None)
    ]
    staged_df = TEAM.stage(make_history_df(spark, "team_statistics", rows))
    assert_same_rows(
        staged_df, [("0", 735846435, "Owls", city, day(1)) for city in ("Ur", None)]
    )


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_staging_is_independent_of_ansi_mode(spark, folders, entity):
    sessions = [
        session_with(spark, {"spark.sql.ansi.enabled": mode})
        for mode in ("true", "false")
    ]
    assert_same_rows(
        *[
            entity.stage(entity.history(session, folders["awkward"]))
            for session in sessions
        ]
    )


def test_game_stat_staging_prunes_columns_and_pushes_down_filter_without_shuffle(
    spark, folders
):
    raw_df = GAME_STAT.history(spark, folders["small"])
    staged_df = GAME_STAT.stage_day(day(9), {GAME_STAT.export.name: raw_df})
    assert "Exchange" not in get_physical_plan(
        staged_df
    ) and "remark" not in get_physical_plan(staged_df)
    assert "EqualTo(dwh_date,2025-03-09)" in get_physical_plan(staged_df)


def test_staging_filters_by_run_date_and_resolves_columns_case_insensitively(
    spark, warehouse
):
    raw_df = create_literal_df(
        spark, [("0", day(1)), ("", day(2))], "GameID string, dwh_date date"
    )
    target = warehouse.table("staging.game")
    for day_number in (2, 1):
        stage_entity(GAME, day(day_number), raw_df, target)
    assert_same_rows(target.read(), [(735846435, None, 42, 42, None, None, day(1))])


class TestTemplates:
    @pytest.fixture
    def target(self, spark, warehouse):
        teams_df = create_literal_df(
            spark, [("7", day(1)), ("8", day(2))], "teamId string, dwh_date date"
        )
        warehouse.table("raw.Teams").replace(teams_df)
        return warehouse.table("staging.own")

    def test_placeholders_are_substituted(self, target):
        template = """
            SELECT a.teamid, '{{kept}}' AS braces, '{dwh_date}' AS dwh_date
            FROM {schema}.teams AS a JOIN {schema}.`Teams` AS b USING (teamid)
            WHERE a.dwh_date = date'{dwh_date}' AND b.dwh_date = '{dwh_date}'
        """
        stage_with_sql(template, "2025-03-02", "raw", target)
        assert_same_rows(target.read(), [("8", "{kept}", day(2))])

    def test_invalid_input_is_rejected_before_any_write(self, target):
        with pytest.raises(InvalidRunDateError):
            stage_with_sql(
                "SELECT * FROM {schema}.Teams", "2025-03-02' OR '1'='1", "raw", target
            )
        with pytest.raises(MissingTableError):
            stage_with_sql("SELECT * FROM {schema}.Arenas", day(1), "raw", target)
        for template in (
            "SELECT {other} FROM {schema}.Teams",
            "SELECT teamid FROM {schema}.Teams",
            "SELECT 1",
        ):
            with pytest.raises(InvalidDefinitionError):
                stage_with_sql(template, day(1), "raw", target)
        assert not target.exists()

    def test_run_date_missing_from_raw_leaves_target_unchanged(self, target):
        template = "SELECT * FROM {schema}.Teams WHERE dwh_date = '{dwh_date}'"
        stage_with_sql(template, day(1), "raw", target)
        with pytest.raises(MissingTableError, match="2025-03-03"):
            stage_with_sql(template, day(3), "raw", target)
        assert_same_rows(target.read(), [("7", day(1))])
