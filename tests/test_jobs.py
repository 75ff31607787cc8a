"""Test every registered job on typical, edge-case and empty datasets, against reference SQL where available."""

import pytest

from hooplake.crosscheck import load_statement, statement_files
from hooplake.jobs import all_jobs
from tests.support import assert_same_rows, assert_scalable, connect, expected_rows

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
}


@pytest.mark.parametrize("kind", ["small", "awkward", "empty"])
@pytest.mark.parametrize("job", all_jobs())
def test_job(job_result, folders, job, kind):
    columns, rows, plan = job_result(job, kind)
    assert_scalable(plan)
    if job in statement_files():
        with connect(folders[kind]) as connection:
            expected = connection.execute(load_statement(job))
            assert columns == [
                (name, SPARK_TYPES[str(sql_type)])
                for name, sql_type, *_ in expected.description
            ]
            assert_same_rows(rows, expected.fetchall())
    elif kind == "empty":
        assert rows == []


@pytest.mark.parametrize("kind", ["small", "awkward"])
def test_rekeyed_lines_get_distinct_keys(job_rows, folders, kind):
    rows = [row.asDict() for row in job_rows("rekey_player_stats_64", kind)]
    new_ids = {row.pop("new_id") for row in rows}
    expected = expected_rows(folders[kind], "lines_with_old_keys")
    assert_same_rows([row.values() for row in rows], expected)
    assert len(new_ids - {None}) == len(expected)


@pytest.mark.parametrize("kind", ["small", "awkward"])
def test_backfill_assigns_unique_wide_key_per_natural_key(job_rows, folders, kind):
    rows = job_rows("backfill_wide_keys", kind)
    assert_same_rows(
        [(*row[:4], *row[-2:]) for row in rows],
        expected_rows(folders[kind], "backfilled_natural_keys"),
    )
    assert len(
        {(row.entity, row.key_value) for row in rows if row.key_value is not None}
    ) == len(rows)
    keys = {(row.entity, row.gameid, row.personid): row.key_value for row in rows}
    for row in rows:
        if row.entity == "game_stat" and row.gameid is not None:
            assert (
                row.player_key
                == keys.get(("player", None, row.personid), row.player_key)
                is not None
            )
            assert (
                row.game_key
                == keys.get(("game", row.gameid, None), row.game_key)
                is not None
            )
        else:
            assert row.player_key is row.game_key is None
