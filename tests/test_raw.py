"""Tests for CSV ingestion from the landing zone. All names and malformed records are synthetic."""

import os

import pytest
from pyspark.sql import functions as F

from hooplake.errors import InvalidDefinitionError, MissingExportError, Refusal
from hooplake.plans.archive import (
    archive_exports,
    archive_landed_exports,
    append_to_landing_log,
)
from hooplake.plans.current import CurrentSnapshot
from hooplake.plans.raw import load_raw, load_raw_layer
from hooplake.sources.history import read_table
from hooplake.sources.landing import LENIENT_CSV, STANDARD_CSV, Landing
from hooplake.sources.records import export_records, land_records, parse_records
from hooplake.sources.scratch import create_work_folder
from hooplake.streaming.loads import stream_landing_to_raw
from hooplake.streaming.totals import stream_weekly_attendance
from tests.support import (
    assert_same_rows,
    day,
    write_landing_files,
    make_history_df,
    session_with,
    write_table,
)

# Maps each CSV record (header a,b,c) to its expected rows with the lenient and the standard parser options.
RECORDS = {
    ' 1 ,"x,y",': [[(" 1 ", "x,y", None)]] * 2,
    '2,""': [[("2", None, None)]] * 2,
    "3,b,c,surplus": [[("3", "b", "c")]] * 2,
    "a,b,c": [[("a", "b", "c")]] * 2,
    "#4,é😀,": [[("#4", "é😀", None)]] * 2,
    "  ": [[]] * 2,
    '5,"O""Neal",c': [[("5", '"O""Neal"', "c")], [("5", 'O"Neal', "c")]],
    '6,"two\nlines",c': [
        [("6", "two", None), ('lines"', "c", None)],
        [("6", "two\nlines", "c")],
    ],
    '7,"a\\b",c': [[("7", "a\\b", "c")]] * 2,
}


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, str(tmp_path))


def make_landing_records_df(
    spark, record_texts, header="a,b,c", path="landing/20250301/Games.csv"
):
    rows = [
        {"file_path": path, "header_line": header, "record_text": text}
        for text in record_texts
    ]
    return make_history_df(spark, "landing_records", rows)


@pytest.mark.parametrize(
    "rules, options", [(0, LENIENT_CSV), (1, STANDARD_CSV)], ids=["lenient", "standard"]
)
def test_files_and_logged_records_parse_identically(spark, tmp_path, rules, options):
    expected = [row for outcomes in RECORDS.values() for row in outcomes[rules]]
    write_landing_files(
        tmp_path, day(1), Games="\n".join(["a,b,c", *filter(str.strip, RECORDS), ""])
    )
    assert_same_rows(
        Landing(spark, str(tmp_path), options).read(day(1), "Games"), expected
    )
    parsed_df = parse_records(
        export_records(make_landing_records_df(spark, RECORDS)),
        create_work_folder(spark),
        options,
    )
    assert_same_rows(parsed_df.drop("dwh_date"), expected)


def test_unnamed_and_duplicate_columns_are_preserved(
    spark, tmp_path, landing, warehouse
):
    header = ',id,"a,b",ID,x.y'
    write_landing_files(tmp_path, day(1), Games=f"{header}\r\n0,1,2,3,4\r\n")
    raw_df = load_raw(day(1), "Games", landing, warehouse.table("raw.Games")).read()
    parsed_df = parse_records(
        export_records(make_landing_records_df(spark, ["0,1,2,3,4"], header)),
        create_work_folder(spark),
    )
    assert [name.lower() for name in raw_df.columns] == parsed_df.columns
    assert (
        raw_df.collect() == parsed_df.collect() == [("0", "1", "2", "3", "4", day(1))]
    )


def test_load_overwrites_table_and_overrides_source_run_date(
    tmp_path, landing, warehouse
):
    write_landing_files(tmp_path, day(1), Games="gameId\n1\n")
    write_landing_files(tmp_path, day(2), Games="arena,dwh_date\n007,1999-01-01\n")
    for day_number in (1, 2):
        table = load_raw(
            day(day_number), "Games", landing, warehouse.table("raw.Games")
        )
    assert table.read().dtypes == [("arena", "string"), ("dwh_date", "date")]
    assert_same_rows(table.read(), [("007", day(2))])


def test_missing_or_empty_file_fails_entire_layer(tmp_path, landing, warehouse):
    write_landing_files(tmp_path, day(1), Games="gameId\n1\n", TeamHistories="")
    with pytest.raises(MissingExportError, match="Players, TeamHistories"):
        load_raw_layer(
            day(1), landing, warehouse, ["Games", "Players", "TeamHistories"]
        )
    assert warehouse.namespaces() == []


def test_part_files_with_different_headers_fail_instead_of_misaligning_columns(
    tmp_path, landing
):
    export_dir = tmp_path / "20250301" / "Games.csv"
    export_dir.mkdir(parents=True)
    (export_dir / "part-0").write_text("a,b\n1,2\n")
    (export_dir / "part-1").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        landing.read(day(1), "Games").collect()


def test_land_records_writes_part_files_and_skips_existing_exports(spark, tmp_path):
    record_texts = [f"{n},b,c" for n in range(50)]
    invalid_path_df = make_landing_records_df(
        spark, ["x"], path="landing/latest/Games.csv"
    )
    landing = land_records(
        make_landing_records_df(spark, record_texts)
        .unionByName(invalid_path_df)
        .repartition(4),
        str(tmp_path),
    )
    land_records(make_landing_records_df(spark, ["sent,again,later"]), str(tmp_path))

    assert [path.name for path in tmp_path.iterdir()] == ["20250301"]
    assert len(landing.read(day(1), "Games").inputFiles()) == 4
    assert_same_rows(
        landing.read(day(1), "Games"), [text.split(",") for text in record_texts]
    )


def test_archive_assigns_row_ids_in_arrival_order(spark, tmp_path):
    session = session_with(spark, {"spark.sql.files.maxPartitionBytes": "300"})
    landing = Landing(session, str(tmp_path))
    history_dir = str(tmp_path / "history")

    def write_games(day_number: int, ids: range) -> None:
        write_landing_files(
            tmp_path, day(day_number), Games="\n".join(["GameID", *map(str, ids)])
        )

    write_games(1, range(1, 301))
    write_games(4, range(301, 601))
    assert archive_exports(landing, history_dir)["games"] == [day(1), day(4)]
    write_games(2, range(601, 651))
    write_games(3, range(0))
    assert archive_exports(landing, history_dir)["games"] == [day(2), day(3)]
    assert not any(archive_exports(landing, history_dir).values())

    games_df = read_table(spark, history_dir, "games")
    assert_same_rows(
        games_df.select("row_id", "gameid"), [(n, str(n)) for n in range(1, 651)]
    )
    assert games_df.filter(F.col("dwh_date") == day(2)).count() == 50


def test_landing_log_stores_each_line_once_with_its_header(spark, tmp_path):
    session = session_with(spark, {"spark.sql.files.maxPartitionBytes": "100"})
    landing = Landing(session, str(tmp_path))
    history_dir = str(tmp_path / "history")
    game_lines = ["a,b", "", '"open', *[f"{n},x" for n in range(80)]]
    write_landing_files(
        tmp_path,
        day(2),
        Games="\r\n".join(["a,b", *game_lines]),
        Schedule="not\nan export",
    )
    assert append_to_landing_log(landing, history_dir) == [day(2)]
    write_landing_files(tmp_path, day(1), Players="c\n7")
    assert append_to_landing_log(landing, history_dir) == [day(1)]
    assert append_to_landing_log(landing, history_dir) == []

    expected = [("landing/20250302/Games.csv", "a,b", text) for text in game_lines]
    expected.append(("landing/20250301/Players.csv", "c", "7"))
    expected_with_ids = [(row_id, *record) for row_id, record in enumerate(expected, 1)]
    assert_same_rows(
        read_table(spark, history_dir, "landing_records"), expected_with_ids
    )
    assert_same_rows(
        stream_landing_to_raw(spark, history_dir),
        [("Games", day(2), 82, 163), ("Players", day(1), 1, 1)],
    )


def test_archive_rejects_unpartitioned_tables(landing, folders):
    with pytest.raises(InvalidDefinitionError):
        archive_exports(landing, folders["empty"])


def test_archive_handles_late_files_schema_evolution_and_redelivery(
    spark, tmp_path, landing
):
    history_dir = str(tmp_path / "history")
    write_landing_files(tmp_path, day(1), Games="gameId,Arena,row_id\n1,Dome,x")
    write_landing_files(tmp_path, day(2), Games="gameId,gameType\n2,Cup")
    os.utime(tmp_path / "20250302/Games.csv", (1, 1))
    assert (
        archive_exports(landing, history_dir)["games"]
        == append_to_landing_log(landing, history_dir)
        == [day(1), day(2)]
    )
    write_landing_files(
        tmp_path, day(2), Games="gameId,gameType,gameDate\n2,Playoffs,2025-03-04"
    )
    assert (
        archive_exports(landing, history_dir)["games"]
        == append_to_landing_log(landing, history_dir)
        == [day(2)]
    )

    archived_df = spark.read.parquet(f"{history_dir}/games.parquet", mergeSchema=True)
    expected = [(1, "2", None, None), (2, "1", "Dome", "x"), (3, "2", None, None)]
    assert_same_rows(
        archived_df.select("row_id", "gameid", "arena", "delivered_row_id"), expected
    )
    assert_same_rows(
        stream_weekly_attendance(spark, history_dir), [(day(3), "Playoffs", 1, 0)]
    )


def test_history_preserves_log_order_across_files_headers_and_runs(
    spark, tmp_path, warehouse
):
    def write_log_record(row_id: int, day_number: int, header: str, text: str) -> None:
        record = {
            "file_path": f"landing/2025030{day_number}/Games.csv",
            "header_line": header,
            "record_text": text,
        }
        path = tmp_path / f"landing_records.parquet/{row_id}.parquet"
        write_table(path, "landing_records", [{"row_id": row_id, **record}])

    for version in range(1, 13):
        layouts = [
            ("gameId,attendance", f"7,{version}"),
            ("ATTENDANCE,gameId", f"{version},7"),
        ]
        write_log_record(10 * version, 5, *layouts[version % 2])
    archive_landed_exports(spark, str(tmp_path), str(warehouse.root))
    write_log_record(200, 4, "gameId,arena", "8,Dome\n9,Hall")
    summary = archive_landed_exports(spark, str(tmp_path), str(warehouse.root))
    assert_same_rows(
        summary, [("games", day(5), 12, 1, 12), ("games", day(4), 2, 13, 14)]
    )

    history_dir = str(warehouse.root / "_history")
    archived_df = spark.read.parquet(f"{history_dir}/games.parquet", mergeSchema=True)
    expected = [(n, str(n), None) for n in range(1, 13)] + [
        (13, None, "Dome"),
        (14, None, "Hall"),
    ]
    assert_same_rows(archived_df.select("row_id", "attendance", "arena"), expected)
    assert (
        CurrentSnapshot(spark, history_dir)
        .games.filter("gameid = '7'")
        .first()
        .attendance
        == 12
    )


def test_parse_records_allows_many_headers_but_limits_distinct_columns(spark):
    def make_records_df(make_header):
        rows = [
            {"file_path": "landing/20250301/Games.csv", "header_line": make_header(n)}
            for n in range(1_024)
        ]
        return export_records(
            make_history_df(
                spark, "landing_records", [{**row, "record_text": "x"} for row in rows]
            )
        )

    def make_case_variant(mask: int) -> str:
        return "".join(
            letter.upper() if mask >> bit & 1 else letter
            for bit, letter in enumerate("attendance")
        )

    assert (
        parse_records(make_records_df(make_case_variant), create_work_folder(spark))
        .filter("attendance = 'x'")
        .count()
        == 1_024
    )
    with pytest.raises(Refusal, match="different columns"):
        parse_records(make_records_df(str), create_work_folder(spark))
