"""Small edge-case tables with skewed keys, duplicates, hash collisions and malformed values.

All names, ids and corrupted values are synthetic test data.
"""

import random
from datetime import UTC, datetime, timedelta

from hooplake.sources.exports import BOX_SCORE_COUNTS, EXPORTS, POSITIONS
from tests.support import day

RUN_DATES = [day(number) for number in (1, 2, 4, 5)]
# Two ids with the same 32-bit hash.
COLLIDING_IDS = ["104450", "208865"]
EDGE_CASE_IDS = [
    None,
    "",
    " 1",
    "01",
    "1.0",
    "é",
    "1:2",
    "2:1",
    "😀",
    "￮",
    *COLLIDING_IDS,
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "12.7",
    "-12.7",
    "NaN",
    "1e12",
    "n/a",
    " 7 ",
    "7d",
    "+3",
    "2147483647",
    "-2147483648",
]
EDGE_CASE_DATES = [
    None,
    "",
    "01/05/2024",
    "2023-02-29",
    "2024",
    "2024-8",
    " 2024-7-31 ",
    "2024-08-01T00:00:00Z",
]
EDGE_CASE_FLAGS = [None, "", "true", " True", "1", "1.0", "yes", "N", "maybe"]
EDGE_CASE_NAMES = [
    None,
    "",
    " Ana ",
    "ANA",
    "Anä",
    "An😀",
    'D"Ana',
    "Ana, Jr.",
    "Two\nLines",
    "x" * 3000,
]


class RowGenerator:
    """Generates random rows from a fixed seed, so the tables are reproducible across test runs."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def usually(self, default, edge_cases: list, edge_case_rate: float = 0.15):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def id(self, count: int) -> str | None:
        """Return one of ``count`` ids or an edge case, skewed so that about a third of the values are ``0``."""
        return self.usually(
            self.usually(str(self.random.randrange(count)), ["0"], 0.4), EDGE_CASE_IDS
        )

    def number(self, low: int, high: int, edge_case_rate: float = 0.1) -> str | None:
        default = f"{self.random.randint(low, high)}{self.random.choice(['', '.0'])}"
        return self.usually(default, EDGE_CASE_NUMBERS, edge_case_rate)

    def name(self) -> str | None:
        return self.usually(
            self.random.choice(["Ana", "Anna", "Ann", "Bo", "Bob"]),
            EDGE_CASE_NAMES,
            0.25,
        )

    def player_statistics(self) -> dict:
        edge_case_minutes = [None, "0", "-5", "NaN", "Infinity", "31:25", "312.0"]
        return {
            **{name: self.number(0, 12, 0.04) for name in BOX_SCORE_COUNTS},
            "personid": self.id(25),
            "gameid": self.id(90),
            "teamid": self.id(4),
            "win": self.usually(self.random.choice("011"), EDGE_CASE_FLAGS),
            "numminutes": self.usually(
                f"{self.random.uniform(1, 40):.2f}", edge_case_minutes
            ),
            "remark": self.usually(None, EDGE_CASE_NAMES),
        }

    def games(self) -> dict:
        start = datetime(2024, 7, 10, 19, 30) + timedelta(
            self.random.choice([0, 1, 2, 5, 20, 21, 22, 23, 40])
        )
        return {
            "gameid": self.id(80),
            "gamedate": self.usually(
                str(start), [*EDGE_CASE_DATES, "2025-02-28", "2025-03-01"]
            ),
            "hometeamid": self.id(6),
            "awayteamid": self.id(6),
            "gametype": self.usually(
                "Regular Season", [None, "", "Cup", "regular season"]
            ),
            "attendance": self.number(-100, 900),
            "homescore": self.number(80, 90),
            "awayscore": self.number(80, 90),
        }

    def players(self) -> dict:
        return {
            "personid": self.id(40),
            "firstname": self.name(),
            "lastname": self.name(),
            "birthdate": self.usually(
                self.random.choice(["1900-01-01", "2000-02-29"]), EDGE_CASE_DATES
            ),
            "country": self.name(),
            "height": self.usually(
                self.number(70, 72), ["78.75", "-78.5", "0", "Infinity", "6-7"]
            ),
            "bodyweight": self.number(200, 201),
            **{
                name: self.usually(
                    self.random.choice(["True", "False"]), EDGE_CASE_FLAGS
                )
                for name in POSITIONS
            },
        }

    def team_statistics(self) -> dict:
        is_renamed = self.random.random() < 0.1
        return {
            "teamid": self.id(5),
            "teamname": self.name() if is_renamed else "Owls",
            "teamcity": self.name() if is_renamed else None,
            "gameid": self.id(90),
            "teamscore": self.number(80, 90),
        }

    def team_histories(self) -> dict:
        return {
            "teamid": self.id(5),
            "teamname": self.name(),
            "teamcity": self.name(),
            "seasonfounded": self.number(2022, 2024),
            "seasonactivetill": self.number(2023, 2025, 0.4),
            "league": self.usually("North", [None, "", "South"], 0.4),
        }

    def history(self, table_name: str, count: int) -> list[dict]:
        """Generate rows across all run dates, with some duplicated on the same or a different date."""
        rows = [
            {**getattr(self, table_name)(), "dwh_date": self.random.choice(RUN_DATES)}
            for _ in range(count)
        ]
        rows += [
            {**row, "dwh_date": self.random.choice(RUN_DATES)}
            for row in self.random.sample(rows, count // 3)
        ]
        self.random.shuffle(rows)
        return rows

    def record(self, row: dict, header: list[str]) -> str:
        """Format the row as CSV, occasionally emitting a blank line, the wrong field count or the header instead."""

        def format_field(text: str | None) -> str:
            is_unquoted = text is None or (text != "" and not set(text) & set(',"\n'))
            return text or "" if is_unquoted else '"' + text.replace('"', '""') + '"'

        fields = [format_field(row.get(name.lower())) for name in header]
        return ",".join(
            self.usually(
                fields, [[""], ["  "], fields[:2], [*fields, "surplus"], header], 0.1
            )
        )

    def landing_records(self, tables: dict[str, list[dict]]) -> list[dict]:
        """Convert the rows to landing records, with schema drift between and within files and one misnamed file."""
        records = []
        for export in EXPORTS:
            columns = list(export.columns)
            headers = [
                columns,
                [name.upper() for name in reversed(columns)],
                [*columns[:-2], "new.column", "a b"],
            ]
            for row in tables[export.history]:
                run_index = RUN_DATES.index(row["dwh_date"])
                header = self.usually(
                    headers[run_index % 2 * (run_index // 2 + 1)],
                    headers,
                    0.1 * (run_index == 1),
                )
                name = (
                    export.name.lower()
                    if (run_index, export.name) == (2, "Players")
                    else export.name
                )
                path = f"landing/{row['dwh_date']:%Y%m%d}/{name}.csv"
                invalid_paths = [
                    f"{path}\n",
                    f"{path}.tmp",
                    f"../{path}",
                    f"landing/20250230/{name}.csv",
                    "",
                ]
                text = self.record(row, header)
                path = self.usually(path, invalid_paths, 0.03)
                records.append(
                    {
                        "file_path": path,
                        "header_line": ",".join(header),
                        "record_text": text,
                    }
                )
        return records


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all seven tables, keyed by table name."""
    generator = RowGenerator(seed)
    sizes = {
        "player_statistics": 1500,
        "games": 250,
        "players": 120,
        "team_statistics": 150,
        "team_histories": 40,
    }
    tables = {name: generator.history(name, count) for name, count in sizes.items()}
    requested_dates = [
        "2025-03-05",
        "2025-03-02",
        "2025-03-02",
        "2025-03-04",
        "2025-03-05",
        "2025-03-01",
    ]
    requested_dates += [
        None,
        "",
        "2025-03-05\n",
        "2025-3-5",
        "２０２５-03-05",
        "2025-02-30",
        "2025-03-03",
    ]
    start_time = datetime(2025, 3, 6, tzinfo=UTC)
    requests = [
        {
            "request_id": 100 - index,
            "requested_at": start_time + timedelta(index // 2),
            "date_text": text,
        }
        for index, text in enumerate(requested_dates)
    ]
    return {
        **tables,
        "landing_records": generator.landing_records(tables),
        "run_requests": requests,
    }
