"""Test connected components, shortest paths, duplicate detection and partnerships against brute-force references."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

import pytest

from hooplake.graphs.duplicates import find_likely_duplicates
from hooplake.graphs.partnerships import compute_partnerships
from hooplake.operators import graph
from hooplake.operators.graph import connected_components, find_nearest_sources
from hooplake.plans.current import CurrentSnapshot, current_players
from tests.support import (
    query_duckdb,
    assert_same_rows,
    expected_rows,
    make_history_df,
    get_physical_plan,
)

DATASET_KINDS = ["small", "awkward"]


def build_adjacency(nodes: Iterable[str], edges: Iterable[tuple]) -> dict[str, set]:
    neighbors = {node: set() for node in nodes}
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    return neighbors


def distances_from(start: str, neighbors: dict[str, set]) -> dict[str, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in neighbors[node] - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


def reference_components(neighbors: dict[str, set]) -> list[tuple]:
    reachable = {node: distances_from(node, neighbors) for node in neighbors}
    return [
        (node, min(component), len(component)) for node, component in reachable.items()
    ]


def build_teammate_graph(data_dir: str) -> dict[str, set]:
    lines = query_duckdb(
        data_dir,
        "SELECT personid, gameid, teamid FROM current_line WHERE personid NOT IN ('0', '')",
    )
    rosters = defaultdict(list)
    for person_id, game_id, team_id in lines:
        if team_id is not None:
            rosters[game_id, team_id].append(person_id)
    edges = [pair for roster in rosters.values() for pair in combinations(roster, 2)]
    return build_adjacency([line[0] for line in lines], edges)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def reference_clusters(players: list[tuple]) -> list[tuple]:
    """Compute duplicate clusters by brute force from (ID, birth date, first name, last name) tuples."""
    normalized = [
        (person_id, birth_date, f"{first.strip(' ')} {last.strip(' ')}".lower())
        for person_id, birth_date, first, last in players
    ]
    edges = [
        (left[0], right[0])
        for left, right in combinations(normalized, 2)
        if left[1] == right[1]
        and abs(len(left[2]) - len(right[2])) <= 1
        and edit_distance(left[2], right[2]) <= 1
    ]
    return [
        row
        for row in reference_components(
            build_adjacency([row[0] for row in normalized], edges)
        )
        if row[2] > 1
    ]


@pytest.mark.parametrize("kind", DATASET_KINDS)
def test_teammate_components(job_rows, folders, kind):
    assert_same_rows(
        job_rows("teammate_components", kind),
        reference_components(build_teammate_graph(folders[kind])),
    )


@pytest.mark.parametrize("kind", DATASET_KINDS)
def test_teammate_distance(job_rows, folders, kind):
    teammates = build_teammate_graph(folders[kind])
    source_ids = {
        person_id
        for (person_id,) in query_duckdb(
            folders[kind], "SELECT personid FROM current_line WHERE points >= 50"
        )
    }
    expected = []
    for person_id in teammates:
        reachable = [
            (hops, node)
            for node, hops in distances_from(person_id, teammates).items()
            if node in source_ids
        ]
        expected.append((person_id, *min(reachable, default=(None, None))))
    assert_same_rows(job_rows("teammate_distance", kind), expected)


@pytest.mark.parametrize("kind", DATASET_KINDS)
def test_duplicate_player_clusters(job_rows, folders, kind):
    players = query_duckdb(
        folders[kind],
        "SELECT personid, birth_date, first_name, last_name FROM current_player",
    )
    expected = reference_clusters([player for player in players if None not in player])
    assert expected
    assert_same_rows(job_rows("duplicate_player_clusters", kind), expected)


def test_duplicate_detection_handles_all_edit_types_and_name_lengths(spark):
    # Generate names from a three-character alphabet so that many pairs have an edit distance of 1.
    rng = random.Random(3)

    def random_name() -> str:
        return "".join(rng.choices("aÉ😀", k=rng.randint(0, 4)))

    players = [
        (str(i), f"2000-01-{rng.randint(1, 9):02}", random_name(), random_name())
        for i in range(300)
    ]
    rows = [
        dict(zip(("personid", "birthdate", "firstname", "lastname"), player))
        for player in players
    ]
    assert_same_rows(
        find_likely_duplicates(
            current_players(make_history_df(spark, "players", rows))
        ),
        reference_clusters(players),
    )


def test_long_names_are_compared_without_truncation(spark):
    # These synthetic names are too long for any algorithm that is quadratic in name length.
    prefix = "é" * 100_000
    spellings = [f"{prefix}ab", f"{prefix}b", f"{prefix}xy"]
    rows = [
        {"personid": str(n), "birthdate": "2000", "firstname": "A", "lastname": s}
        for n, s in enumerate(spellings)
    ]
    assert_same_rows(
        find_likely_duplicates(
            current_players(make_history_df(spark, "players", rows))
        ),
        [("0", "0", 2), ("1", "0", 2)],
    )


def make_chain_graph(spark, length: int):
    """Build group memberships for a path graph whose first node is a source, plus one node with a null group."""
    rows = [
        (f"{node:04}", node + offset, node == 0)
        for node in range(length)
        for offset in (0, 1)
    ]
    return spark.createDataFrame(
        [*rows, ("alone", None, False)], "name string, pair int, is_source boolean"
    )


@pytest.mark.parametrize("last_step_links", [0, 100])
def test_long_chain_forms_single_component(spark, last_step_links):
    expected = [(f"{node:04}", "0000", 500) for node in range(500)] + [
        ("alone", "alone", 1)
    ]
    assert_same_rows(
        connected_components(
            make_chain_graph(spark, 500), "name", ["pair"], last_step_links
        ),
        expected,
    )


def test_bfs_continues_past_max_levels_per_plan(spark, monkeypatch):
    monkeypatch.setattr(graph, "MOST_LEVELS_IN_PLAN", 3)
    expected = [(f"{node:04}", node, "0000") for node in range(7)] + [
        ("alone", None, None)
    ]
    assert_same_rows(
        find_nearest_sources(make_chain_graph(spark, 7), "name", ["pair"], "is_source"),
        expected,
    )


def test_partnerships_are_complete_when_rosters_are_split_into_bands(spark, folders):
    result_df = compute_partnerships(
        CurrentSnapshot(spark, folders["awkward"]).lines, band_size=3
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    assert_same_rows(result_df, expected_rows(folders["awkward"], "teammate_pairs"))
