"""Distributed Elo ratings, computed in game order without collecting all games into one task.

A rating depends transitively on all earlier games of the team and its opponents, and leagues linked
by cup games cannot be rated independently. Team-game rows are therefore sorted by team and game order,
assigned a global index (*slot*) and range-partitioned into blocks, one or more per core, that are processed
in parallel. Cross-block dependencies (an opponent's pregame rating, or a team's rating at a block boundary)
arrive as *messages* from the previous superstep. Blocks are never reshuffled: each superstep shuffles
only the messages, and a block is recomputed only if they change one of its input ratings.

Each superstep corrects at least the earliest incorrect value, and each game propagates less than 3% of
an error. The number of supersteps therefore scales with games per team, not with the number of teams.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hooplake.operators.joins import pinned
from hooplake.operators.sequences import with_running_sums
from hooplake.plans.current import CurrentSnapshot, explode_home_away, decided_games
from hooplake.sources.scratch import (
    IterationStateStore,
    materialize,
    materialize_with_count,
)

INITIAL_RATING = 1500.0
HOME_ADVANTAGE = 100
# Rating difference that corresponds to 10:1 odds of winning.
RATING_SCALE = 400
K_FACTOR = 20
# Iteration stops when no rating exchanged between blocks changes by more than this.
CONVERGENCE_TOLERANCE = 1e-10
# Bounds on slots per block: large enough to justify the task overhead, small enough to fit in task memory.
SMALLEST_BLOCK, LARGEST_BLOCK = 1_000, 100_000
# Ratings sent to a block: an update from another block (is_news), or its own state of all ratings received so far.
MESSAGE_SCHEMA = (
    "block bigint, is_news boolean, slots array<bigint>, ratings array<double>"
)


def compute_elo_ratings(games: DataFrame, block_size: int | None = None) -> DataFrame:
    """Return each team's decided game count, final rating and peak rating. ``block_size`` does not affect results."""
    advantage = (
        F.when(F.col("side") == "home", HOME_ADVANTAGE)
        .otherwise(-HOME_ADVANTAGE)
        .alias("edge")
    )
    won = (F.col("margin") > 0).alias("won")
    team_games, row_count = materialize_with_count(
        explode_home_away(decided_games(games)).select(
            "teamid", "game_date", "gameid", advantage, won
        )
    )
    rows_per_core = math.ceil(
        row_count / games.sparkSession.sparkContext.defaultParallelism
    )
    block_size = block_size or min(max(rows_per_core, SMALLEST_BLOCK), LARGEST_BLOCK)
    schedule = materialize(_build_schedule(team_games, block_size))

    # No game uses slot 0, so a dummy update for it safely activates every block in the first superstep.
    messages = schedule.selectExpr(
        "block", "true AS is_news", "array(0L) AS slots", "array(0D) AS ratings"
    )
    store, has_updates = IterationStateStore(), True
    with pinned(schedule, ["block"]) as join_schedule:
        while has_updates:
            next_messages = _run_superstep(
                join_schedule(_group_messages(messages)), block_size
            )
            messages, metrics = store.advance(next_messages, news=F.count_if("is_news"))
            has_updates = metrics["news"] > 0
        by_team = _extract_final_ratings(
            join_schedule(_group_messages(messages))
        ).groupBy("teamid")
        return materialize(
            by_team.agg(
                F.count("*").alias("games_played"),
                F.max_by("after", "slot").alias("rating"),
                F.greatest(F.max("after"), F.lit(INITIAL_RATING)).alias("peak_rating"),
            )
        )


def _build_schedule(team_games: DataFrame, block_size: int) -> DataFrame:
    """Collect each block's ``games`` chronologically, with the team's ``slot`` and the opponent's (``facing``)."""
    # Pad with an empty slot before each team so one team's final rating does not carry over to the next team.
    padded = team_games.unionByName(
        team_games.select("teamid").distinct(), allowMissingColumns=True
    )
    slot = F.col("slot")
    team_game = F.struct("teamid", "slot", "facing", "edge", "won").alias("side")
    return (
        with_running_sums(
            padded, [], ["teamid", "game_date", "gameid"], {"slot": F.lit(1)}
        )
        .filter(F.col("gameid").isNotNull())
        .withColumn("facing", F.sum(slot).over(Window.partitionBy("gameid")) - slot)
        .groupBy(F.floor(slot / block_size).alias("block"))
        .agg(
            F.sort_array(F.collect_list(F.struct("game_date", "gameid", team_game)))[
                "side"
            ].alias("games")
        )
    )


def _group_messages(messages: DataFrame) -> DataFrame:
    """Group messages by block into lists of saved state (``note``) and incoming updates (``news``)."""
    payload = F.struct("slots", "ratings")
    is_update = F.col("is_news")
    state, updates = (
        F.collect_list(F.when(condition, payload))
        for condition in (~is_update, is_update)
    )
    return messages.groupBy("block").agg(state.alias("note"), updates.alias("news"))


def _run_superstep(blocks: DataFrame, block_size: int) -> DataFrame:
    """Run one superstep and return the next messages: every block's state, plus updates from recomputed blocks."""

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, state, updates, games in _rows(batches):
            known_ratings, new_ratings = _read(state), _read(updates)
            has_changed = any(
                abs(rating - known_ratings.get(slot, INITIAL_RATING))
                > CONVERGENCE_TOLERANCE
                for slot, rating in new_ratings.items()
            )
            known_ratings |= new_ratings
            yield pa.record_batch(
                {
                    "block": [block.as_py()],
                    "is_news": [False],
                    "slots": [[*known_ratings]],
                    "ratings": [[*known_ratings.values()]],
                }
            )
            if has_changed:
                yield _build_outgoing_messages(
                    block.as_py(),
                    _compute_block_ratings(games, known_ratings),
                    block_size,
                )

    games_if_needed = F.when(F.size("news") > 0, F.col("games")).alias("games")
    return blocks.select("block", "note", "news", games_if_needed).mapInArrow(
        process_blocks, MESSAGE_SCHEMA
    )


def _extract_final_ratings(blocks: DataFrame) -> DataFrame:
    """Return the ``teamid`` and postgame rating (``after``) for every ``slot``."""

    def compute_ratings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for state, games in _rows(batches):
            yield _compute_block_ratings(games, _read(state)).select(
                ["teamid", "slot", "after"]
            )

    return blocks.select("note", "games").mapInArrow(
        compute_ratings, "teamid string, slot bigint, after double"
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, ...]]:
    """Iterate over rows lazily. Arrow batches are also capped in bytes, so a task holds only a few blocks at a time."""
    return (row for batch in batches for row in zip(*batch.columns))


def _read(messages: pa.ListScalar) -> dict[int, float]:
    slots, ratings = (
        column.flatten().to_numpy().tolist() for column in messages.values.flatten()
    )
    return dict(zip(slots, ratings))


def _compute_block_ratings(
    games: pa.ListScalar, known_ratings: dict[int, float]
) -> pa.RecordBatch:
    """Return a block's team-game rows with the team's rating ``before`` and ``after`` each game."""
    team_games = pa.RecordBatch.from_struct_array(games.values)
    ratings_by_slot = dict(known_ratings)
    before = []
    after = []
    columns = [
        np.asarray(team_games[name]).tolist()
        for name in ("slot", "facing", "edge", "won")
    ]
    for slot, opponent_slot, advantage, won in zip(*columns):
        rating = ratings_by_slot.get(slot, INITIAL_RATING)
        opponent_rating = ratings_by_slot.get(opponent_slot, INITIAL_RATING)
        expected = 1 / (
            1 + 10 ** ((opponent_rating - rating - advantage) / RATING_SCALE)
        )
        ratings_by_slot[slot + 1] = rating + K_FACTOR * (won - expected)
        before.append(rating)
        after.append(ratings_by_slot[slot + 1])
    return team_games.append_column("before", pa.array(before)).append_column(
        "after", pa.array(after)
    )


def _build_outgoing_messages(
    block: int, block_ratings: pa.RecordBatch, block_size: int
) -> pa.RecordBatch:
    """Build one update message for each other block that holds an opponent's slot or a team's next game."""
    slot, opponent_slot, before, after = (
        block_ratings[name].to_numpy() for name in ("slot", "facing", "before", "after")
    )
    dest_blocks = np.append(opponent_slot, slot + 1) // block_size
    send_indices = np.argsort(dest_blocks, kind="stable")
    send_indices = send_indices[dest_blocks[send_indices] != block]
    unique_dest_blocks, start_offsets = np.unique(
        dest_blocks[send_indices], return_index=True
    )
    offsets = np.append(start_offsets, len(send_indices))
    return pa.record_batch(
        {
            "block": unique_dest_blocks,
            "is_news": np.ones(len(unique_dest_blocks), bool),
            "slots": pa.ListArray.from_arrays(
                offsets, np.append(slot, slot + 1)[send_indices]
            ),
            "ratings": pa.ListArray.from_arrays(
                offsets, np.append(before, after)[send_indices]
            ),
        }
    )


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating over its decided games in chronological order, starting from 1500.

    Home advantage is 100 rating points and the K-factor is 20. Ratings are not reset between
    seasons.
    """
    return compute_elo_ratings(CurrentSnapshot(spark, data_dir).games)
