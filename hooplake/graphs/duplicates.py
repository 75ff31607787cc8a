"""Detect players registered more than once under names that differ by one character.

Names are never compared pairwise. Each name is expanded into match keys that only matching names
share, so the cost stays linear in the row count even for placeholder birth dates and common names.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hooplake.operators.graph import connected_components
from hooplake.operators.joins import lookup_join
from hooplake.plans.current import CurrentSnapshot
from hooplake.sources.scratch import materialize

MATCH_KEY_COLUMNS = ("birth_date", "before", "after")


def find_likely_duplicates(players: DataFrame) -> DataFrame:
    """Cluster current players transitively by equal birth date and a name edit distance of at most one."""
    name = F.concat(
        F.lower(F.trim("first_name")), F.lit(" "), F.lower(F.trim("last_name"))
    )
    player_names = players.select("personid", "birth_date", name.alias("name")).dropna()
    candidates = materialize(_filter_match_candidates(player_names))

    distinct_names = candidates.groupBy("birth_date", "name").agg(
        F.min("personid").alias("personid")
    )
    # Use the full name as a match key to link each player to the representative of their spelling.
    exact_keys = candidates.select(
        "personid",
        "birth_date",
        F.xxhash64("name").alias("before"),
        F.lit(0).alias("after"),
    )
    return (
        connected_components(
            _generate_gap_patterns(distinct_names).unionByName(exact_keys),
            "personid",
            MATCH_KEY_COLUMNS,
        )
        .filter("component_size > 1")
        .toDF("personid", "cluster_id", "cluster_size")
    )


def _filter_match_candidates(player_names: DataFrame) -> DataFrame:
    """Keep rows that share a birth date and the first or last half of their name with another row.

    A single edit leaves one half of the longer name unchanged, so this blocking step loses no matches.
    """
    name = F.col("name")
    half_length = F.floor(F.col("longer") / 2).cast("int")
    halves = {"first": F.left(name, half_length), "last": F.right(name, half_length)}
    half_hashes = [
        F.xxhash64("birth_date", "longer", F.lit(side), text)
        for side, text in halves.items()
    ]
    blocking_keys = player_names.withColumn(
        "longer", F.explode(F.array(F.length(name), F.length(name) + 1))
    ).select("personid", F.explode(F.array(*half_hashes)).alias("half"))
    shared_keys = blocking_keys.groupBy("half").count().filter("count > 1")
    return player_names.join(
        lookup_join(blocking_keys, shared_keys, "half", "left_semi"),
        "personid",
        "left_semi",
    )


def _generate_gap_patterns(player_names: DataFrame) -> DataFrame:
    """Hash the text ``before`` and ``after`` every possible zero- or one-character gap in ``name``.

    Two names are within one insertion, deletion or substitution if and only if they share such a pattern.
    Each character is hashed with its offset from the start and from the end. Prefix and suffix hashes
    are running XORs of those hashes, so the cost is linear in the name's length.
    """
    # Append an empty string as an end-of-name sentinel.
    characters = F.array_append(F.regexp_extract_all("name", F.lit("(?s)."), 0), "")
    char_arrays = player_names.select(
        "personid",
        "birth_date",
        F.length("name").alias("length"),
        characters.alias("characters"),
    )
    exploded = char_arrays.select(
        "personid",
        "birth_date",
        "length",
        F.posexplode("characters").alias("place", "character"),
    )

    forward_hash = F.xxhash64("character", "place")
    reverse_hash = F.xxhash64("character", F.col("length") - F.col("place"))
    preceding_window = Window.partitionBy("personid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    hashed = exploded.withColumns(
        {
            "before": F.zeroifnull(
                F.bit_xor(forward_hash).over(preceding_window.orderBy("place"))
            ),
            "beyond": F.bit_xor(reverse_hash).over(
                preceding_window.orderBy(F.desc("place"))
            ),
        }
    )
    suffix_hashes = F.array("beyond", F.zeroifnull("beyond").bitwiseXOR(reverse_hash))
    return hashed.select(
        "personid", "birth_date", "before", F.explode(suffix_hashes).alias("after")
    ).dropna()


def duplicate_player_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people registered under several player ids with slightly different spellings.

    Their career stats are split across those ids. Returns one row per clustered player, with the
    cluster's smallest player id as the cluster id.
    """
    return find_likely_duplicates(CurrentSnapshot(spark, data_dir).players)
