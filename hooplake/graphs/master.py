"""Entity resolution: build one master record per person from all their ids and spellings in the exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.casts import as_count
from hooplake.functions.nulls import total
from hooplake.graphs.duplicates import find_likely_duplicates
from hooplake.operators.graph import connected_components
from hooplake.operators.joins import lookup_join
from hooplake.operators.latest import RECENCY_COLUMNS, get_latest_per_key
from hooplake.plans.current import LINE_KEY
from hooplake.plans.entities import GAME_STAT, PLAYER
from hooplake.plans.layers import MART
from hooplake.sources.scratch import materialize
from hooplake.sources.warehouse import Warehouse

INTEGER_PATTERN = r"\A *+([0-9]++)(?:\.0)? *\z"
ATTRIBUTE_COLUMNS = (
    "full_name",
    "birth_date",
    "home_country",
    "height_inches",
    "weight_pound",
)


def assign_master_ids(players: DataFrame, lines: DataFrame) -> DataFrame:
    """Map each non-empty ``personid`` to a ``master_id``: the person's shortest id, with ties going to the smallest.

    Ids are linked transitively when they are duplicate registrations or different formats of the same number.
    """
    ids = (
        players.select("personid")
        .union(lines.dropna(subset=LINE_KEY).select("personid"))
        .distinct()
    )
    digits = F.nullif(F.regexp_extract("personid", INTEGER_PATTERN, 1), F.lit(""))
    numeric_links = ids.select(
        "personid",
        F.lit("number").alias("kind"),
        F.ltrim(digits, F.lit("0")).alias("link"),
    )
    cluster_links = find_likely_duplicates(players).select(
        "personid", F.lit("cluster"), "cluster_id"
    )
    components = connected_components(
        numeric_links.union(cluster_links).filter("personid != ''"),
        "personid",
        ["kind", "link"],
    )
    master_id = F.min_by("personid", F.struct(F.length("personid"), "personid")).alias(
        "master_id"
    )
    return lookup_join(
        components, components.groupBy("component").agg(master_id), "component"
    ).select("personid", "master_id")


def get_latest_master_lines(lines: DataFrame, id_map: DataFrame) -> DataFrame:
    """Return the latest raw box-score line per person and game, with all its columns and its ``master_id``."""
    return get_latest_per_key(
        lookup_join(lines, id_map, "personid", "inner"),
        ["gameid", "master_id"],
        deal_out=True,
    )


def build_master_records(
    players: DataFrame, id_map: DataFrame, master_lines: DataFrame
) -> DataFrame:
    """Return each person's id count, latest non-null value of each attribute, and box-score totals."""

    def get_latest_non_null(column: str) -> Column:
        return F.max_by(
            column, F.when(F.isnotnull(column), F.struct(*RECENCY_COLUMNS))
        ).alias(column)

    totals = master_lines.groupBy("master_id").agg(
        F.count("*").alias("line_count"), total(as_count("points")).alias("points")
    )
    return (
        id_map.join(players, "personid", "left")
        .groupBy("master_id")
        .agg(
            F.count("*").alias("id_count"), *map(get_latest_non_null, ATTRIBUTE_COLUMNS)
        )
        .join(totals, "master_id", "left")
        .fillna({"line_count": 0, "points": 0})
    )


def player_master_table(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Merge all ids of a person into one master record, and store their box-score lines under it.

    Also writes the mapping from each id to its master id, so that other tables can be rekeyed.
    """
    store = Warehouse(spark, warehouse)
    lines = GAME_STAT.history(spark, data_dir)
    player_table, id_table, line_table = [
        store.table(f"{MART}.master_{name}") for name in ("player", "id", "line")
    ]
    latest_players = get_latest_per_key(
        PLAYER.history(spark, data_dir), ["personid"], deal_out=True
    )
    players = materialize(PLAYER.stage(latest_players, "personid", "row_id"))
    id_table.replace(assign_master_ids(players, lines), partition_by=None)
    line_table.replace(get_latest_master_lines(lines, id_table.read()))
    player_table.replace(
        build_master_records(players, id_table.read(), line_table.read()),
        partition_by=None,
    )
    return player_table.read()
