"""Migrate the box-score table from 32-bit to 64-bit keys.

32-bit hash keys start to collide at tens of thousands of rows, and each collision lets one
line overwrite another. The raw history retains both lines, so the table is rebuilt from it.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hooplake.functions.dates import RUN_DATE
from hooplake.functions.keys import wide_key
from hooplake.operators.latest import get_latest_per_key
from hooplake.plans.current import LINE_KEY
from hooplake.plans.entities import GAME_STAT
from hooplake.plans.layers import PROD
from hooplake.plans.production import get_quarantine_table
from hooplake.session import run_concurrently
from hooplake.sources.history import run_dates
from hooplake.sources.warehouse import Table, Warehouse


def rekey_lines(raw: DataFrame, target: Table, key_map: Table) -> None:
    """Write each current line with a 64-bit ``id``, along with a mapping from old keys to new keys.

    Rows with a null player or game id cannot be assigned a unique key and are quarantined.
    """
    lines = GAME_STAT.stage(
        get_latest_per_key(raw, LINE_KEY, deal_out=True, count_first=True),
        *GAME_STAT.ids,
    )
    rekeyed = lines.withColumns({"id": wide_key(*GAME_STAT.ids), "old_id": F.col("id")})
    null_key_rows = raw.filter(F.col("personid").isNull() | F.col("gameid").isNull())
    dates = run_dates(raw)
    outputs = {target: rekeyed, get_quarantine_table(target): null_key_rows}
    run_concurrently(
        raw.sparkSession,
        [partial(table.replace, df, run_dates=dates) for table, df in outputs.items()],
    )

    # Lines are already deduplicated, so only true hash collisions share a window partition.
    has_collision = F.count("*").over(Window.partitionBy("old_id")) > 1
    keys = target.read().select(
        "old_id", F.col("id").alias("new_id"), has_collision.alias("was_shared")
    )
    key_map.replace(keys, partition_by="was_shared")


def rekey_player_stats_64(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the box-score table with 64-bit keys and flag lines whose 32-bit keys collided.

    ``was_shared`` flags the lines that were overwriting each other. The stored key map can be used to
    migrate tables that reference the old keys.
    """
    store = Warehouse(spark, warehouse)
    target = store.table(f"{PROD}.game_stat_64")
    key_map = store.table(f"{PROD}.game_stat_key_map")
    rekey_lines(GAME_STAT.history(spark, data_dir), target, key_map)
    collisions = (
        key_map.read().filter("was_shared").select("old_id", "was_shared").distinct()
    )
    lines = (
        target.read()
        .withColumnRenamed("id", "new_id")
        .join(collisions, "old_id", "left")
    )
    return lines.fillna({"was_shared": False}).select(
        "personid", "gameid", "old_id", "new_id", "was_shared", "points", RUN_DATE
    )
