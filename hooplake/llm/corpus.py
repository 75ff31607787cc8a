"""Shared helpers for reading corpus tables and loading model files."""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.errors import Refusal
from hooplake.sources.files import Location
from hooplake.sources.history import table_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Spark's minimum file split size.
MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table, repartitioning it if it is too small to produce one input split per core."""
    path = table_path(data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    return (
        df.repartition(parallelism)
        if Location.of(spark, path).size() < parallelism * MIN_SPLIT_BYTES
        else df
    )


def sanitize_text(column: str = "text") -> Column:
    """Make a text column safe for Python by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the :func:`sanitize_text` output, to avoid collisions with intermediate columns."""
    return docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise Refusal(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder, name)


def broadcast_model[T](
    spark: SparkSession, model_file: str | Path, loader: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast a model file and return a function that tasks call to load it lazily with ``loader``.

    Python workers reuse broadcast values across tasks, so the loaded model and its caches are reused too.
    Only the driver needs the file, and its size does not depend on the data.
    """
    broadcast = spark.sparkContext.broadcast({"file": Path(model_file).read_bytes()})

    def get_model() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = loader(cache["file"])
        return cache["built"]

    return get_model
