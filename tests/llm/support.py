"""Synthetic texts, tables and helpers shared by the corpus operator tests."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hooplake.crosscheck import load_statement
from hooplake.llm.corpus import resolve_tokenizer_path

SYLLABLES = {
    "en": "th er an ing tion sh wh ea ly ble".split(),
    "de": "sch ung keit ge ver ü ä tz pf lich".split(),
    "ru": "ст ов но ра ко ли ть ен ый ще".split(),
}
FUNCTION_WORDS = {
    "en": ["the", "of", "and"],
    "de": ["der", "die", "und"],
    "ru": ["и", "в", "не"],
}
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = """
    whole found counts ids piece start length rank offset sequence_id draw place kept key host path range verdict
    id score secrets fingerprint n_shingles component_id n_tokens tokenizer slab block floor _lookup_0 a.b
""".split()


def generate_text(word_count: int, seed: int, lang: str = "en") -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        is_function_word = rng.random() < 0.2
        return (
            rng.choice(FUNCTION_WORDS[lang])
            if is_function_word
            else "".join(rng.choices(SYLLABLES[lang], k=3))
        )

    return " ".join(generate_word() for _ in range(word_count))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  Two  spaces,\ttabs\n\n\nand it's 1,234.50 ",
    "É e\u0301 \u0301ß İ ΟΔΟΣ \u00a0 x\u2003 \u3000  y \u0085 z",
    "日本語のテキスト 😀 𠀋 \x00 \x1f",
    "before \n\n<|endoftext|> after <s>",
    "o" * 3_000,
    generate_text(40_000, seed=0),
]
# Unsorted ids, with a duplicate row and a null id.
EDGE_CASE_ROWS = [
    *[(50 - 7 * index, text) for index, text in enumerate(EDGE_CASE_TEXTS)],
    (29, "one"),
    (None, "no id"),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text, lang, source)`` tuples; lang and source are optional."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table).coalesce(3))


def read_document_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Return the expected token ids by encoding each full text with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def run_reference_sql(data_dir: str, query_name: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.execute(load_statement(query_name)).fetchall()
