"""URL filtering via a sort-merge range join of URLs with allow and block rules.

Reversing the labels of ``www.example.org`` gives the join key ``org.example.www.``, so a host and its subdomains
form one contiguous key interval. Intervals are either nested or disjoint, so a sweep over the sorted keys needs
only a stack. Rules and URLs are both DataFrames, and neither side is broadcast.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.errors import InvalidDefinitionError
from hooplake.llm.corpus import read_corpus, sanitize_text
from hooplake.operators.shapes import create_literal_df

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
RULES_SCHEMA = "host string, path string, verdict string"
CRAWL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]
# Sample size for choosing range boundaries. Boundaries affect only partition balance, never a verdict.
SAMPLED_KEYS_PER_RANGE = 40
MAX_BOUNDARY_LENGTH = 300


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    ranges: int | None = None,
) -> DataFrame:
    """Return each page's id, the ``host`` and ``path`` of its ``url``, the best matching ``rule`` and the ``verdict``.

    A rule has a ``host``, a ``path`` and a ``verdict``. It matches URLs on that host or any subdomain by path prefix.
    Precedence goes to the longest combined host and path, then the longer host, then block over allow.
    Unmatched pages get the ``default`` verdict. A URL that is null or lacks ``://`` has an empty host and path, and
    matches no rule. A null rule path is treated as empty, and a rule with no host or an invalid verdict raises an
    error. Duplicate pages and null ids are preserved, extra columns are ignored, and either input may be empty.
    """
    rules = rules.select(
        _ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    )
    is_valid = (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    if invalid_rule := rules.filter(~is_valid.eqNullSafe(True)).first():
        raise InvalidDefinitionError(
            f"a rule needs a host and the verdict {ALLOW} or {BLOCK}, unlike {tuple(invalid_rule)}"
        )
    rules = rules.withColumn("key", _reverse_host())

    host, path = (
        F.regexp_extract(sanitize_text("url"), HOST_AND_PATH, group) for group in (1, 2)
    )
    urls = pages.select(
        F.col(id_column).alias("id"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
    )
    # Salt the key so a skewed host can span ranges. The salt has no dot, so the key stays in the same intervals.
    urls = urls.withColumn(
        "key", F.concat(_reverse_host(), F.lit(" "), F.hex(F.xxhash64("id", "path")))
    )

    ranges = ranges or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    boundaries = _sample_range_boundaries(
        urls.select("key").union(rules.select("key")), ranges
    )

    @F.arrow_udf("int")
    def get_range_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in keys.to_pylist()], pa.int32()
        )

    # Replicate each rule to every range its interval overlaps. "/" sorts right after ".", giving the upper bound.
    spans = rules.withColumns(
        {"first": get_range_id("key"), "last": get_range_id(_reverse_host(end="/"))}
    )
    replicated_rules = spans.withColumn(
        "range", F.explode(F.sequence("first", "last"))
    ).drop("first", "last")
    merged = urls.withColumn("range", get_range_id("key")).unionByName(
        replicated_rules, allowMissingColumns=True
    )
    # Partition by range id, since hash partitioning would give some tasks several ranges and leave a third empty.
    sorted_df = merged.repartitionById(
        len(boundaries) + 1, "range"
    ).sortWithinPartitions("key")
    schema = f"id {urls.schema['id'].dataType.simpleString()}, host string, path string, rule string, verdict string"
    result = sorted_df.mapInArrow(_match_sorted_urls, schema).withColumn(
        "verdict", F.coalesce("verdict", F.lit(default))
    )
    return result.withColumnRenamed("id", id_column)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _reverse_host(end: str = ".") -> Column:
    return F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit(end))


def _sample_range_boundaries(keys: DataFrame, ranges: int) -> list[str]:
    sample_size = ranges * SAMPLED_KEYS_PER_RANGE
    sampled_keys = keys.sample(
        min(1.0, sample_size / max(keys.count(), 1)), seed=0
    ).limit(2 * sample_size)
    sorted_keys = sorted(
        key
        for (key,) in sampled_keys.select(
            F.substring("key", 1, MAX_BOUNDARY_LENGTH)
        ).collect()
    )
    return sorted_keys[:: max(1, len(sorted_keys) // ranges)][1:]


@dataclass
class _HostRules:
    """Rules for one host: the verdict for each path prefix, and the distinct prefix lengths."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != BLOCK:
            self.verdicts[path] = verdict
        self.lengths.add(len(path))

    def fitting(self, path: str) -> list[tuple[str, str]]:
        prefixes = (path[:length] for length in self.lengths)
        return [
            (self.host + prefix, self.verdicts[prefix])
            for prefix in prefixes
            if prefix in self.verdicts
        ]


def _match_sorted_urls(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match URLs to rules in key order, keeping a stack of the hosts whose intervals contain the current key."""
    stack: list[_HostRules] = []
    for batch in batches:
        best_matches = []
        for key, host, path, verdict in zip(
            *[batch[name].to_pylist() for name in ("key", "host", "path", "verdict")]
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                matches = [
                    rule
                    for host_rules in reversed(stack)
                    for rule in host_rules.fitting(path)
                ]
                best_matches.append(
                    max(matches, key=lambda rule: len(rule[0]), default=(None, None))
                )
                continue
            if not stack or stack[-1].key != key:
                stack.append(_HostRules(key, host))
            stack[-1].add(path, verdict)
        urls = batch.filter(batch["verdict"].is_null()).select(["id", "host", "path"])
        urls = urls.append_column(
            "rule", pa.array([rule for rule, _ in best_matches], pa.string())
        )
        yield urls.append_column(
            "verdict", pa.array([verdict for _, verdict in best_matches], pa.string())
        )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an allow or block verdict for each page by applying the crawl rules to its URL."""
    return apply_url_rules(
        read_corpus(spark, data_dir, "pages"),
        create_literal_df(spark, CRAWL_RULES, RULES_SCHEMA),
    )
