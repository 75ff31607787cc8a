"""Exact Jaccard similarity self-join of documents on word shingles, using prefix trees.

1. Deduplicate documents with identical shingle sets, keeping the smallest id as the representative.
2. Filter out documents that have too many unshared shingles to match any other document.
3. Sort each remaining set by global shingle frequency, rarest first, so that similar sets share a shingle in
   their short prefixes. Each such shingle maps to a leader, and a set joins the group of each of its leaders.
4. Partition groups into tiles of bounded size, and join each tile using a :class:`~hooplake.llm.set_trie.SetTrie`.

No step caps the matches per document. Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.errors import InvalidDefinitionError
from hooplake.functions.nulls import total
from hooplake.llm.arrays import pack_lists, split_batches
from hooplake.llm.corpus import read_corpus, select_texts
from hooplake.llm.jaccard_tiles import linked_pairs, linked_roots
from hooplake.llm.shingles import compute_fingerprints, build_shingle_sets
from hooplake.llm.unshared import count_unshared_shingles
from hooplake.operators.graph import connected_components
from hooplake.operators.joins import estimate_broadcast_bytes, lookup_join
from hooplake.operators.latest import get_latest_per_key
from hooplake.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    create_work_folder,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# The prefilter counts this multiple of the unshared fraction that rules a document out, so it drops documents
# with over a third of their shingles unshared. Documents it misses only cost extra join work.
PREFILTER_MARGIN = 3
# Approximate shingles per tile side. Each set counts as at least SET_WEIGHT, which bounds the sets per tile.
TILE_SHINGLES = 100_000
SET_WEIGHT = 400


class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Null texts and texts without words have an empty set and match nothing. Texts are never truncated.
    Rows with a null id are dropped. Rows that share an id are treated as one document, using the largest
    of their sets. Other columns are ignored, and empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        words: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
        tile_shingles: int = TILE_SHINGLES,
    ):
        if words < 1 or not 0 < threshold <= 1:
            raise InvalidDefinitionError(
                "a shingle needs at least one word, and the threshold must be above 0 and at most 1"
            )
        self._texts = select_texts(docs).filter("doc_id IS NOT NULL")
        self._words = words
        self._tile_shingles = tile_shingles
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)

    @cached_property
    def members(self) -> DataFrame:
        """One row per ``doc_id``, with ``is_repeated``, ``n_shingles`` and the ``representative`` of its set."""
        min_ids = (
            self._profiles.filter("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("first"))
        )
        representative = F.coalesce("first", "doc_id").alias("representative")
        joined = lookup_join(self._profiles, min_ids, "fingerprint")
        return materialize(
            joined.select("doc_id", "is_repeated", "n_shingles", representative)
        )

    def links(self) -> DataFrame:
        """Return every matching pair of representatives (``doc_id`` < ``other_id``) with its ``similarity``."""
        tiles = self._crossed_tiles(self._groups)
        return self._join_tiles(
            tiles, linked_pairs, "doc_id long, other_id long, similarity double"
        ).distinct()

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        Already connected documents need no comparison, so a large group is first joined within random tiles
        at linear cost. Only members outside its largest component are then compared with the whole group.
        """
        forest = materialize(self._forest(self._random_tiles()))
        labels = _label_components(forest)
        unresolved, unresolved_count = materialize_with_count(self._strays(labels))
        if unresolved_count:
            labels = _label_components(
                forest.unionByName(self._forest(self._crossed_tiles(unresolved)))
            )
        labelled = lookup_join(
            self.members,
            labels.withColumnRenamed("doc_id", "representative"),
            "representative",
        )
        return labelled.select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "representative").alias("component_id"),
        )

    @cached_property
    def _profiles(self) -> DataFrame:
        """One row per ``doc_id``, with its set's size and fingerprint and an ``is_repeated`` flag for duplicate ids."""
        words = self._words

        def profile_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                hashes, offsets = build_shingle_sets(batch["text"], words)
                columns = [
                    batch["doc_id"],
                    np.diff(offsets),
                    compute_fingerprints(hashes, offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "n_shingles", "fingerprint"])

        profiles = self._texts.mapInArrow(
            profile_batches, "doc_id long, n_shingles long, fingerprint binary"
        )
        largest_set = F.max(F.struct("n_shingles", "fingerprint")).alias("set")
        profiles_by_id = profiles.groupBy("doc_id").agg(
            largest_set, (F.count("*") > 1).alias("is_repeated")
        )
        return materialize(profiles_by_id.select("doc_id", "set.*", "is_repeated"))

    def _candidate_sets(self) -> DataFrame:
        """Return the ``shingles`` of each representative with enough shared shingles for a possible match."""
        words = self._words
        fraction = min(1.0, PREFILTER_MARGIN * float(1 - self._threshold))
        unshared = count_unshared_shingles(
            self._texts,
            words,
            fraction,
            self._profiles.agg(total("n_shingles")).first()[0],
        )
        representatives = self._profiles.join(
            self.members.filter("doc_id = representative"), "doc_id", "left_semi"
        )
        with_unshared = representatives.filter("n_shingles > 0").join(
            unshared, "doc_id", "left"
        )
        has_min_overlap = (
            F.col("n_shingles") - F.zeroifnull("unshared") >= self._least_overlap()
        )
        candidates, metrics = materialize_with_metrics(
            with_unshared.filter(has_min_overlap | F.col("is_repeated")).select(
                "doc_id", "fingerprint", "is_repeated"
            ),
            bytes=estimate_broadcast_bytes(["doc_id", "fingerprint"]),
        )

        def shingle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                hashes, offsets = build_shingle_sets(batch["text"], words)
                sets = pack_lists(hashes.view(np.int64), offsets)
                output_batch = batch.select(["doc_id", "is_repeated"]).append_column(
                    "shingles", sets
                )
                yield output_batch.filter(
                    pc.equal(
                        batch["fingerprint"], compute_fingerprints(hashes, offsets)
                    )
                )

        texts = lookup_join(
            self._texts, candidates, "doc_id", "inner", measured_bytes=metrics["bytes"]
        )
        return texts.mapInArrow(
            shingle_batches, "doc_id long, is_repeated boolean, shingles array<long>"
        )

    @cached_property
    def _ordered_sets(self) -> DataFrame:
        """The candidates' shared ``shingles`` and their ``frequencies``, rarest first, with the ``prefix`` length."""
        with create_work_folder(self._texts.sparkSession) as folder:
            sets = materialize(self._candidate_sets(), folder)
            sets = sets.filter("NOT is_repeated").unionByName(
                sets.filter("is_repeated").distinct()
            )
            doc_shingles = sets.select("doc_id", F.explode("shingles").alias("shingle"))
            frequencies = (
                doc_shingles.groupBy("shingle")
                .agg(F.count("*").alias("frequency"))
                .filter("frequency > 1")
            )
            sorted_shingles = F.sort_array(
                F.collect_list(F.struct("frequency", "shingle"))
            ).alias("shared")
            sorted_sets = (
                lookup_join(doc_shingles, frequencies, "shingle", "inner")
                .groupBy("doc_id")
                .agg(sorted_shingles)
            )
            return materialize(
                sorted_sets.join(self.members, "doc_id")
                .select(
                    "doc_id",
                    "n_shingles",
                    F.col("shared.shingle").alias("shingles"),
                    F.col("shared.frequency").alias("frequencies"),
                    (F.size("shared") - self._least_overlap() + 1)
                    .cast("int")
                    .alias("prefix"),
                    F.greatest(F.size("shared"), F.lit(SET_WEIGHT)).alias("weight"),
                )
                .filter("prefix > 0")
            )

    def _least_overlap(self) -> Column:
        """Return the minimum number of shingles a set must share with any match."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return F.expr(
            f"(n_shingles * {numerator} + {denominator - 1}) DIV {denominator}"
        )

    @cached_property
    def _groups(self) -> DataFrame:
        """One row per ``leader`` and member ``doc_id``, with the member's ``weight`` and the group's ``chunks`` count.

        A shingle's leader is the document with the longest prefix containing it, so a set maps to few leaders.
        """
        prefixes = self._ordered_sets.select(
            "doc_id",
            "weight",
            "prefix",
            F.explode(F.slice("shingles", 1, F.col("prefix"))).alias("shingle"),
        )
        leader = F.max(F.struct("prefix", "doc_id"))["doc_id"].alias("leader")
        leaders = (
            prefixes.groupBy("shingle")
            .agg(leader, F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        members = (
            lookup_join(prefixes, leaders, "shingle", "inner")
            .select("leader", "doc_id", "weight")
            .distinct()
        )
        members = materialize(members)
        return materialize(
            lookup_join(
                members, self._chunk_counts(members, "chunks"), "leader", "inner"
            )
        )

    def _chunk_counts(self, members: DataFrame, output_column: str) -> DataFrame:
        chunk_count = F.least(
            F.ceil(F.sum("weight") / self._tile_shingles), F.count("*")
        )
        return members.groupBy("leader").agg(chunk_count.alias(output_column))

    def _random_tiles(self) -> DataFrame:
        """Assign each member to two random chunks of its group, so the overlap connects near-duplicates across chunks.

        The leader is replicated to every chunk, as the likeliest source of copies that match it but not each other.
        """
        random_chunks = F.array_distinct(
            F.array(_assign_chunk("chunks", seed=1), _assign_chunk("chunks", seed=2))
        )
        chunks = F.when(
            F.col("doc_id") == F.col("leader"),
            F.sequence(F.lit(0), F.col("chunks") - 1),
        ).otherwise(random_chunks)
        replicated = self._groups.withColumn("chunk", F.explode(chunks))
        tile = F.struct("leader", "chunk").alias("tile")
        return replicated.select(
            tile,
            "doc_id",
            F.lit(True).alias("is_probe"),
            F.lit(True).alias("is_stored"),
        )

    def _crossed_tiles(self, probes: DataFrame) -> DataFrame:
        """Build tiles that pair each probe with every member of its group."""
        probe_chunks = self._chunk_counts(probes, "probe_chunks")

        def assign_tiles(
            members: DataFrame, hash_column: str, explode_column: str, is_probe: bool
        ) -> DataFrame:
            chunked = lookup_join(members, probe_chunks, "leader", "inner").withColumn(
                hash_column, _assign_chunk(hash_column)
            )
            replicated = chunked.withColumn(
                explode_column,
                F.explode(F.sequence(F.lit(0), F.col(explode_column) - 1)),
            )
            tile = F.struct("leader", "probe_chunks", "chunks").alias("tile")
            return replicated.select(tile, "doc_id", F.lit(is_probe).alias("is_probe"))

        sides = assign_tiles(probes, "probe_chunks", "chunks", True), assign_tiles(
            self._groups, "chunks", "probe_chunks", False
        )
        return (
            sides[0].unionByName(sides[1]).withColumn("is_stored", ~F.col("is_probe"))
        )

    def _strays(self, labels: DataFrame) -> DataFrame:
        """Return the members of multi-chunk groups that are outside their group's largest component."""
        members = lookup_join(self._groups.filter("chunks > 1"), labels, "doc_id")
        members = members.withColumn("component", F.coalesce("component", "doc_id"))
        sizes = members.groupBy("leader", "component").count()
        largest = sizes.groupBy("leader").agg(
            F.max(F.struct("count", "component"))["component"].alias("component")
        )
        return lookup_join(members, largest, ["leader", "component"], "left_anti")

    def _join_tiles(
        self,
        tiles: DataFrame,
        join_fn: Callable[[pa.Table, Fraction], pa.Table],
        schema: str,
    ) -> DataFrame:
        sets = self._ordered_sets.select(
            "doc_id", "n_shingles", "shingles", "frequencies"
        )
        threshold = self._threshold
        return (
            tiles.join(sets, "doc_id")
            .groupBy("tile")
            .applyInArrow(lambda tile: join_fn(tile, threshold), schema)
        )

    def _forest(self, tiles: DataFrame) -> DataFrame:
        return self._join_tiles(tiles, linked_roots, "doc_id long, root long")


def _assign_chunk(count_column: str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "leader", "doc_id"), F.col(count_column))


def _label_components(forest: DataFrame) -> DataFrame:
    return connected_components(forest, "doc_id", ["root"]).drop("component_size")


def deduplicate_documents(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one row per connected component, preferring the smallest id and then the longest text.

    All columns are preserved. Rows with a null id belong to no component and are always kept.
    """
    jaccard_join = JaccardJoin(docs, words, threshold)
    is_copy = (F.col("doc_id") != F.col("component_id")).alias("is_copy")
    flagged = (
        jaccard_join.components()
        .select("doc_id", is_copy)
        .join(jaccard_join.members, "doc_id")
        .filter("is_copy OR is_repeated")
    )
    duplicate_ids, metrics = materialize_with_metrics(
        flagged.select("doc_id", "is_copy"),
        bytes=estimate_broadcast_bytes(["doc_id"]),
        repeated=F.count_if(~F.col("is_copy")),
    )
    records = docs.select("doc_id", F.struct("*").alias("whole"))
    deduplicated = lookup_join(
        records, duplicate_ids, "doc_id", "left_anti", measured_bytes=metrics["bytes"]
    )
    if metrics["repeated"]:
        repeated_records = lookup_join(
            records,
            duplicate_ids.filter("NOT is_copy"),
            "doc_id",
            "left_semi",
            measured_bytes=metrics["bytes"],
        )
        ranked = repeated_records.withColumns(
            {"length": F.length("whole.text"), "draw": F.xxhash64("whole.text")}
        )
        deduplicated = deduplicated.union(
            get_latest_per_key(ranked, ["doc_id"], ["length", "draw"]).select(
                deduplicated.columns
            )
        )
    return deduplicated.select("whole.*")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively by a Jaccard similarity of at least 85% on four-word shingles."""
    return JaccardJoin(
        read_corpus(spark, data_dir), words=4, threshold=0.85
    ).components()
