"""Word-level language identification with support for code-switched text.

A model is fitted on a bounded sample of labelled documents and broadcast. Every word of every text is then
labelled within its partition, without a shuffle.
"""

from collections.abc import Collection, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hooplake.errors import Refusal
from hooplake.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    split_batches,
    slice_texts,
)
from hooplake.llm.corpus import read_corpus, select_texts, sanitize_text
from hooplake.llm.crf import (
    NO_FEATURE,
    LanguageCrf,
    Words,
    normalize_words,
    extract_words,
)
from hooplake.sources.scratch import materialize

UNDETERMINED = "und"
# Size limits for the training sample.
DOCUMENTS_PER_LANGUAGE = 400
CHARACTERS_PER_DOCUMENT = 1_500
MAX_LANGUAGES = 200
EXTRA_SAMPLES = 20

LEXICON_MIN_COUNT = 3
TRAINING_STEPS = 60
LEARNING_RATE = 0.1
TRANSITION_LEARNING_RATE = 0.3
# Chains per language in each training step. A chain concatenates runs of words from different documents.
CHAINS_PER_LANGUAGE = 16
RUNS_PER_CHAIN = 4
MEAN_RUN_WORDS = 10


def fit(
    labelled_df: DataFrame,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    characters_per_document: int = CHARACTERS_PER_DOCUMENT,
    seed: int = 0,
) -> LanguageCrf:
    """Train a language identification model on rows with ``text`` and ``lang`` columns.

    Samples one passage each from up to ``documents_per_language`` texts. Sampling is by text hash, so it does
    not depend on ids, order or partitioning. Rows with a null ``lang`` or no letters are ignored; if no rows
    remain, the model has no languages. Raises ``Refusal`` if there are more than 200 languages.
    """
    sample = _sample_passages(
        labelled_df, documents_per_language, characters_per_document
    )
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    words = extract_words(sample["passage"].combine_chunks())
    word_counts = normalize_words(words.spellings).take(words.codes).value_counts()
    lexicon = word_counts.field("values").filter(
        word_counts.field("counts").to_numpy() >= LEXICON_MIN_COUNT
    )
    model = LanguageCrf.untrained(languages.tolist(), lexicon)
    if len(languages):
        _train(model, words, labels, np.random.default_rng(seed))
    return model


def _sample_passages(labelled_df: DataFrame, max_docs: int, max_chars: int) -> pa.Table:
    df = labelled_df.filter("lang IS NOT NULL").select(
        sanitize_text("lang").alias("lang"), sanitize_text().alias("text")
    )
    df = df.filter(F.col("text").rlike(r"\p{L}")).withColumn("draw", F.xxhash64("text"))
    sample_keys = F.broadcast(
        _take_lowest_draws(materialize(df.select("lang", "draw").distinct()), max_docs)
    )
    trimmed_text = F.regexp_replace("text", r"^\P{L}+", "")
    start = 1 + F.pmod("draw", F.greatest(F.length("text") - max_chars, F.lit(1))).cast(
        "int"
    )
    excerpt = F.substring("text", start, max_chars)
    passage = F.when(excerpt.rlike(r"\p{L}"), excerpt).otherwise(
        F.substring(trimmed_text, 1, max_chars)
    )
    passages = (
        df.join(sample_keys, ["lang", "draw"], "left_semi")
        .select("lang", passage.alias("passage"))
        .distinct()
    )
    return passages.toArrow().sort_by([("lang", "ascending"), ("passage", "ascending")])


def _take_lowest_draws(hashes_df: DataFrame, limit: int) -> DataFrame:
    """Keep the ``limit`` lowest hashes per language. Hashes are uniform, so a prefilter leaves about twice that to rank."""
    lang_counts = hashes_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise Refusal(f"lang has more than {MAX_LANGUAGES} different values")
    doc_count = F.create_map(*map(F.lit, chain.from_iterable(lang_counts))).cast(
        "map<string, bigint>"
    )[F.col("lang")]
    candidates_df = hashes_df.filter(
        (F.col("draw") / 2.0**64 + 0.5) * doc_count <= 2 * limit + EXTRA_SAMPLES
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return candidates_df.withColumn("place", rank).filter(F.col("place") <= limit)


def _train(
    model: LanguageCrf, passages: Words, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Maximize the conditional likelihood with AdaGrad, sampling new code-switched chains at each step."""
    parameters = [
        (model.weights, LEARNING_RATE),
        (model.transitions, TRANSITION_LEARNING_RATE),
    ]
    accumulators = [np.ones_like(values) for values, _ in parameters]
    for _ in range(TRAINING_STEPS):
        gradients = model.gradients(*_build_code_switched_chains(passages, labels, rng))
        for (values, learning_rate), accumulator, gradient in zip(
            parameters, accumulators, gradients
        ):
            active_rows = np.flatnonzero(gradient.any(axis=1))
            accumulator[active_rows] += gradient[active_rows] ** 2
            values[active_rows] += (
                learning_rate
                * gradient[active_rows]
                / np.sqrt(accumulator[active_rows])
            )
        model.weights[NO_FEATURE] = 0


def _build_code_switched_chains(
    passages: Words, labels: np.ndarray, rng: np.random.Generator
) -> tuple[Words, np.ndarray]:
    """Return synthetic code-switched chains and their per-word labels, sampling languages uniformly."""
    passage_counts = np.bincount(labels)
    probabilities = 1 / passage_counts[labels] / len(passage_counts)
    passage_ids = rng.choice(
        len(labels),
        CHAINS_PER_LANGUAGE * len(passage_counts) * RUNS_PER_CHAIN,
        p=probabilities,
    )
    passage_lengths = np.diff(passages.offsets)[passage_ids]
    run_lengths = np.minimum(
        rng.geometric(1 / MEAN_RUN_WORDS, len(passage_ids)), passage_lengths
    )
    starts = passages.offsets[passage_ids] + rng.integers(
        passage_lengths - run_lengths + 1
    )
    unique_codes, codes = np.unique(
        passages.codes[concat_ranges(starts, run_lengths)], return_inverse=True
    )
    chains = Words(
        passages.spellings.take(unique_codes),
        codes,
        lengths_to_offsets(run_lengths)[::RUNS_PER_CHAIN],
    )
    return chains, np.repeat(labels[passage_ids], run_lengths)


def predict_language(
    spark: SparkSession, model: LanguageCrf, column: str = "text"
) -> Column:
    """Return a struct of ``lang_pred`` (the dominant language) and ``score`` (its expected share of the words).

    Ties go to the language that sorts first. Texts that are null or have no letters get ``und`` with score 0,
    as do all texts if the model has no languages. Long texts are not truncated.
    """
    model_broadcast = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang_pred string, score double")
    def identify_batch(texts: pa.Array) -> pa.Array:
        crf = LanguageCrf(**model_broadcast.value)
        shares = np.concatenate(
            [
                _compute_language_shares(crf, texts[chunk])
                for chunk in slice_texts(texts)
            ]
        )
        predictions = pa.array([UNDETERMINED, *crf.languages]).take(
            shares.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, shares.max(axis=1).clip(0, 1)], ["lang_pred", "score"]
        )

    return identify_batch(sanitize_text(column))


def _compute_language_shares(model: LanguageCrf, texts: pa.Array) -> np.ndarray:
    """Return each text's mean word probability per language, with a leading zero column for "undetermined"."""
    words = extract_words(texts)
    shares = np.zeros((len(texts), 1 + len(model.languages)))
    if model.languages and len(words.codes):
        word_counts = np.diff(words.offsets)
        posterior_sums = np.add.reduceat(
            model.posteriors(words), words.offsets[:-1][word_counts > 0]
        )
        shares[word_counts > 0, 1:] = (
            posterior_sums / word_counts[word_counts > 0, None]
        )
    return shares


def identify_languages(docs: DataFrame, model: LanguageCrf) -> DataFrame:
    """Return ``doc_id`` and the :func:`predict_language` fields for each input row. Other columns are ignored."""
    return docs.select(
        "doc_id", predict_language(docs.sparkSession, model).alias("found")
    ).select("doc_id", "found.*")


def label_words(docs: DataFrame, model: LanguageCrf) -> DataFrame:
    """Return each ``word`` containing a letter, its index among them (``place``), top ``lang`` and ``probability``."""
    model_broadcast = docs.sparkSession.sparkContext.broadcast(vars(model))

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crf = LanguageCrf(**model_broadcast.value)
        for batch in split_batches(batches):
            words = extract_words(batch["text"])
            if crf.languages and len(words.codes):
                doc_idx = offsets_to_row_indices(words.offsets)
                posteriors = crf.posteriors(words)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(doc_idx),
                        "place": np.arange(len(doc_idx)) - words.offsets[doc_idx],
                        "word": words.spellings.take(words.codes),
                        "lang": pa.array(crf.languages).take(posteriors.argmax(axis=1)),
                        "probability": posteriors.max(axis=1),
                    }
                )

    return select_texts(docs).mapInArrow(
        label_batches,
        "doc_id long, place long, word string, lang string, probability double",
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageCrf,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``, preserving all columns.

    A model with no languages cannot classify anything, so in that case every text containing a letter is kept.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = docs.select(
        F.struct("*").alias("whole"),
        predict_language(docs.sparkSession, model).alias("found"),
    )
    is_allowed_language = F.col("found.lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return scored_df.filter(
        is_allowed_language & (F.col("found.score") >= min_score)
    ).select("whole.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a fifth of them from training."""
    docs = read_corpus(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions_df = identify_languages(docs, fit(docs.filter(~is_held_out)))
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
