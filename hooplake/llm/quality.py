"""Text quality rules: thresholds on counts and ratios, compiled into a single projection.

All checks are row-level built-in expressions, so there is no shuffle and no Python on the executors.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.llm.corpus import read_corpus

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
BULLET_LINE = r"^\s*[-*•‣◦]\s"
ELLIPSIS_LINE = r"(\.\.\.|…)\s*$"
PHRASE_WORDS = 3

# The most common function words in English, French, German and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that it for was on with as by be this are at from have or not
    de la le et les des en un une du que est pour qui dans par pas sur au avec
    der die und den von zu das mit sich auf für ist im dem nicht ein eine als
    el y los las del se por con no una su para es al lo como
""".split()


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a count from :func:`compute_text_counts`, or on the ratio of two counts."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        """Return whether the rule is violated. Never null: a ratio with a zero denominator passes."""
        value = (
            F.try_divide(counts[self.count], counts[self.per])
            if self.per
            else counts[self.count]
        )
        return F.coalesce(
            (value < F.lit(self.at_least)) | (value > F.lit(self.at_most)), F.lit(False)
        )


# These rules apply to any language with whitespace-delimited words.
BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=3, at_most=12),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("few_letters", "n_letter_words", per="n_words", at_least=0.7),
    Rule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once even if it is used repeatedly or inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _count(values: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(values, predicate))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Sorting makes duplicate n-grams adjacent."""

    def build_entry(start: Column) -> Column:
        return F.concat_ws(
            " ",
            *[words[start + offset] for offset in range(PHRASE_WORDS)],
            start.cast("string")
        )

    def count_covered_words(entries: Column, ngrams: Column) -> Column:
        def is_duplicate(_: Column, i: Column) -> Column:
            return (ngrams[i] == F.get(ngrams, i - 1)) | (
                ngrams[i] == F.get(ngrams, i + 1)
            )

        starts = F.transform(
            F.filter(entries, is_duplicate),
            lambda entry: F.substring_index(entry, " ", -1).cast("int"),
        )
        positions = F.flatten(
            F.transform(
                starts, lambda start: F.sequence(start, start + PHRASE_WORDS - 1)
            )
        )
        return F.size(F.array_distinct(positions))

    def count_from_entries(entries: Column) -> Column:
        ngrams = F.transform(
            entries, lambda entry: F.substring_index(entry, " ", PHRASE_WORDS)
        )
        return _let(ngrams, lambda bound: count_covered_words(entries, bound))

    sorted_entries = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - PHRASE_WORDS), build_entry)
    )
    return F.when(
        F.size(words) > PHRASE_WORDS, _let(sorted_entries, count_from_entries)
    ).otherwise(0)


def compute_text_counts(text: Column, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts available to rules. Blank lines are ignored and null text is treated as empty."""
    text = F.coalesce(text, F.lit(""))
    stop_word_variants = sorted(
        {
            to_case(word)
            for word in stop_words
            for to_case in (str.lower, str.capitalize, str.upper)
        }
    )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_letter_words": _count(words, lambda word: word.rlike(r"\p{L}")),
            "n_stop_words": _count(words, lambda word: word.isin(stop_word_variants)),
            "n_lines": F.size(lines),
            "n_bullet_lines": _count(lines, lambda line: line.rlike(BULLET_LINE)),
            "n_ellipsis_lines": _count(lines, lambda line: line.rlike(ELLIPSIS_LINE)),
        }
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return _let(
        all_words,
        lambda words: _let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def evaluate_rules(
    text: Column, rules: Sequence[Rule] = RULES, stop_words: Iterable[str] = STOP_WORDS
) -> Column:
    """Return a struct of the text's ``counts`` and the names of its ``broken_rules``, in the order of ``rules``."""

    def apply_rules(counts: Column) -> Column:
        violations = F.array(
            *[F.when(rule.is_broken(counts), rule.name) for rule in rules]
        ).cast("array<string>")
        return F.struct(
            counts.alias("counts"), F.array_compact(violations).alias("broken_rules")
        )

    return _let(compute_text_counts(text, stop_words), apply_rules)


def assess(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the counts, ``broken_rules`` and ``kept`` (true if all rules pass) for each input row.

    All counts are zero for null and empty texts. Long texts are processed in full, in ``O(n log n)`` time.
    Duplicate rows and null ids pass through, other columns are ignored, and empty input gives no rows.
    """
    assessed_df = docs.select(
        "doc_id", evaluate_rules(F.col("text"), rules, stop_words).alias("found")
    )
    passes_rules = F.size("found.broken_rules") == 0
    return assessed_df.select(
        "doc_id", "found.counts.*", "found.broken_rules", passes_rules.alias("kept")
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that :func:`assess` marks as ``kept``, with all columns unchanged."""
    return docs.filter(
        F.size(evaluate_rules(F.col("text"), rules, stop_words)["broken_rules"]) == 0
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and rule violations for every document."""
    base_names = F.array(*[F.lit(rule.name) for rule in BASE_RULES])
    assessed_df = assess(read_corpus(spark, data_dir)).withColumn(
        "base_failed", F.arrays_overlap("broken_rules", base_names)
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return assessed_df.select(
        *leading_cols,
        *[name for name in assessed_df.columns if name not in leading_cols]
    )
