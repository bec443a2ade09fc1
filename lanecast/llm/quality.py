"""Quality rules with cutoffs calibrated on labels to bound false rejections of good documents.

Two base rules are fixed: a minimum word count and a limit on repeated content. For documents that
pass them, `risk_control` calibrates the cutoffs of six more rules per stratum.
All metrics are computed per row with Spark's built-in functions, so no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    first,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lanecast.llm import corpus
from lanecast.llm.arrays import one_based_range, let, evaluate_once, array_lag, total
from lanecast.llm.risk_control import RiskLimits, calibrate_cutoffs, grid_step

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    limits: RiskLimits = RiskLimits(),
) -> DataFrame:
    """Return doc_id, metrics, `base_failed`, `kept`, `failed_rules` and `certified` for each row.

    The metrics are n_words, word_chars, n_symbols, n_dup_lines (lines that contain a word and
    duplicate an earlier line), n_repeat_words (words in a repeated window) and n_distinct_words.
    `labels` has doc_id and `quality` (1 for good, 0 for bad) for a random sample of `docs`. The
    limits apply within each value of the `stratum` column, to documents that pass the base rules.

    Null or empty text fails the base rules. Null is treated as a regular stratum. If a stratum's
    own labels certify no cutoff, `certified` is false and only the base rules apply. Null labels
    and null ids are excluded from calibration, and an id with conflicting labels counts as good.
    Within a stratum, duplicate texts count as one calibration sample and get the same result. A
    signal equal to its cutoff fails. Other columns are ignored. Empty input returns an empty result.
    """
    evaluated = _apply_quality_rules(docs, lit(0).alias("row"), labels, stratum, limits)
    return evaluated.select(
        "doc_id", "measures.*", "base_failed", "kept", "failed_rules", "certified"
    )


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    limits: RiskLimits = RiskLimits(),
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns."""
    return (
        _apply_quality_rules(docs, corpus.row_struct(), labels, stratum, limits)
        .filter("kept")
        .select("row.*")
    )


def compute_text_metrics(text: Column) -> Column:
    """Compute the counts used by the quality rules, as a struct of longs."""

    def build_metrics(words: Column) -> Column:
        lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(corpus.WORD_PATTERN)
        )
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_distinct_words": size(array_distinct(words)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(corpus.words(text), build_metrics)


def compute_rule_signals(metrics: Column) -> dict[str, Column]:
    """Compute the signal for each calibrated rule. Higher values indicate lower quality."""
    n_words = greatest(metrics.n_words, lit(2))
    return {
        "symbols": metrics.n_symbols / n_words,
        "repeated_lines": metrics.n_dup_lines / n_words,
        "repeated_passages": metrics.n_repeat_words / n_words,
        "long_words": metrics.word_chars / n_words,
        "short_words": n_words / greatest(metrics.word_chars, lit(1)),
        # Unlike the type-token ratio, this ratio of logarithms is nearly independent of length.
        "poor_vocabulary": 1 - log(metrics.n_distinct_words) / log(n_words),
    }


def _apply_quality_rules(
    docs: DataFrame,
    passthrough: Column,
    labels: DataFrame,
    stratum: str,
    limits: RiskLimits,
) -> DataFrame:
    doc_metrics = docs.select(
        passthrough,
        corpus.doc_id(),
        corpus.text_key(),
        col(stratum).cast("string").alias("stratum"),
        evaluate_once(compute_text_metrics(corpus.text())).alias("measures"),
    )
    metrics = col("measures")
    is_repetitive = (
        100 * metrics.n_repeat_words > MAX_REPEATED_PERCENT * metrics.n_words
    )
    signals = compute_rule_signals(metrics)
    doc_metrics = corpus.stage_texts(doc_metrics, "quality-measures").withColumns(
        {
            "base_failed": (metrics.n_words < MIN_WORDS) | is_repetitive,
            "signals": map_from_arrays(lit(list(signals)), array(*signals.values())),
        }
    )

    cutoffs = calibrate_cutoffs(
        _build_calibration_set(doc_metrics, labels), len(signals), limits
    )
    salt_key = xxhash64("doc_id", "text_key")
    violations = F.filter(
        "cutoffs", lambda c: grid_step(col("signals")[c.rule]) >= c.step
    )
    return (
        corpus.join_lookup(doc_metrics, cutoffs, ["stratum"], salt_key, "left")
        .withColumn("cutoffs", coalesce("cutoffs", array()))
        .withColumn("certified", size("cutoffs") > 0)
        .withColumn("failed_rules", sort_array(violations.rule))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )


def _build_calibration_set(doc_metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labelled texts that pass the base rules, deduplicated within each stratum."""
    doc_labels = (
        labels.filter(isnotnull("quality"))
        .groupBy(corpus.doc_id())
        .agg(F.max(col("quality").cast("int") == 1).alias("is_good"))
    )
    return (
        doc_metrics.filter(~col("base_failed"))
        .join(doc_labels, "doc_id")
        .groupBy("stratum", "text_key")
        .agg(F.max("is_good").alias("is_good"), first("signals").alias("signals"))
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated windows. Most texts have no duplicate window hash and skip the sort."""
    starts = one_based_range(size(words) - REPEAT_WINDOW + 1)

    def get_window(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            return entry.words.isin(
                get(sorted_windows, index - 1).words,
                get(sorted_windows, index + 1).words,
            )

        return sort_array(F.filter(sorted_windows, has_duplicate).start)

    def count_covered_words(positions: Column) -> Column:
        deltas = zip_with(
            positions,
            array_lag(positions, -REPEAT_WINDOW),
            lambda curr, prev: curr - prev,
        )
        return total(transform(deltas, lambda delta: least(delta, lit(REPEAT_WINDOW))))

    def build_window_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", get_window(start)).alias("words"), start.alias("start")
        )

    has_duplicate_hash = (
        let(
            transform(starts, lambda start: xxhash64(get_window(start))),
            _count_duplicates,
        )
        > 0
    )
    repeat_positions = let(
        sort_array(transform(starts, build_window_struct)), find_repeated_starts
    )
    return when(
        has_duplicate_hash, let(repeat_positions, count_covered_words)
    ).otherwise(0)
