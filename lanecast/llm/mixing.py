"""Weighted sampling of sources using hash thresholds, without sorting any source.

Each document gets a sampling hash. A source is repeated for as many full epochs as fit in its
target, and documents whose hash is below a threshold get one extra copy. The threshold comes from
a histogram of word counts by hash prefix, in which only the boundary bucket is refined with more
bits. All budgets use the same hashes, so a smaller mix is always a subset of a larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    get,
    inline,
    isnull,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
    zeroifnull,
)

from lanecast.llm import corpus
from lanecast.operators.ranking import with_position
from lanecast.workspace import stage

Weights = Mapping[str | None, float] | Sequence[float]
"""Weights by source, or a sequence assigned round-robin to sources in code point order, null last."""

_SAMPLING_HASH_BITS = 60
_BUCKET_BITS = 12


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document is sampled, with one row per input row and budget.

    A budget is a fraction of the total word count and is split across sources by weight. Each
    source is capped at `max_epochs` times its size, and any excess is redistributed. Documents are
    never split, so a source misses its target by at most half of the document at its threshold.

    Returns doc_id, size, source_size, target, taken (all in words), copies, source and budget.

    Null is treated as a regular source. Sources without a weight and texts that are null or have
    no words are never sampled. Rows with the same id (null or not) and text have the same hash and
    get the same number of copies. Other columns are ignored. Empty input returns an empty result.
    """
    doc_sizes = _stage_document_sizes(docs, seed)
    thresholds = _add_sampling_thresholds(
        doc_sizes, _compute_source_targets(doc_sizes, weights, budgets, max_epochs)
    )
    copies = _copies(col("size") > 0)
    return _join_by_source(doc_sizes, thresholds).select(
        *("doc_id", "size", "source_size", "target"),
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        *("source", "budget"),
    )


def materialise_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of `docs` as many times as `mix_sources` samples it, keeping all columns."""
    doc_sizes = _stage_document_sizes(docs, seed)
    thresholds = _add_sampling_thresholds(
        doc_sizes, _compute_source_targets(doc_sizes, weights, [budget], max_epochs)
    )
    rows = docs.select(
        corpus.row_struct(), "source", corpus.text(), _sampling_hash(seed)
    )
    copies = _copies(col("text").rlike(corpus.WORD_PATTERN))
    repeats = explode(array_repeat(lit(0), copies))
    return _join_by_source(rows, thresholds).select("row", repeats).select("row.*")


def _sampling_hash(seed: int) -> Column:
    hashed = xxhash64(lit(seed), corpus.doc_id(), corpus.text())
    return shiftrightunsigned(hashed, 64 - _SAMPLING_HASH_BITS).alias("draw")


def _stage_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    size = F.size(corpus.words(corpus.text())).cast("long").alias("size")
    return stage(
        docs.select(corpus.doc_id(), "source", size, _sampling_hash(seed)), "mix-sizes"
    )


def _copies(has_words: Column) -> Column:
    extra_copy = (col("draw") < col("threshold")).cast("int")
    return when(has_words, col("epochs") + extra_copy).otherwise(0)


def _join_by_source(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    return corpus.join_lookup(rows, lookup, ["source"], spread_by=col("draw"))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute the target per source and budget as full `epochs` plus remaining words (`wanted`)."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _assign_source_weights(source_sizes, weights).withColumn(
        "cap", col("source_size") * max_epochs
    )
    levels = [
        struct(lit(float(budget)), lit(_solve_words_per_weight(sources, budget)))
        for budget in budgets
    ]
    target = least(col("level") * col("weight"), col("cap").cast("double"))
    remainder = zeroifnull(try_mod(target, col("source_size")))
    epochs = zeroifnull(F.round(try_divide(target - remainder, col("source_size"))))
    return sources.select("*", inline(array(*levels)).alias("budget", "level")).select(
        *("source", "budget", "source_size"),
        target.alias("target"),
        epochs.cast("int").alias("epochs"),
        remainder.alias("wanted"),
    )


def _assign_source_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight = coalesce(
            *(
                when(col("source").eqNullSafe(name), float(w))
                for name, w in weights.items()
            ),
            lit(0.0),
        )
        return source_sizes.withColumn("weight", weight)
    ranked = with_position(
        source_sizes.withColumn("unnamed", isnull("source")), ["unnamed", "source"]
    )
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", get(lit([float(w) for w in weights]), weight_index)
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Use water-filling to find the words per unit of weight for sources below their cap."""
    level = 0.0
    while True:
        is_capped = col("weight") * level >= col("cap")
        remaining_budget = budget * F.sum("source_size") - F.sum(
            is_capped.cast("int") * col("cap")
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        [next_level] = sources.agg(
            zeroifnull(try_divide(remaining_budget, uncapped_weight))
        ).first()
        if next_level <= level:
            return level
        level = next_level


def _add_sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the hash threshold whose sample best matches each target's remaining word count."""
    targets = stage(targets, "mix-targets")
    boundaries = targets.select("source", "budget", "wanted", lit(0).alias("prefix"))
    for remaining_bits in range(_SAMPLING_HASH_BITS, 0, -_BUCKET_BITS):
        boundaries = stage(
            _refine_boundary_buckets(doc_sizes, boundaries, remaining_bits),
            "mix-boundaries",
        )
        if boundaries.filter(col("first_draw") < col("last_draw")).isEmpty():
            break
    include_boundary = (2 * col("wanted") > col("words")).cast("int")
    threshold = (col("first_draw") + include_boundary).alias("threshold")
    thresholds = boundaries.select("source", "budget", threshold)
    return stage(
        corpus.join_null_safe(targets, thresholds, ["source", "budget"], "left"),
        "mix-plan",
    )


def _refine_boundary_buckets(
    doc_sizes: DataFrame, boundaries: DataFrame, remaining_bits: int
) -> DataFrame:
    """Split each boundary bucket on more hash bits and keep the sub-bucket that crosses `wanted`."""
    boundary_docs = _join_by_source(
        doc_sizes.filter(col("size") > 0), boundaries
    ).filter(shiftright("draw", remaining_bits) == col("prefix"))
    bucket = shiftright("draw", remaining_bits - _BUCKET_BITS).alias("prefix")
    histogram = boundary_docs.groupBy("source", "budget", "wanted", bucket).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("first_draw"),
        F.max("draw").alias("last_draw"),
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source", "budget").orderBy("prefix")
    )
    remaining_words = col("wanted") - (cumulative_words - col("words"))
    return histogram.withColumn("wanted", remaining_words).filter(
        "wanted >= 0 AND wanted < words"
    )
