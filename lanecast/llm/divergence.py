"""Measure term distribution divergence between a language's sources and find the terms driving it.

For each source, and for each language overall, each of the language's V vocabulary terms gets a
smoothed share in parts per billion, p = 1 + floor(10^9 * (count + 2) / (N + 2 * V)), where N is the
total count. Two shares contribute floor((p - q)^2 / (p + q)) to the triangular discrimination. All
arithmetic uses integers, so results do not depend on summation order.

Sources are compared in tiles, each covering one block of terms and two bands of sources. Tile size
is independent of vocabulary size and source count, and each tile returns one partial sum per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lanecast.llm import corpus
from lanecast.llm.vocabulary import Vocabulary, build_vocabulary, count_terms
from lanecast.workspace import stage

SHARE_SCALE = 10**9
SMOOTHING = 2


def audit_sources(
    docs: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    block_terms: int = 2**12,
    band_sources: int = 64,
    broadcast_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Return pairwise divergences and distinctive terms for each source within a language.

    Output columns are lang, source, part, item, value and rank. A language's vocabulary is the
    terms that occur in at least `min_documents` of its rows. For part `pair`, the items are the
    language's other sources, and the value is the divergence summed over the vocabulary. For part
    `term`, they are the `top_terms` terms that occur in the source with a larger share than in the
    language overall, and the value is the term's divergence. Ranks start at 1 in descending value
    order, with ties broken by item byte order. The other parameters only affect performance.

    A null text, lang or source is treated as an empty string. A source without terms is compared
    like any other, and if the vocabulary is empty all pairs have the value 0. Rows are not
    deduplicated and texts are not truncated. Other columns are ignored. Empty input produces empty
    output.
    """
    keys = (
        coalesce(col(c).cast("string"), lit("")).alias(c) for c in ("lang", "source")
    )
    texts = docs.select(*keys, corpus.text())
    vocabulary = build_vocabulary(texts, min_documents, block_terms)
    counts = stage(count_terms(texts, vocabulary, broadcast_bytes), "term-counts")
    groups = _build_source_groups(texts, counts, vocabulary, band_sources)
    shares = corpus.join_lookup(counts, groups, ["lang", "source"], col("ordinal"))
    shares = shares.withColumn("p", _scaled_share(col("count"), "mass"))
    return _pairwise_divergences(shares, groups, vocabulary).unionByName(
        _top_distinctive_terms(shares, counts, vocabulary, top_terms)
    )


def _scaled_share(count: Column, total_col: str) -> Column:
    """Compute the smoothed share in decimal, since a long overflows at nine billion occurrences."""
    scaled = (count + SMOOTHING).cast("decimal(20, 0)") * SHARE_SCALE
    return 1 + call_function("div", scaled, col(total_col))


def _build_source_groups(
    texts: DataFrame, counts: DataFrame, vocabulary: Vocabulary, band_sources: int
) -> DataFrame:
    """Return the band and the source and language totals (N + 2 * V) for each (lang, source)."""
    zero_counts = texts.select("lang", "source", lit(0).alias("count"))
    totals = zero_counts.unionByName(counts.drop("ordinal")).groupBy("lang", "source")
    totals = stage(totals.agg(F.sum("count").alias("count")), "source-totals")
    lang_totals = (
        totals.unionByName(
            vocabulary.shards.select("lang", "n_terms"), allowMissingColumns=True
        )
        .groupBy("lang")
        .agg(
            (SMOOTHING * zeroifnull(F.sum("n_terms"))).alias("smoothing"),
            F.sum("count").alias("lang_count"),
            ceil(F.count("source") / band_sources).alias("bands"),
        )
    )
    source_hash = xxhash64("source")
    groups = corpus.join_lookup(
        totals, stage(lang_totals, "language-totals"), ["lang"], source_hash
    )
    source_stats = groups.select(
        *("lang", "source", "bands"),
        (col("count") + col("smoothing")).alias("mass"),
        (col("lang_count") + col("smoothing")).alias("lang_mass"),
        pmod(source_hash, "bands").alias("band"),
    )
    return stage(source_stats, "sources")


def _top_distinctive_terms(
    shares: DataFrame, counts: DataFrame, vocabulary: Vocabulary, top_terms: int
) -> DataFrame:
    """Return the most overrepresented terms for each source.

    Ties are broken by ordinal, so term strings are only joined in for the top-ranked rows.
    """
    lang_counts = counts.groupBy("ordinal").agg(F.sum("count").alias("lang_count"))
    overrepresented = (
        shares.join(lang_counts, "ordinal")
        .withColumn("q", _scaled_share(col("lang_count"), "lang_mass"))
        .filter(col("p") > col("q"))
        .select(
            "lang",
            "source",
            "ordinal",
            expr("(p - q) * (p - q) DIV (p + q)").alias("value"),
        )
    )
    top_ranked = _add_rank(overrepresented, "ordinal").filter(col("rank") <= top_terms)
    term_lookup = vocabulary.terms.select("ordinal", col("term").alias("item"))
    return _part(top_ranked.join(term_lookup, "ordinal"), "term")


def _pairwise_divergences(
    shares: DataFrame, groups: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    block = expr(f"ordinal DIV {vocabulary.block_terms}").alias("block")
    sparse_shares = shares.groupBy("lang", "source", block).agg(
        collect_list(struct("ordinal", "p")).alias("used")
    )
    # A language with an empty vocabulary gets one empty block.
    blocks = vocabulary.shards.select("lang", "block", "first_ordinal", "n_terms")
    profiles = groups.join(blocks, "lang", "left").fillna(0)
    profiles = profiles.join(
        sparse_shares, ["lang", "source", "block"], "left"
    ).withColumns(
        {
            "unused_p": when(col("mass") > 0, _scaled_share(lit(0), "mass")).otherwise(
                1
            ),
            "met_band": explode(sequence(lit(0), col("bands") - 1)),
        }
    )
    tile_keys = {"low": least("band", "met_band"), "high": greatest("band", "met_band")}
    partial_sums = (
        profiles.withColumns(tile_keys)
        .groupBy("lang", "block", *tile_keys)
        .applyInArrow(
            _compare_tile, "lang string, source string, item string, value long"
        )
    )
    pairs = partial_sums.groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value")
    )
    return _part(_add_rank(pairs, "item"), "pair")


def _compare_tile(tile: pa.Table) -> pa.Table:
    """Return partial divergences, in both directions, for each (low band, high band) source pair."""
    tile = tile.sort_by("band")
    sparse = tile["used"].combine_chunks()
    entries = sparse.flatten()
    shares = np.repeat(
        tile["unused_p"].to_numpy()[:, None], tile["n_terms"][0].as_py(), axis=1
    )
    term_indices = (
        entries.field("ordinal").to_numpy() - tile["first_ordinal"][0].as_py()
    )
    shares[pc.list_parent_indices(sparse).to_numpy(), term_indices] = entries.field(
        "p"
    ).to_numpy()

    bands = tile["band"].to_numpy()
    is_low, is_high = (bands == tile[side][0].as_py() for side in ("low", "high"))
    left_idx, right_idx = np.nonzero(np.triu(np.outer(is_low, is_high), 1))
    share_pairs = ((shares[i], shares[j]) for i, j in zip(left_idx, right_idx))
    sums = [((p - q) ** 2 // (p + q)).sum() for p, q in share_pairs]
    sources = np.concatenate([left_idx, right_idx])
    items = np.concatenate([right_idx, left_idx])
    return pa.table(
        {
            "lang": tile["lang"].take(sources),
            "source": tile["source"].take(sources),
            "item": tile["source"].take(items),
            "value": pa.array(2 * sums, pa.int64()),
        }
    )


def _add_rank(df: DataFrame, tie_break: str) -> DataFrame:
    window = Window.partitionBy("lang", "source").orderBy(desc("value"), tie_break)
    return df.withColumn("rank", row_number().over(window))


def _part(df: DataFrame, name: str) -> DataFrame:
    return df.select("lang", "source", lit(name).alias("part"), "item", "value", "rank")
