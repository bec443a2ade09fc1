"""Build per-language vocabularies as transducers and use them to count terms in a corpus.

A term is a sequence of ASCII letters and non-ASCII characters, with A-Z lowercased. Vocabulary
terms are numbered in byte order of language and term, then sharded by ordinal range.
Each shard's transducer is built in its own task. Texts are then streamed through the
transducers, so that ordinals are shuffled instead of terms, and they sort in the same order.

Both public functions expect non-null lang, source and text columns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    pmod,
    rtrim,
    sequence,
    xxhash64,
    zeroifnull,
)

from lanecast.llm import corpus
from lanecast.llm.batches import (
    LETTERS_ONLY,
    WordBatch,
    flatten_texts,
    group_indices,
    split_text_batches,
)
from lanecast.llm.transducer import Transducer
from lanecast.operators.ranking import with_position
from lanecast.workspace import stage

_SLICE_BYTES = 8 * 2**20
_ROWS_PER_WALK = 500_000
_COUNTS_SCHEMA = "lang string, source string, ordinal long, count long"


@dataclass(frozen=True)
class Vocabulary:
    terms: DataFrame
    """Columns: lang, term and its zero-based `ordinal`."""
    shards: DataFrame
    """Columns: lang, block, first_term, first_ordinal, n_terms and the serialised `transducer`."""
    block_terms: int
    """Terms per block. A term's block is `ordinal // block_terms`."""


def build_vocabulary(
    docs: DataFrame, min_documents: int, block_terms: int
) -> Vocabulary:
    """Build a vocabulary of the terms that occur in at least `min_documents` rows of a language."""
    frequencies = docs.select("lang", "text").mapInArrow(
        _document_frequencies, "lang string, term binary, documents long"
    )
    frequent_terms = (
        frequencies.groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"))
        .filter(col("documents") >= min_documents)
    )
    ranked = with_position(
        stage(frequent_terms.drop("documents"), "kept-terms"), ["lang", "term"]
    )
    terms = ranked.select(
        "lang", "term", (col("position").cast("long") - 1).alias("ordinal")
    )
    shards = (
        terms.withColumn("block", expr(f"ordinal DIV {block_terms}"))
        .groupBy("lang", "block")
        .applyInArrow(
            _build_shard,
            "lang string, block long, first_term binary, first_ordinal long, n_terms long, "
            "transducer binary",
        )
    )
    decoded_terms = terms.withColumn("term", rtrim(col("term").cast("string")))
    return Vocabulary(
        decoded_terms, corpus.stage_texts(shards, "transducers"), block_terms
    )


def count_terms(
    docs: DataFrame, vocabulary: Vocabulary, broadcast_bytes: int
) -> DataFrame:
    """Return the `count` of each vocabulary term found in `docs`, by lang, source and `ordinal`.

    The transducers are broadcast if their total size is at most `broadcast_bytes`. Otherwise, the
    terms are shuffled to their shards. Both strategies give the same result.
    """
    [total_bytes] = vocabulary.shards.agg(
        zeroifnull(F.sum(length("transducer")))
    ).first()
    count_fn = (
        _count_with_broadcast if total_bytes <= broadcast_bytes else _count_with_shuffle
    )
    partial_counts = count_fn(docs, vocabulary.shards)
    return partial_counts.groupBy("lang", "source", "ordinal").agg(
        F.sum("count").alias("count")
    )


@dataclass(frozen=True)
class _TermBatch:
    """Dictionary-encoded terms of a single-language batch. Each term keeps its trailing space."""

    lang: str
    docs: pa.RecordBatch
    distinct: pa.Array
    codes: np.ndarray
    per_document: np.ndarray

    @classmethod
    def by_language(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[_TermBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            languages = batch["lang"].dictionary_encode()
            for code, row_indices in group_indices(languages.indices.to_numpy()):
                docs = batch.take(row_indices)
                words = WordBatch.of(docs["text"], LETTERS_ONLY.lower())
                encoded = words.as_array().dictionary_encode()
                lang = languages.dictionary[code].as_py()
                yield cls(
                    lang,
                    docs,
                    encoded.dictionary,
                    encoded.indices.to_numpy(),
                    words.counts,
                )

    def tally(self, group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count each (group id, term code) pair, given one group id per document."""
        pairs = (
            np.repeat(group_ids.astype(np.int64) << 32, self.per_document) | self.codes
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def by_source(
        self, mask: np.ndarray, **term_columns: pa.Array | np.ndarray
    ) -> pa.RecordBatch:
        """Return lang, source, `term_columns` and count for the distinct terms in `mask`."""
        sources = self.docs["source"].dictionary_encode()
        source_ids, codes, counts = self.tally(sources.indices.to_numpy())
        source_ids, codes, counts = (
            column[mask[codes]] for column in (source_ids, codes, counts)
        )
        return pa.record_batch(
            {
                "lang": pa.repeat(self.lang, len(codes)),
                "source": sources.dictionary.take(source_ids),
                **{name: values.take(codes) for name, values in term_columns.items()},
                "count": counts,
            }
        )

    def shard_numbers(self, shards: list[Row]) -> np.ndarray:
        """Return the index of the only shard that could contain each distinct term, or -1."""
        first_terms = np.array([bytes(shard.first_term) for shard in shards], object)
        return (
            np.searchsorted(
                first_terms, self.distinct.to_numpy(zero_copy_only=False), "right"
            )
            - 1
        )


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for terms in _TermBatch.by_language(batches):
        _, codes, _ = terms.tally(np.arange(len(terms.docs)))
        yield pa.record_batch(
            {
                "lang": pa.repeat(terms.lang, len(terms.distinct)),
                "term": terms.distinct.cast(pa.binary()),
                "documents": np.bincount(codes),
            }
        )


def _build_shard(terms: pa.Table) -> pa.Table:
    terms = terms.sort_by("ordinal")
    metadata = {name: terms[name][:1] for name in ("lang", "block")}
    metadata |= {f"first_{name}": terms[name][:1] for name in ("term", "ordinal")}
    serialized = Transducer.of(terms["term"].to_pylist()).to_bytes()
    return pa.table({**metadata, "n_terms": [len(terms)], "transducer": [serialized]})


def _to_word_batch(terms: pa.Array) -> WordBatch:
    return WordBatch(*flatten_texts(terms, b""), np.array([0, len(terms)]))


def _broadcast_by_language(shards: DataFrame):
    by_language = defaultdict(list)
    for shard in sorted(shards.collect(), key=lambda shard: shard.block):
        by_language[shard.lang].append(shard)
    return shards.sparkSession.sparkContext.broadcast(by_language)


def _count_with_broadcast(docs: DataFrame, shards: DataFrame) -> DataFrame:
    shards_bc = _broadcast_by_language(shards)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for terms in _TermBatch.by_language(batches):
            lang_shards = shards_bc.value[terms.lang]
            words = _to_word_batch(terms.distinct)
            ordinals = np.full(len(terms.distinct), -1)
            for i, indices in group_indices(terms.shard_numbers(lang_shards)):
                if i >= 0:
                    offsets = Transducer.from_bytes(lang_shards[i].transducer).ordinals(
                        words, indices
                    )
                    ordinals[indices] = np.where(
                        offsets < 0, -1, lang_shards[i].first_ordinal + offsets
                    )
            yield terms.by_source(ordinals >= 0, ordinal=ordinals)

    return docs.mapInArrow(count_batches, _COUNTS_SCHEMA)


def _count_with_shuffle(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """Shuffle terms to their shards, salting skewed ones. Only shard boundaries are broadcast."""
    boundaries_bc = _broadcast_by_language(shards.select("lang", "block", "first_term"))

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for terms in _TermBatch.by_language(batches):
            lang_shards = boundaries_bc.value[terms.lang]
            blocks = np.array([*(shard.block for shard in lang_shards), -1])[
                terms.shard_numbers(lang_shards)
            ]
            yield terms.by_source(
                blocks >= 0, block=blocks, term=terms.distinct.cast(pa.binary())
            )

    def lookup_ordinals(terms: pa.Table, shard: pa.Table) -> pa.Table:
        transducer = Transducer.from_bytes(shard["transducer"][0].as_py())
        words = _to_word_batch(terms["term"].combine_chunks())
        offsets = transducer.ordinals(words, np.arange(len(terms)))
        with_ordinals = terms.append_column(
            "ordinal", pc.add(offsets, shard["first_ordinal"][0])
        )
        return with_ordinals.filter(offsets >= 0).select(
            ["lang", "source", "ordinal", "count"]
        )

    shard_key = ["lang", "block"]
    salt = xxhash64("source", "term")
    counts = (
        docs.mapInArrow(
            assign_shards,
            "lang string, source string, block long, term binary, count long",
        )
        .groupBy(*shard_key, "source", "term")
        .agg(F.sum("count").alias("count"))
    )
    counts = stage(counts, "addressed-terms")
    parts = counts.groupBy(*shard_key).agg(
        ceil(count("*") / _ROWS_PER_WALK).alias("parts")
    )
    parts = stage(parts, "shard-parts")
    salted = corpus.join_lookup(counts, parts, shard_key, salt)
    salted = salted.withColumn("part", pmod(salt, "parts")).groupBy(*shard_key, "part")
    part_ids = explode(sequence(lit(0), col("parts") - 1))
    replicas = shards.join(parts, shard_key).withColumn("part", part_ids).drop("parts")
    return salted.cogroup(replicas.groupBy(*shard_key, "part")).applyInArrow(
        lookup_ordinals, _COUNTS_SCHEMA
    )
