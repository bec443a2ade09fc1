"""Language identification by cross-parsing entropy.

Each language is modelled by a sample of its labelled text. A document is parsed greedily into the
longest substrings of each sample, which a suffix automaton finds in one step per byte. The encoding
cost of these phrases estimates the cross entropy (Ziv and Merhav): log2(n) bits for a phrase's
offset in a sample of n bytes, a fixed cost for its length, and an extra byte for each byte missing
from the sample. This weighting avoids a bias towards small samples on text in other languages. The
language with the lowest cost is predicted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from lanecast.llm import corpus
from lanecast.llm.arrays import chunked
from lanecast.llm.batches import LETTERS_ONLY, WordBatch, split_text_batches
from lanecast.llm.suffix_automaton import (
    Lanes,
    build_edges,
    count_unseen_bytes,
    count_phrases,
)
from lanecast.workspace import stage

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_PASSAGE_WORDS = 24
_SLICE_BYTES = 8 * 2**20
_LENGTH_BITS = 4
_BYTE_BITS = 8
# Scores use the average cost of this many bytes. Using the whole text would saturate the score.
_SCORED_BYTES = 2


@dataclass(frozen=True)
class LanguageProfile:
    lang: str
    size: int
    edges: np.ndarray


def train_language_profiles(
    docs: DataFrame,
    sample_docs: int = 1000,
    sample_bytes: int = 2**16,
    total_bytes: int = 2**22,
) -> list[LanguageProfile]:
    """Build a suffix automaton for each non-null `lang` from a bounded sample of its `text`.

    About `sample_docs` documents per language are sampled by text hash, then up to that many
    distinct passages from anywhere within them. Samples are capped at `sample_bytes` per language
    and `total_bytes` overall. The model uses at most 36 times the sample size in memory.

    Texts that are null or contain no letters are skipped, and duplicates count once. Other columns
    are ignored. Empty input produces no profiles.
    """
    labelled = docs.select(col("lang").cast("string"), corpus.valid_utf8_text()).filter(
        isnotnull("lang") & col("text").rlike(_LETTER_PATTERN)
    )
    # Count distinct texts so that a language with many duplicates is not undersampled.
    hashed = labelled.withColumn("draw", xxhash64("text"))
    counts = stage(
        hashed.groupBy("lang").agg(count_distinct("draw").alias("texts")), "languages"
    )
    bytes_per_lang = max(min(sample_bytes, total_bytes // max(counts.count(), 1)), 2)
    sampled = corpus.join_lookup(hashed, counts, ["lang"], col("draw")).filter(
        pmod("draw", col("texts")) < sample_docs
    )

    sample_rank = row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64("text"), "text")
    )
    passages = (
        sampled.select("lang", corpus.words(col("text")).alias("words"))
        .select("lang", explode(chunked(col("words"), _PASSAGE_WORDS)).alias("words"))
        .select("lang", concat_ws(" ", "words").alias("text"))
        .filter(col("text").rlike(_LETTER_PATTERN))
        .distinct()
        .withColumn("turn", sample_rank)
        .filter(col("turn") <= sample_docs)
    )
    automata = passages.groupBy("lang").applyInArrow(
        lambda group: _build_automaton(group, bytes_per_lang),
        "lang string, size long, edges binary",
    )
    return [
        LanguageProfile(lang, size, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for lang, size, edges in sorted(automata.collect())
    ]


def identify_languages(
    docs: DataFrame, languages: Sequence[LanguageProfile]
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, a `score` in [0, 1] and `bits_per_byte` for each input row.

    The score is the predicted language's probability over two average bytes of the text, relative
    to the other languages and a raw-byte baseline. It is lower for mixed or unknown languages.

    Predictions use the full text and nothing else. Ties go to the language listed first. A text
    that is null or contains no letters is `UNDETERMINED` with a score of 0 and null bits, as is
    every text if `languages` is empty. IDs may be null or duplicated. Empty input produces empty
    output.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        [(profile.lang, profile.size, profile.edges) for profile in languages]
    )

    def identify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        profiles = [LanguageProfile(*fields) for fields in model.value]
        for batch in split_text_batches(batches, _SLICE_BYTES):
            yield _identify_batch(batch, profiles)

    is_known = (col("text").rlike(_LETTER_PATTERN) & lit(bool(languages))).alias(
        "is_known"
    )
    texts = docs.select(corpus.doc_id(), corpus.valid_utf8_text()).select("*", is_known)
    schema = "doc_id long, lang_pred string, score double, bits_per_byte double"
    return texts.mapInArrow(identify_partition, schema)


def _normalise_texts(texts: pa.Array) -> WordBatch:
    """Lowercase and tokenise texts.

    ASCII digits and punctuation carry little language signal, so they are treated as separators.
    """
    return WordBatch.of(pc.utf8_lower(texts), LETTERS_ONLY)


def _build_automaton(passages: pa.Table, max_bytes: int) -> pa.Table:
    sample = _normalise_texts(passages.sort_by("turn")["text"].combine_chunks()).data[
        :max_bytes
    ]
    edges = build_edges(sample).tobytes()
    return pa.table(
        {"lang": passages["lang"][:1], "size": [len(sample)], "edges": [edges]}
    )


def _identify_batch(
    batch: pa.RecordBatch, profiles: Sequence[LanguageProfile]
) -> pa.RecordBatch:
    words = _normalise_texts(batch["text"])
    offsets = words.offsets[words.firsts]
    lanes = Lanes.of(words.data, offsets)
    bits = np.zeros((max(len(profiles), 1), len(batch)))
    for i, profile in enumerate(profiles):
        phrase_bits = count_phrases(profile.edges, lanes) * (
            math.log2(profile.size) + _LENGTH_BITS
        )
        bits[i] = phrase_bits + count_unseen_bytes(profile.edges, lanes) * _BYTE_BITS

    rates = bits / np.maximum(np.diff(offsets), 1)
    min_rates = rates.min(axis=0)
    candidate_rates = np.vstack([rates, np.full(len(batch), _BYTE_BITS)])
    is_known = batch["is_known"].to_numpy(zero_copy_only=False)
    labels = pa.array([*(profile.lang for profile in profiles), UNDETERMINED])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": labels.take(
                np.where(is_known, bits.argmin(axis=0), len(profiles))
            ),
            "score": is_known
            / np.exp2(_SCORED_BYTES * (min_rates - candidate_rates)).sum(axis=0),
            "bits_per_byte": pa.array(min_rates, mask=~is_known),
        }
    )
