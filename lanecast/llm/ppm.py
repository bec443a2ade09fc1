"""Score documents with prediction by partial matching (PPM) and a unigram baseline.

The model is a trie of byte contexts with next-byte counts. A byte is coded in the longest context
in which it was observed. Each longer context first incurs an escape, weighted by its number of
distinct bytes (method C), and its bytes are excluded from the next shorter context. Both models
normalise a text to its words, with A-Z lowercased, followed by an end-of-text marker.

The trie and vocabulary grow with the corpus, so they stay distributed and are never collected.
For scoring, documents are hash-partitioned into blocks. Each block's distinct keys are joined to
the model, so a block receives only the probabilities it needs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    log10,
    map_from_entries,
    octet_length,
    pmod,
    shiftright,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from lanecast.llm import corpus
from lanecast.llm.batches import (
    BYTES_PER_ROW,
    LOWER_CASE,
    WordBatch,
    flatten_texts,
    concat_ranges,
    split_text_batches,
)
from lanecast.operators.joins import replicate_rows
from lanecast.workspace import stage

# This byte never occurs in UTF-8. It terminates a text and pads the context before its first byte.
END_OF_TEXT = 0xFF
_ALPHABET_SIZE = 256

# An n-gram is encoded as a leading 1, the context bytes (most recent first), and the next byte.
# A trie node is a leading 1 and a context, so dropping its low byte gives its parent.
_ROOT_NODE = 1
_MAX_ORDER = 6
# Highest id among the root and its children: at most 257 nodes, regardless of corpus size.
_LAST_SHALLOW_NODE = 0x1FF

_COUNTS_ARROW_SCHEMA = pa.schema(
    [("gram", pa.int64()), ("word", pa.binary()), ("count", pa.int64())]
)
_COUNTS_SCHEMA = "gram long, word binary, count long"
_TALLY_ROWS = 1_000_000


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trie: DataFrame
    """Per `node`: `counts` by byte, their `total`, and the parent's total for those bytes (`shadow`)."""
    vocabulary: DataFrame
    """The `count` of each `word`."""
    tokens: int
    distinct_tokens: int


def train_language_model(docs: DataFrame, order: int = 4) -> LanguageModel:
    """Train a model by counting each word, and each byte in its contexts of up to `order` bytes.

    A null text is treated as empty and adds one end-of-text marker. Duplicate rows are all counted.
    Only `text` is read. Empty input produces a model in which all bytes are equally likely.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 0 and {_MAX_ORDER}")
    partial_counts = docs.select(corpus.text()).mapInArrow(
        partial(_count_ngrams_and_words, order), _COUNTS_SCHEMA
    )
    counts = stage(
        partial_counts.groupBy("gram", "word").agg(F.sum("count").alias("count")),
        "counts",
    )
    vocabulary = counts.filter(isnotnull("word")).select("word", "count")
    tokens, distinct_tokens = vocabulary.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()

    edges = (
        _expand_contexts(counts.filter(isnotnull("gram")), order)
        .groupBy("node", "byte")
        .agg(F.sum("count").alias("count"))
    )
    with_parents = edges.withColumn("parent", shiftright("node", 8)).join(
        edges.toDF("parent", "byte", "in_parent"), ["parent", "byte"], "left"
    )
    trie = with_parents.groupBy("node").agg(
        map_from_entries(collect_list(struct("byte", "count"))).alias("counts"),
        F.sum("count").alias("total"),
        F.sum("in_parent").alias("shadow"),
    )
    return LanguageModel(
        order, stage(trie, "trie"), vocabulary, tokens, distinct_tokens
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, block_bytes: int = 24 * 2**20
) -> DataFrame:
    """Compute the log10 probability of each input row's full text under both models.

    Returns doc_id; n_tokens (words plus the end-of-text marker), n_known (tokens seen in training)
    and base_score (unigram with add-one smoothing); n_bytes, score and bits_per_byte (PPM). Each
    task holds about `block_bytes` of text.

    A null text is scored as empty. Ids may be null or duplicated, and duplicate rows get the same
    scores. Other columns are ignored. Empty input returns an empty result.
    """
    rows, total_bytes = _collapse_frequent_duplicates(docs, block_bytes)
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    with_blocks = rows.withColumn("block", pmod(_row_key(), n_blocks).cast("int"))
    blocks = with_blocks.repartitionById(n_blocks, "block").groupBy("block")
    order = model.order
    smoothed_total = model.tokens + model.distinct_tokens + 1

    def get_block_keys(key: str, data_type: str) -> DataFrame:
        return blocks.applyInArrow(
            lambda texts: _distinct_keys(texts, key, order),
            f"block int, {key} {data_type}",
        )

    ngrams = get_block_keys("gram", "long")
    words = get_block_keys("word", "binary")
    lookup = ngrams.join(
        _log_probabilities(ngrams.select("gram").distinct(), model), "gram"
    )
    lookup = lookup.unionByName(
        words.join(model.vocabulary, "word"), allowMissingColumns=True
    )
    scored = blocks.cogroup(
        lookup.repartitionById(n_blocks, "block").groupBy("block")
    ).applyInArrow(
        lambda texts, known: _score_block(texts, known, order, smoothed_total),
        "doc_id long, copies long, n_tokens long, n_known long, base_score double, "
        "n_bytes long, score double",
    )
    bits_per_byte = -col("score") * math.log2(10) / col("n_bytes")
    return replicate_rows(scored, "copies").withColumn("bits_per_byte", bits_per_byte)


def _row_key() -> Column:
    return xxhash64("doc_id", "text")


def _collapse_frequent_duplicates(
    docs: DataFrame, block_bytes: int
) -> tuple[DataFrame, int]:
    """Return the rows and input bytes, collapsing duplicates that overflow a block into a counted row."""
    rows = docs.select(
        corpus.doc_id(), corpus.text(), lit(1).cast("long").alias("copies")
    )
    bytes_per_key = rows.groupBy(_row_key().alias("key")).agg(
        F.sum(octet_length("text") + BYTES_PER_ROW).alias("bytes")
    )
    # Safe to collect: there cannot be more hot keys than blocks.
    hot_keys_agg = collect_list(when(col("bytes") > block_bytes, col("key")))
    total_bytes, hot_keys = bytes_per_key.agg(
        zeroifnull(F.sum("bytes")), hot_keys_agg
    ).first()
    is_hot_key = _row_key().isin(hot_keys)
    deduplicated = rows.filter(is_hot_key).groupBy("doc_id", "text").count()
    return rows.filter(~is_hot_key).union(deduplicated), total_bytes


def _expand_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Add each n-gram's last `byte` and explode to one row per `node` from its context to the root."""
    nodes = array(
        *(shiftright("gram", 8 * shift_bytes) for shift_bytes in range(1, order + 2))
    )
    byte = col("gram").bitwiseAND(0xFF).cast("short")
    return ngrams.select("*", byte.alias("byte"), explode(nodes).alias("node"))


def _log_probabilities(ngrams: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each n-gram's last byte given its context."""
    contexts = _expand_contexts(ngrams, model.order)
    is_shallow = col("node") <= _LAST_SHALLOW_NODE
    # Every n-gram joins to the few shallow nodes, so broadcast them to avoid a skewed shuffle.
    shallow_nodes = broadcast(model.trie.filter(is_shallow))
    shallow = contexts.filter(is_shallow).join(shallow_nodes, "node", "left")
    deep = contexts.filter(~is_shallow).join(model.trie, "node")
    context_stats = shallow.unionByName(deep).select(
        *("gram", "node", "total", "shadow"),
        try_element_at("counts", "byte").alias("count"),
        when(isnotnull("counts"), size("counts")).otherwise(0).alias("escapes"),
    )

    backoff_window = Window.partitionBy("gram").orderBy(desc("node"))
    excluded = zeroifnull(F.lag("shadow").over(backoff_window))
    probability = coalesce("count", "escapes") / (
        col("total") - excluded + col("escapes")
    )
    is_unseen = (col("node") == _ROOT_NODE) & isnull("count")
    unseen_log_p = when(is_unseen, -log10(_ALPHABET_SIZE - col("escapes"))).otherwise(
        0.0
    )
    is_reached = F.lag("count").over(backoff_window).isNull()
    step_log_p = when(is_reached, zeroifnull(log10(probability)) + unseen_log_p)
    return (
        context_stats.withColumn("step", step_log_p)
        .groupBy("gram")
        .agg(F.sum("step").alias("log_p"))
    )


def _extract_ngrams(words: WordBatch, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram at each byte and end-of-text marker, and the offsets of the texts."""
    data, offsets = flatten_texts(words.as_texts(), bytes([END_OF_TEXT]))
    padded = np.frombuffer(bytes([END_OF_TEXT]) * order + data, np.uint8)
    planes = np.zeros((len(data), 8), np.uint8)
    planes[:, 0], planes[:, order + 1] = padded[order:], 1
    for lag in range(1, order + 1):
        plane = planes[:, order + 1 - lag]
        plane[:] = padded[order - lag : -lag]
        plane[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), lag))] = (
            END_OF_TEXT
        )
    return planes.view("<i8").ravel(), offsets


def _extract_tokens(words: WordBatch) -> tuple[pa.Array, np.ndarray]:
    """Return all words, with an empty token marking the end of each text, and the text offsets."""
    token_offsets = np.insert(
        words.offsets, words.firsts[1:], words.offsets[words.firsts[1:]]
    )
    text_offsets = words.firsts + np.arange(len(words.firsts))
    return WordBatch(words.data, token_offsets, text_offsets).as_array(), text_offsets


def _extract_keys(words: WordBatch, key: str, order: int) -> pa.Array:
    return (
        pa.array(_extract_ngrams(words, order)[0])
        if key == "gram"
        else _extract_tokens(words)[0]
    )


def _count_ngrams_and_words(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram and word counts, pre-aggregated in bounded buffers to limit memory use."""
    buffers: dict[str, list[pa.Table]] = {"gram": [], "word": []}

    def flush_counts(key: str) -> list[pa.RecordBatch]:
        sums = pa.concat_tables(buffers[key]).group_by("values", use_threads=False)
        sums = sums.aggregate([("counts", "sum")])
        buffers[key].clear()
        columns = {
            name: pa.nulls(len(sums), _COUNTS_ARROW_SCHEMA.field(name).type)
            for name in buffers
        }
        columns |= {
            key: sums["values"].cast(_COUNTS_ARROW_SCHEMA.field(key).type),
            "count": sums["counts_sum"],
        }
        return pa.table(columns, schema=_COUNTS_ARROW_SCHEMA).to_batches(
            max_chunksize=100_000
        )

    for batch in split_text_batches(batches):
        words = WordBatch.of(batch["text"], LOWER_CASE)
        for key in buffers:
            buffers[key].append(
                pa.Table.from_struct_array(
                    pc.value_counts(_extract_keys(words, key, order))
                )
            )
            if sum(map(len, buffers[key])) >= _TALLY_ROWS:
                yield from flush_counts(key)
    for key in buffers:
        if buffers[key]:
            yield from flush_counts(key)


def _distinct_keys(texts: pa.Table, key: str, order: int) -> pa.Table:
    """Return the distinct n-grams or words in a block."""
    word_batches = (
        WordBatch.of(batch["text"], LOWER_CASE)
        for batch in split_text_batches(texts.to_batches())
    )
    batch_keys = [pc.unique(_extract_keys(words, key, order)) for words in word_batches]
    keys = pc.unique(pa.chunked_array(batch_keys)).cast(
        _COUNTS_ARROW_SCHEMA.field(key).type
    )
    return pa.table({"block": pa.repeat(texts["block"][0], len(keys)), key: keys})


def _score_block(
    texts: pa.Table, known: pa.Table, order: int, smoothed_total: int
) -> pa.Table:
    ngram_lookup, word_lookup = (
        known.filter(pc.is_valid(known[key])) for key in ("gram", "word")
    )
    log_p = ngram_lookup["log_p"].to_numpy()
    counts = np.append(word_lookup["count"].to_numpy(), 0)
    known_ngrams = ngram_lookup["gram"]
    known_words = word_lookup["word"].cast(pa.large_binary())

    scored_batches = []
    for batch in split_text_batches(texts.to_batches(), 4 * 2**20):
        word_batch = WordBatch.of(batch["text"], LOWER_CASE)
        (ngrams, byte_offsets), (tokens, token_offsets) = _extract_ngrams(
            word_batch, order
        ), _extract_tokens(word_batch)
        byte_scores = log_p[pc.index_in(ngrams, known_ngrams).to_numpy()]
        token_counts = counts[pc.index_in(tokens, known_words).fill_null(-1).to_numpy()]
        token_scores = np.log10((token_counts + 1) / smoothed_total)
        columns = {
            "doc_id": batch["doc_id"],
            "copies": batch["copies"],
            "n_tokens": np.diff(token_offsets),
            "n_known": np.add.reduceat(
                token_counts > 0, token_offsets[:-1], dtype=np.int64
            ),
            "base_score": np.add.reduceat(token_scores, token_offsets[:-1]),
            "n_bytes": np.diff(byte_offsets),
            "score": np.add.reduceat(byte_scores, byte_offsets[:-1]),
        }
        scored_batches.append(pa.record_batch(columns))
    return pa.Table.from_batches(scored_batches)
