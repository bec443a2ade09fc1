"""Toxicity scoring with a linear softmax classifier over averaged subword embeddings.

A text is represented by the mean embedding of its `subwords`. The embeddings and the softmax layer
are trained jointly with stochastic gradient descent (Joulin et al., 2017) on a bounded sample of
labelled texts. An unseen misspelling still shares most of its embeddings with the original word.

A few toxic words barely affect the mean of a long text, so with a single learning rate the model
would overfit to rare words first. Each embedding's learning rate therefore increases with its
subword's toxic-to-clean frequency ratio. Embeddings of subwords that are no more frequent in toxic
texts stay zero: no word should cancel out an insult, and a language with few toxic labels must not
be biased towards clean.

Both layers are linear, so scoring needs only one weight per subword. It requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, isnotnull, lit, octet_length

from lanecast.llm import corpus
from lanecast.llm.batches import split_text_batches
from lanecast.llm.subwords import SubwordHasher
from lanecast.workspace import stage

CLEAN, TOXIC = range(2)

# Exponent applied to a subword's log frequency ratio, and the pseudocount smoothing it towards 0.
_RATE_POWER, _PRIOR_USES = 4, 10
# The softmax layer is updated far more often than any embedding, so its learning rates are lower.
_OUTPUT_RATE, _BIAS_RATE = 0.001, 0.1
# Clip each text's update to its own log-odds at this multiple of a typical update.
_MAX_STEP = 10
_NEGLIGIBLE_ERROR = 1e-3
# Texts larger than this fraction of the sample's byte budget are sampled last, if space remains.
_OUTSIZED_SHARE = 0.02


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    sample_texts: int = 20_000
    """Maximum number of distinct training texts per class, sampled by text hash."""
    sample_bytes: int = 8 * 2**20
    """Maximum bytes per class. Training uses about 25 times as much memory in a single task."""
    subwords: SubwordHasher = SubwordHasher()
    dimensions: int = 8
    epochs: int = 8
    dropout: float = 0.5
    """Maximum subword dropout rate per step, to simulate misspellings."""
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    subwords: SubwordHasher
    vectors: np.ndarray
    """Embedding matrix with one row per subword hash bucket."""
    output: np.ndarray
    """Output weights with one column per class."""
    bias: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on full texts sampled from `docs`. `labels` maps document ids to `toxic` (0 or 1).

    Sampling is stratified by class, and the bias is corrected accordingly. Null ids and labels are
    ignored. Texts are deduplicated, and a text is toxic if any of its labels is. Null text is
    treated as empty. With no examples, every score is 0.5. Other columns are ignored, and the model
    is independent of row order and partitioning.
    """
    doc_labels = labels.filter(isnotnull("toxic")).groupBy(corpus.doc_id())
    doc_labels = doc_labels.agg(
        F.max(col("toxic").cast("int") == TOXIC).cast("int").alias("label")
    )
    size = octet_length(corpus.text()).alias("n")
    doc_sizes = docs.select(corpus.doc_id(), corpus.text_key(), size).distinct()
    texts = doc_sizes.join(doc_labels, "doc_id").groupBy("text_key", "n")
    texts = stage(texts.agg(F.max("label").alias("label")), "labelled-texts")

    sample_keys = pa.concat_tables(
        _sample_class_keys(texts, label, config) for label in (CLEAN, TOXIC)
    )
    keys_df = broadcast(docs.sparkSession.createDataFrame(sample_keys))
    examples = docs.select(corpus.text_key(), corpus.valid_utf8_text()).join(
        keys_df, "text_key"
    )

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("text_key")
        batches = split_text_batches(sample.to_batches())
        bags = [
            bag
            for batch in batches
            for bag in config.subwords.of(batch["text"]).shares()
        ]
        layers = _run_sgd(bags, sample["label"].to_numpy(), config)
        return pa.table({"layers": [[layer.tobytes() for layer in layers]]})

    fitted = (
        examples.distinct()
        .groupBy()
        .applyInArrow(fit, "layers array<binary>")
        .toArrow()
    )
    vectors, output, bias = _init_parameters(config)
    for layer, serialized in zip(
        (vectors, output, bias), fitted["layers"].combine_chunks().flatten()
    ):
        layer.flat = np.frombuffer(serialized.as_buffer(), np.float32)
    sample_counts = np.bincount(sample_keys["label"].to_numpy(), minlength=2)
    for label, count in texts.groupBy("label").count().collect():
        bias[label] += math.log(count / max(sample_counts[label], 1))
    return ToxicityModel(config.subwords, vectors, output, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, passage_words: int = 200
) -> DataFrame:
    """Return each row's doc_id and `score`, the probability that its full text is toxic.

    A single toxic passage barely affects the score of a long document, so each sliding window of
    `passage_words` words is also scored. `passage_score` is the maximum, and `passage_start` is the
    word offset of the first window with the highest log-odds. A shorter text is a single window.

    Null texts and texts with no words are scored from the bias alone. Identical texts get identical
    scores. Ids may be null or duplicated, other columns are ignored, and empty input gives no rows.
    """
    if passage_words < 1:
        raise ValueError("A passage has at least one word")
    subwords = model.subwords
    bias = float(model.bias[TOXIC] - model.bias[CLEAN])
    bucket_weights = model.vectors @ (model.output[:, TOXIC] - model.output[:, CLEAN])
    weights_bc = docs.sparkSession.sparkContext.broadcast(bucket_weights)

    def to_probability(means: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(means + bias)))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = subwords.of(batch["text"]).weighed(weights_bc.value)
            starts, max_means = words.heaviest_runs(passage_words)
            doc_columns = {
                "doc_id": batch["doc_id"],
                "score": to_probability(words.means()),
            }
            passage_columns = {
                "passage_start": starts,
                "passage_score": to_probability(max_means),
            }
            yield pa.record_batch(doc_columns | passage_columns)

    texts = docs.select(corpus.doc_id(), corpus.valid_utf8_text())
    schema = "doc_id long, score double, passage_start long, passage_score double"
    return texts.mapInArrow(score_batches, schema)


def _sample_class_keys(
    texts: DataFrame, label: int, config: ToxicityTrainingConfig
) -> pa.Table:
    """Sample one class's text keys by smallest hash, within the text count and byte limits."""
    eligible = texts.filter((col("label") == label) & (col("n") <= config.sample_bytes))
    excess_bytes = greatest(col("n") - _OUTSIZED_SHARE * config.sample_bytes, lit(0))
    sample = (
        eligible.orderBy(excess_bytes, "text_key").limit(config.sample_texts).toArrow()
    )
    return sample.filter(
        np.cumsum(sample["n"].to_numpy()) <= config.sample_bytes
    ).drop_columns("n")


def _init_parameters(
    config: ToxicityTrainingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    output = np.random.default_rng(config.seed).normal(size=(config.dimensions, 2))
    output /= np.linalg.norm(output[:, TOXIC] - output[:, CLEAN])
    vectors = np.zeros((config.subwords.buckets, config.dimensions), np.float32)
    return vectors, output.astype(np.float32), np.zeros(2, np.float32)


def _run_sgd(
    bags: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    config: ToxicityTrainingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimise cross-entropy one text at a time, decaying the learning rate linearly to 0."""
    vectors, output, bias = _init_parameters(config)
    rates = _compute_learning_rates(bags, labels, len(vectors))
    rng = np.random.default_rng(config.seed)
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(config.epochs)])
    for step, example_idx in enumerate(order):
        (buckets, weights), decay = bags[example_idx], 1 - step / len(order)
        weights = weights * (rng.random(len(weights)) >= rng.uniform(0, config.dropout))
        bag_vectors = vectors.take(buckets, axis=0)
        mean = weights @ bag_vectors
        logits = mean @ output + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[example_idx]] -= 1
        if abs(error[TOXIC]) < _NEGLIGIBLE_ERROR:
            continue
        step_sizes = rates[buckets] * weights
        step_sizes *= decay / max(float(step_sizes @ weights) / _MAX_STEP, 1)
        vectors[buckets] = bag_vectors - np.outer(step_sizes, output @ error)
        output -= _OUTPUT_RATE * decay * np.outer(mean, error)
        bias -= _BIAS_RATE * decay * error
    return vectors, output, bias


def _compute_learning_rates(
    bags: Sequence[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Compute per-embedding rates, scaled so a typical step changes its text's log-odds by 1."""
    counts = np.zeros((2, n_buckets), np.float32)
    for (buckets, weights), label in zip(bags, labels):
        # Sublinear term frequency: each doubling within a text adds 1 to the count.
        counts[label, buckets] += 1 + np.log2(weights / weights.min(initial=1))
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    log_freqs = np.log(counts * (class_totals.sum() / class_totals) + _PRIOR_USES)
    rates = np.maximum(log_freqs[TOXIC] - log_freqs[CLEAN], 0) ** _RATE_POWER
    deltas = [
        delta for buckets, weights in bags if (delta := rates[buckets] @ weights**2)
    ]
    return rates / np.median(deltas) if deltas else rates
