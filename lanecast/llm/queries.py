"""Queries that run each operator with its production parameters on the tables in a corpus folder.

The folder contains `documents.parquet` (doc_id, text, lang, source), `labels.parquet` (doc_id,
quality, toxic) and `embeddings.parquet` (vec_id, embedding). The results are audit tables: when an
operator produces text or token ids, its query reports their hash.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    from_json,
    greatest,
    least,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
)

from lanecast.llm import corpus
from lanecast.llm.corpus import read_documents, read_table
from lanecast.llm.divergence import audit_sources
from lanecast.llm.language import identify_languages, train_language_profiles
from lanecast.llm.licenses import scan_licenses
from lanecast.llm.mixing import mix_sources
from lanecast.llm.packing import pack_pieces
from lanecast.llm.personal_data import BASE_KINDS
from lanecast.llm.ppm import score_documents, train_language_model
from lanecast.llm.quality import evaluate_quality
from lanecast.llm.sanitising import TERM_KIND, find_disclosures
from lanecast.llm.search import top_k_inner_products
from lanecast.llm.simhash import near_duplicate_groups
from lanecast.llm.substrings import remove_repeated_passages
from lanecast.llm.tokens import tokenize_into_pieces
from lanecast.llm.toxicity import score_toxicity, train_toxicity
from lanecast.llm.whitening import (
    fit_whitening,
    max_covariance_error,
    is_valid_vector,
    whiten,
)
from lanecast.workspace import stage

SOURCE_WEIGHTS = (1, 2, 3)
SEQUENCE_LENGTH = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled per document, with cyclic source weights 1, 2, 3 over all words."""
    return mix_sources(read_documents(spark, folder), SOURCE_WEIGHTS).drop("budget")


def top_k_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each id divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed per document as duplicate 20-word windows, and hash the rest."""
    deduplicated = remove_repeated_passages(read_documents(spark, folder))
    digest = sha2(concat_ws(" ", corpus.words(col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII counts by kind, a hash of those spans, and all spans to redact."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_by_kind(*kinds: str) -> list[Column]:
        return [
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds
        ]

    return find_disclosures(read_documents(spark, folder)).select(
        "doc_id",
        *count_by_kind(*BASE_KINDS),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        *count_by_kind("secret", TERM_KIND),
        size("spans").cast("long").alias("n_spans"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 6/7 of the corpus."""
    docs = read_documents(spark, folder)
    held_out = corpus.in_fold(2, 7)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        *("n_tokens", "n_known"),
        lit(model.tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "bits_per_byte"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences and licence notices found in each document."""
    return scan_licenses(read_documents(spark, folder))


def training_pieces(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokenize documents into checksummed pieces. The folder defaults to `$TOKENIZER_DIR`."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_into_pieces(
        docs, path, END_OF_DOCUMENT, SEQUENCE_LENGTH, by_word=True
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def sequence_packing(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed 4,096-token training sequences."""
    pieces = training_pieces(read_documents(spark, folder), tokenizer_folder)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_LENGTH)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using cutoffs certified per language."""
    docs = read_documents(spark, folder)
    labels = read_table(spark, folder, "labels")
    return evaluate_quality(docs, labels).drop("n_distinct_words")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles trained on 3/4 of the corpus."""
    docs = read_documents(spark, folder)
    held_out = corpus.in_fold(2, 4)
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability using a model trained on 4/5 of the labels."""
    docs = read_documents(spark, folder)
    held_out = corpus.in_fold(0, 5)
    model = train_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "passage_start",
        "passage_score",
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's divergence from same-language sources and top 10 distinctive terms."""
    return audit_sources(read_documents(spark, folder))


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's 32 leading whitened components, along with fit diagnostics.

    Each entry c is first quantized to the integer x = floor(64 * c) + 1,000,000, clamped to fit in
    63 bits. `deviation` is the exact sum of (n * x - S)^2 over the dimensions, where S is the sum
    of a dimension over all n vectors; it is null if it overflows a long. The `identity_error`
    column is the maximum covariance error of the whitened output.
    """

    def quantize(value: Column) -> Column:
        clamped = least(
            greatest(64 * value.cast("double"), lit(-(2.0**62))), lit(2.0**62)
        )
        return floor(clamped) + 1_000_000

    def array_literal(values: list, element_type: str) -> Column:
        return from_json(lit(json.dumps(values)), f"array<{element_type}>")

    vectors = read_table(spark, folder, "embeddings").filter(
        is_valid_vector(col("embedding"))
    )
    vectors = vectors.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    whitening = fit_whitening(vectors, components=32)
    n = lit(whitening.moments.count).cast("long")
    sums = array_literal(whitening.moments.sums, "long")

    diffs = transform(
        "embedding", lambda x, i: try_subtract(try_multiply(n, x), sums[i])
    )
    deviation = aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    whitened = stage(
        whiten(vectors.withColumn("deviation", deviation), whitening), "whitened"
    )
    components = whitened.select("*", posexplode("embedding").alias("axis", "whitened"))
    return components.select(
        "vec_id",
        (col("axis") + 1).alias("component"),
        *(n.alias("n"), "deviation", "whitened"),
        array_literal(whitening.explained.tolist(), "double")[col("axis")].alias(
            "explained"
        ),
        lit(max_covariance_error(whitened)).alias("identity_error"),
    )
