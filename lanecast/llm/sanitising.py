"""Redact personal data (PII) along with the terms that could re-identify it.

Redacting an address is of little use if a word next to it rarely occurs anywhere else. The
disclosure score of a term t for an entity c is the fraction of the entity's information content
that the term carries:

    disclosure = PMI(c, t) / IC(c) = 1 + log P(c | t) / log(N / n_c)

where N counts all documents and n_c those containing the entity. The score is 0 for an unrelated
term and 1 for a term that uniquely identifies the entity. Every term in a document with PII is
scored.

Of the n_t documents containing the term, n_ct also contain the entity. Using n_ct / n_t directly
would make any word that occurs once a perfect predictor of every entity in its document. So of the
m distinct texts in which the two co-occur, the first is weighted by the term's proximity w to PII,
from 0 to 1:

    P(c | t) = n_ct / n_t * (m - 1 + w) / m

Everything runs on Spark's built-in functions, and only documents containing PII are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    format_string,
    least,
    lit,
    log,
    lower,
    md5,
    posexplode,
    regexp_extract_all,
    repeat,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    unhex,
    upper,
    when,
    xxhash64,
)

from lanecast.llm import corpus
from lanecast.llm.arrays import let, evaluate_once
from lanecast.llm.personal_data import entity, matches, personal_spans, replace_spans
from lanecast.workspace import stage

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Span kinds in addition to those defined in `personal_data`.
ADJOINING_KIND = "adjoining"
TERM_KIND = "term"

_MASK_CHAR = "\N{OBJECT REPLACEMENT CHARACTER}"
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, replacement: string>>"


@dataclass(frozen=True)
class DisclosurePolicy:
    generalise_at: float = 0.9
    """Minimum disclosure score to replace a term with its class: [NAME], [NUMBER] or [WORD]."""
    remove_at: float = 0.99
    """Minimum disclosure score to replace a term with [REMOVED]."""
    name_distance: float = 12
    """Number of terms between a term and PII at which the Gaussian proximity weight is 0.5."""
    word_distance: float = 2
    """Same as `name_distance`, for all-lowercase terms, which are less likely names or numbers."""

    def hides(self, disclosure: Column) -> Column:
        return disclosure >= min(self.generalise_at, self.remove_at)


def find_disclosures(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return doc_id, the sanitised `text`, and `spans` (kind, start, end, replacement) per row.

    Spans are ordered by kind and start. Those from `personal_spans` come first, then PII that is
    only detectable once they are masked, such as a card number adjacent to an IP address, and
    finally the disclosing terms.
    A term is a case-insensitive run of letters or digits. It is redacted only in documents that
    contain the entity it discloses, so a document without PII is never modified.

    A null text stays null and has no spans. Ids are not used, so they may be null or duplicated.
    Every row counts as a document, and rows with the same text get the same result. Other columns
    are ignored, and empty input produces empty output.
    """
    annotated = _detect_sensitive_spans(docs.select(corpus.doc_id(), "text"), policy)
    return annotated.select("row.doc_id", _sanitised_text().alias("text"), "spans")


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return all rows and columns of `docs`, with `text` sanitised as in `find_disclosures`."""
    row = col("row").withField("text", _sanitised_text())
    return (
        _detect_sensitive_spans(docs, policy)
        .select(evaluate_once(row).alias("row"))
        .select("row.*")
    )


def _sanitised_text() -> Column:
    return replace_spans(
        col("row.text"), col("spans"), lambda span, _: span.replacement
    )


def _detect_sensitive_spans(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return each input row as the struct `row`, along with all its `spans`."""
    scanned = docs.select(
        corpus.row_struct(), evaluate_once(personal_spans(corpus.text())).alias("found")
    )
    clean_docs = scanned.filter(size("found") == 0)
    keys = {"text_id": unhex(md5("row.text")), "spread": corpus.row_hash()}
    pii_docs = scanned.filter(size("found") > 0).withColumns(keys)
    pii_docs = corpus.stage_texts(pii_docs, "personal-data")

    contexts = pii_docs.select(_masked_context()).union(clean_docs.select("row.text"))
    term_spans = stage(
        _find_disclosure_spans(pii_docs, contexts, docs.count(), policy),
        "revealing-terms",
    )
    adjoining = F.filter(
        let(_masked_context(), personal_spans),
        lambda span: ~span.value.contains(_MASK_CHAR),
    )
    empty_spans = array().cast(_SPANS_SCHEMA)
    spans = concat(
        transform("found", lambda span: _redaction_span(span.kind, span)),
        sort_array(
            transform(
                adjoining, lambda span: _redaction_span(lit(ADJOINING_KIND), span)
            )
        ),
        coalesce("revealing", empty_spans),
    )
    annotated = corpus.join_lookup(
        pii_docs, term_spans, ["text_id"], col("spread"), "left"
    )
    return annotated.select("row", spans.alias("spans")).union(
        clean_docs.select("row", empty_spans)
    )


def _masked_context() -> Column:
    """Return the text with its PII masked character for character, preserving all offsets."""
    text = replace("row.text", lit(_MASK_CHAR), lit(" "))
    spans = col("found")
    return replace_spans(text, spans, lambda _, n: repeat(lit(_MASK_CHAR), n)).alias(
        "context"
    )


def _redaction_span(kind: Column, pii_span: Column) -> Column:
    return _make_span(kind, pii_span, format_string("[%s]", upper(pii_span.kind)))


def _make_span(kind: Column, bounds: Column, replacement: Column) -> Column:
    return struct(
        kind.alias("kind"),
        bounds.start.alias("start"),
        bounds.end.alias("end"),
        replacement.alias("replacement"),
    )


def _find_disclosure_spans(
    pii_docs: DataFrame, contexts: DataFrame, n_docs: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return the spans of terms that disclose a text's entities, per distinct text that has any."""
    texts = pii_docs.groupBy("text_id").agg(
        count("*").alias("copies"),
        first(array_distinct(transform("found", entity))).alias("entities"),
        first(_masked_context()).alias("context"),
    )
    texts = corpus.stage_texts(texts, "personal-texts")
    cooccurrences = stage(_find_cooccurrences(texts, n_docs, policy), "meetings")
    disclosures = stage(
        _find_disclosing_terms(cooccurrences, contexts, n_docs, policy), "disclosures"
    )
    max_scores = (
        corpus.join_lookup(
            cooccurrences, disclosures, ["circle", "term"], xxhash64("text_id")
        )
        .groupBy("text_id", "term")
        .agg(F.max("disclosure").alias("disclosure"))
    )
    term_matches = (
        texts.join(max_scores, "text_id", "semi")
        .select(
            "text_id", explode(matches(col("context"), TERM_PATTERN)).alias("place")
        )
        .withColumn("term", lower("place.value"))
    )
    replacement = (
        when(col("disclosure") >= policy.remove_at, "[REMOVED]")
        .when(col("place.value").rlike(r"^\p{N}+$"), "[NUMBER]")
        .when(col("place.value").rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )
    spans = sort_array(
        collect_list(_make_span(lit(TERM_KIND), col("place"), replacement))
    )
    return (
        term_matches.join(max_scores, ["text_id", "term"])
        .groupBy("text_id")
        .agg(spans.alias("revealing"))
    )


def _explode_distinct_terms(text_col: str) -> Column:
    raw_terms = array_distinct(regexp_extract_all(text_col, lit(TERM_PATTERN), 0))
    return explode(array_distinct(transform(raw_terms, lambda term: lower(term))))


def _disclosure_score(probability: Column, n_docs: int) -> Column:
    return 1 + try_divide(log(probability), log(n_docs / col("n_entity")))


def _find_cooccurrences(
    texts: DataFrame, n_docs: int, policy: DisclosurePolicy
) -> DataFrame:
    """Pair each text's terms with its entity groups, keeping the maximum proximity per pair.

    For a group with a single text, a term's score is at most what it would be if the term occurred
    nowhere else. If that upper bound is below the policy's thresholds, the term's document
    frequency cannot affect the result, so the term is filtered out before the shuffle.
    """
    occurrences = (
        texts.join(_build_entity_groups(texts), "text_id")
        .withColumn("stretches", evaluate_once(split("context", f"{_MASK_CHAR}+")))
        .withColumn("last", size("stretches") - 1)
        .select("*", posexplode("stretches").alias("number", "stretch"))
        .withColumn(
            "spellings",
            evaluate_once(regexp_extract_all("stretch", lit(TERM_PATTERN), 0)),
        )
        .withColumn("n", size("spellings"))
        .select("*", posexplode("spellings").alias("at", "spelling"))
    )
    prev_pii_distance = when(col("number") > 0, col("at"))
    next_pii_distance = when(col("number") < col("last"), col("n") - 1 - col("at"))
    is_lowercase = col("spelling").rlike(r"^[\p{Ll}\p{M}]+$")
    half_width = when(is_lowercase, policy.word_distance).otherwise(
        policy.name_distance
    )
    proximity = F.pow(
        0.5, F.pow(least(prev_pii_distance, next_pii_distance) / half_width, 2)
    )
    return (
        occurrences.withColumn("closeness", proximity)
        .filter(
            (col("circle_texts") > 1)
            | policy.hides(_disclosure_score(col("closeness"), n_docs))
        )
        .groupBy(
            "text_id", "copies", "circle", "n_entity", lower("spelling").alias("term")
        )
        .agg(F.max("closeness").alias("closeness"))
    )


def _build_entity_groups(texts: DataFrame) -> DataFrame:
    """Map texts to entity groups (`circle`), each defined by the set of texts containing an entity.

    Entities that occur in the same set of texts have identical statistics. Grouping them avoids a
    cross product of entities and terms for a text that lists thousands of addresses.
    """
    mentions = texts.select("text_id", "copies", explode("entities").alias("entity"))
    mentions = stage(mentions, "mentions")
    entity_stats = mentions.groupBy("entity").agg(
        bit_xor(xxhash64("text_id")).alias("circle"),
        F.sum("copies").alias("n_entity"),
        count("*").alias("circle_texts"),
    )
    memberships = corpus.join_lookup(
        mentions, stage(entity_stats, "entities"), ["entity"], xxhash64("text_id")
    )
    return memberships.select(
        "text_id", "circle", "n_entity", "circle_texts"
    ).distinct()


def _find_disclosing_terms(
    cooccurrences: DataFrame, contexts: DataFrame, n_docs: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return the (entity group, term) pairs whose disclosure score meets a policy threshold."""
    weight = (count("*") - 1 + F.max("closeness")) / count("*")
    joint_counts = cooccurrences.groupBy("circle", "n_entity", "term").agg(
        (F.sum("copies") * weight).alias("n_both")
    )
    doc_freqs = (
        contexts.select(_explode_distinct_terms("context").alias("term"))
        .groupBy("term")
        .count()
    )
    candidate_freqs = stage(
        doc_freqs.join(cooccurrences.select("term").distinct(), "term"),
        "term-frequencies",
    )
    disclosure = _disclosure_score(col("n_both") / col("count"), n_docs)
    return (
        corpus.join_lookup(joint_counts, candidate_freqs, ["term"], col("circle"))
        .select("circle", "term", disclosure.alias("disclosure"))
        .filter(policy.hides(col("disclosure")))
    )
