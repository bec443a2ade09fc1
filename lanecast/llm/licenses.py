"""Detect licenses and license notices using the Dice coefficient over word bigrams.

A license is usually a small part of a document, so templates are compared with windows of the text.
Extending a window with an adjacent template bigram never lowers its score. Only windows that begin
and end with a complete run of template bigrams are therefore scored, whatever lies between them.

Two size bounds prune the search without missing matches. To reach a coefficient of d against a
template of b distinct bigrams, a window must share at least b * d / (2 - d) of them, which rules
out most templates for a text. It can also contain at most 2 * b * (1 - d) / d other bigrams, so the
text is split into passages wherever more than that many separate two template bigrams.

The scan is a single per-row expression of built-in functions and requires no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_repeat,
    col,
    concat,
    element_at,
    exists,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from lanecast.llm import corpus
from lanecast.llm.arrays import split_before, let, evaluate_once, array_lag, prefix_scan
from lanecast.llm.license_templates import COMMON_LICENSES, LicenseTemplate

AMBIGUOUS = "ambiguous"

_TOKEN_PATTERN = r"[\p{L}\p{N}]+"
_RAW_TEMPLATES_SCHEMA = (
    "array<struct<license: string, text: string, marks: array<string>>>"
)
_CATALOGUE_SCHEMA = (
    "array<struct<license: string, bigrams: array<string>, marks: array<string>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return `doc_id`, the best `license`, its `dice`, `licenses` and `matches` per input row.

    Matching ignores case, punctuation and line breaks, and treats "licence" as "license". A window
    matches if its distinct bigrams score at least `min_dice` against a template's and include those
    of the template's required phrases (`marks`). Each match has license, dice, and first_word and
    end_word offsets into the normalised text. Among overlapping windows, the one with the highest
    count of shared minus differing bigrams is kept, so an edited license takes precedence over a
    notice it contains. If two licenses tie, both are kept.

    Matches are sorted by shared bigram count and coefficient, both descending, then by name.
    `license` comes from the first match, or is `AMBIGUOUS` if that ties with an overlapping match
    for another license.

    If nothing matches, as for a null or empty text, `license` and `dice` are null and the arrays
    are empty. IDs may be null or duplicated. Other columns are ignored. Empty input produces empty
    output.
    """
    normalised = _normalise_templates(docs.sparkSession, templates)
    vocabulary = sorted(
        {bigram for template in normalised for bigram in template["bigrams"]}
    )
    catalogue = from_json(lit(json.dumps(normalised)), _CATALOGUE_SCHEMA)

    def find_matches(bigrams: Column) -> Column:
        def find_windows(hits: Column) -> Column:
            doc_bigrams = array_distinct(transform(hits, lambda pos: bigrams[pos]))
            candidates = let(
                doc_bigrams, lambda arr: _candidate_templates(arr, catalogue, min_dice)
            )
            return flatten(
                transform(
                    candidates, lambda t: _match_template(bigrams, hits, t, min_dice)
                )
            )

        positions = transform(
            bigrams, lambda bigram, pos: when(bigram.isin(vocabulary), pos)
        )
        clusters = let(
            sort_array(let(array_compact(positions), find_windows)),
            _cluster_overlapping_windows,
        )
        return transform(
            sort_array(flatten(transform(clusters, _select_best_matches))),
            _format_match,
        )

    def conflicts_with_best(match: Column) -> Column:
        overlaps = (match.first_word + 1 < best.end_word) & (
            best.first_word + 1 < match.end_word
        )
        return overlaps & (match.license != best.license)

    best = get("matches", 0)
    matches = evaluate_once(let(_extract_bigrams(corpus.text()), find_matches)).alias(
        "matches"
    )
    return docs.select(corpus.doc_id(), matches).select(
        "doc_id",
        when(exists("matches", conflicts_with_best), AMBIGUOUS)
        .otherwise(best.license)
        .alias("license"),
        best.dice.alias("dice"),
        array_distinct("matches.license").alias("licenses"),
        "matches",
    )


def _extract_bigrams(text: Column) -> Column:
    """Return the word bigrams of the normalised text, in order."""

    def to_bigrams(tokens: Column) -> Column:
        count = greatest(size(tokens) - 1, lit(0))
        left_tokens = F.slice(tokens, 1, count)
        right_tokens = F.slice(tokens, 2, count)
        return zip_with(left_tokens, right_tokens, lambda x, y: concat(x, lit(" "), y))

    normalised = replace(lower(text), lit("licenc"), lit("licens"))
    return let(regexp_extract_all(normalised, lit(_TOKEN_PATTERN), 0), to_bigrams)


def _normalise_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[dict]:
    """Extract each template's distinct bigrams with the same expression used for documents."""
    payload = json.dumps(
        [LicenseTemplate(*template)._asdict() for template in templates]
    )
    df = spark.range(1, numPartitions=1).select(
        inline(from_json(lit(payload), _RAW_TEMPLATES_SCHEMA))
    )
    bigrams = array_distinct(_extract_bigrams(col("text"))).alias("bigrams")
    required = flatten(transform("marks", _extract_bigrams)).alias("marks")
    return [
        row.asDict()
        for row in df.select("license", bigrams, required).collect()
        if row.bigrams
    ]


def _dice_coefficient(n_shared: Column, n_distinct: Column, template: Column) -> Column:
    return 2 * n_shared / (n_distinct + size(template.bigrams))


def _has_required_phrases(bigrams: Column, template: Column) -> Column:
    return forall(template.marks, lambda required: array_contains(bigrams, required))


def _candidate_templates(bigrams: Column, catalogue: Column, min_dice: float) -> Column:
    """Prefilter templates by overlap and required phrases, given a text's distinct bigrams."""

    def is_candidate(template: Column) -> Column:
        def can_match(n_shared: Column) -> Column:
            return _dice_coefficient(n_shared, n_shared, template) >= min_dice

        n_shared = size(array_intersect(template.bigrams, bigrams))
        return (
            can_match(size(bigrams))
            & _has_required_phrases(bigrams, template)
            & let(n_shared, can_match)
        )

    return when(size(bigrams) > 0, F.filter(catalogue, is_candidate)).otherwise(array())


def _split_at_gaps(
    hits: Column, is_break: Callable[[Column, Column], Column]
) -> Column:
    """Split ascending positions at each gap for which `is_break(start, length)` is true."""

    def follows_break(prev_pos: Column, pos: Column) -> Column:
        return (pos > prev_pos + 1) & is_break(prev_pos + 1, pos - prev_pos - 1)

    return split_before(hits, zip_with(array_lag(hits, hits[0]), hits, follows_break))


def _match_template(
    bigrams: Column, hits: Column, template: Column, min_dice: float
) -> Column:
    """Return one template's matches, given the positions of bigrams found in any template."""
    template_size = size(template.bigrams)

    def is_gap_too_wide(start: Column, length: Column) -> Column:
        n_unmatched = size(array_distinct(F.slice(bigrams, start + 1, length)))
        return (
            _dice_coefficient(template_size, template_size + n_unmatched, template)
            < min_dice
        )

    def has_enough_hits(passage: Column) -> Column:
        return _dice_coefficient(size(passage), size(passage), template) >= min_dice

    def match_passage(passage: Column) -> Column:
        def match_runs(runs: Column) -> Column:
            def build_windows(items: Column) -> Column:
                return transform(
                    runs, lambda run: _windows_from_run(run, items, template, min_dice)
                )

            return flatten(let(_index_bigram_occurrences(bigrams, runs), build_windows))

        return let(
            _split_at_gaps(passage, lambda start, length: length > 0), match_runs
        )

    def has_required_bigrams(window: Column) -> Column:
        window_bigrams = F.slice(bigrams, window.start + 1, window.end - window.start)
        return let(window_bigrams, lambda arr: _has_required_phrases(arr, template))

    template_hits = F.filter(
        hits, lambda pos: array_contains(template.bigrams, bigrams[pos])
    )
    passages = F.filter(
        let(template_hits, lambda arr: _split_at_gaps(arr, is_gap_too_wide)),
        has_enough_hits,
    )
    return F.filter(flatten(transform(passages, match_passage)), has_required_bigrams)


def _index_bigram_occurrences(bigrams: Column, runs: Column) -> Column:
    """Return one struct per position from the start of the first run to the end of the last.

    `at` is the position. `earlier` and `later` are the previous and next occurrences of the same
    bigram, or sentinels outside the passage if there are none. `run_end` is the exclusive end of
    the enclosing run, or null between runs.
    """
    start = runs[0][0]
    end = element_at(element_at(runs, -1), -1) + 1

    def expand_run_ends(run: Column, index: Column) -> Column:
        gap = zeroifnull(run[0] - element_at(get(runs, index - 1), -1) - 1)
        run_ends = array_repeat(element_at(run, -1) + 1, size(run))
        return concat(array_repeat(lit(None).cast("int"), gap), run_ends)

    def to_occurrence(run_end: Column, offset: Column) -> Column:
        pos = start + offset
        return struct(
            bigrams[pos].alias("bigram"), pos.alias("at"), run_end.alias("run_end")
        )

    def link_occurrences(sorted_items: Column) -> Column:
        def add_links(item: Column, index: Column) -> Column:
            def find_adjacent(step: int, default: Column | int) -> Column:
                other = get(sorted_items, index + step)
                return when(other.bigram == item.bigram, other.at).otherwise(default)

            links = find_adjacent(-1, -1).alias("earlier"), find_adjacent(1, end).alias(
                "later"
            )
            return struct(item.at.alias("at"), *links, item.run_end.alias("run_end"))

        return sort_array(transform(sorted_items, add_links))

    return let(
        sort_array(transform(flatten(transform(runs, expand_run_ends)), to_occurrence)),
        link_occurrences,
    )


def _windows_from_run(
    run: Column, items: Column, template: Column, min_dice: float
) -> Column:
    """Return the windows that start with `run` and score at least `min_dice`.

    Once every bigram in the run has recurred, a window scores at least as well without the run.
    Windows stop there, which keeps the cost linear for files with many licenses. Indices into the
    filtered arrays serve as running counts, first of distinct bigrams and then of shared ones.
    """
    start = run[0]
    passage_start = items[0].at
    template_size = size(template.bigrams)

    def to_endpoint(item: Column, index: Column) -> Column:
        endpoint = struct(item.run_end.alias("end"), (index + 1).alias("own"))
        return when(item.run_end.isNotNull(), endpoint)

    def score_windows(endpoints: Column) -> Column:
        def score_window(endpoint: Column, index: Column) -> Column:
            n_shared = index + 1
            dice = _dice_coefficient(n_shared, endpoint.own, template)
            rank = struct(
                (endpoint.own + template_size - 3 * n_shared).alias("distance"),
                (-n_shared).alias("minus_shared"),
                (-dice).alias("minus_dice"),
            )
            span = start.alias("start"), endpoint.end.alias("end")
            window = struct(
                *span, rank.alias("rank"), template.license.alias("license")
            )
            is_last_of_run = ~get(endpoints, n_shared).end.eqNullSafe(endpoint.end)
            return when(is_last_of_run & (dice >= min_dice), window)

        return array_compact(transform(endpoints, score_window))

    scan_end = array_max(F.slice(items, start - passage_start + 1, size(run)).later)
    first_seen = F.filter(
        F.slice(items, start - passage_start + 1, scan_end - start),
        lambda x: x.earlier < start,
    )
    return let(array_compact(transform(first_seen, to_endpoint)), score_windows)


def _cluster_overlapping_windows(windows: Column) -> Column:
    """Group overlapping windows, already sorted by start, into disjoint clusters."""
    running_max_ends = prefix_scan(windows.end, lambda acc, end: greatest(acc, end))
    prev_ends = let(running_max_ends, lambda ends: array_lag(ends, 0))
    return split_before(
        windows, zip_with(windows.start, prev_ends, lambda start, end: start >= end)
    )


def _select_best_matches(cluster: Column) -> Column:
    """Greedily select windows by rank, then length, skipping conflicts with earlier selections."""

    def to_rank_key(window: Column) -> Column:
        length = (window.end - window.start).alias("length")
        fields = (window[name].alias(name) for name in ("license", "start", "end"))
        return struct(window.rank.alias("rank"), length, *fields)

    def add_if_no_conflict(acc: Column, window: Column) -> Column:
        def conflicts_with(other: Column) -> Column:
            is_tie = (other.rank == window.rank) & (other.license != window.license)
            return (other.start < window.end) & (window.start < other.end) & ~is_tie

        return when(exists(acc, conflicts_with), acc).otherwise(
            array_append(acc, window)
        )

    def to_output_key(window: Column) -> Column:
        scores = (
            window.rank[name].alias(name) for name in ("minus_shared", "minus_dice")
        )
        return struct(
            *scores, *(window[name].alias(name) for name in ("license", "start", "end"))
        )

    def select_greedily(ranked: Column) -> Column:
        return aggregate(
            ranked, array_append(F.slice(ranked, 1, 0), ranked[0]), add_if_no_conflict
        )

    return transform(
        let(sort_array(transform(cluster, to_rank_key)), select_greedily), to_output_key
    )


def _format_match(match: Column) -> Column:
    span = match.start.alias("first_word"), (match.end + 1).alias("end_word")
    return struct(
        match.license.alias("license"), (-match.minus_dice).alias("dice"), *span
    )
