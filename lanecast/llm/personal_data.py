"""Column expressions to detect PII (email and IP addresses, card and phone numbers) and secrets.

A span is a struct of kind, start, end and value. Positions are 0-based code point offsets, and the
end is exclusive. The patterns never backtrack into a character run, so matching takes linear time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_sort,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from lanecast.llm.arrays import let, array_lag, prefix_scan, total

# Common formats of the four PII kinds. An email match starts at the beginning of a run of address
# characters, or at the end of the previous match.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD_PATTERN = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"

# A secret is a value assigned to one of these names, a bearer token, a private key body, or a key
# with a known prefix. Unquoted values must contain a digit, which avoids matching most prose.
_SECRET_NAME = (
    r"(?i:token|passw(?:or)?d|pwd|secret|(?:api|access|private|secret)[_-]?key)"
)
_ASSIGNMENT = rf"""{_SECRET_NAME}["']?[ \t]*+[:=][ \t]*+"""
_BEARER = "Bearer "
_KEY_HEADER = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+"
SECRET_PATTERN = "|".join(
    [
        rf"""{_ASSIGNMENT}(["'])[^"'\n]{{6,}}+(?=\1)""",
        rf"""(?:{_ASSIGNMENT}|{_BEARER})(?=[^\s"',;&]{{0,255}}[0-9])[^\s"',;&]{{6,}}+""",
        rf"{_KEY_HEADER}[A-Za-z0-9+/=\s]++",
        r"\b(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}+)",
    ]
)
# The non-sensitive prefix of a secret match.
_SECRET_PREFIX_PATTERN = rf"""^(?:{_ASSIGNMENT}["']?|{_BEARER}|{_KEY_HEADER})?"""

_IP_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)"
_MATCHES_SCHEMA = "array<struct<start: int, end: int, value: string>>"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return value.rlike(rf"^{_IP_OCTET}(?:\.{_IP_OCTET}){{3}}$")


def _is_card(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    digits = _extract_digits(value)
    luhn_sum = total(transform(split(reverse(digits), ""), apply_luhn_weight))
    return when(F.length(digits).between(13, 19), luhn_sum % 10 == 0).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# For each kind: a cheap prefilter that every match must pass, the full pattern, and a validator.
_DETECTORS: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "email": ("@", EMAIL_PATTERN, lambda value: lit(True)),
    "ip": (r"\.[0-9]", IP_PATTERN, _is_ip),
    "card": ("[0-9]", CARD_PATTERN, _is_card),
    "phone": (r"\+[0-9]", PHONE_PATTERN, _is_phone),
    "secret": ("[:=_]|Bearer |AKIA|KEY-", SECRET_PATTERN, lambda value: lit(True)),
}
BASE_KINDS = ("email", "ip", "card", "phone")


def personal_spans(text: Column) -> Column:
    """Return each kind's leftmost non-overlapping matches that are valid, ordered by kind and start."""

    def detect_spans(kind: str, search_text: Column) -> Column:
        prefilter, pattern, is_valid = _DETECTORS[kind]
        candidates = when(search_text.rlike(prefilter), matches(search_text, pattern))
        valid = F.filter(
            candidates.otherwise(array().cast(_MATCHES_SCHEMA)),
            lambda m: is_valid(m.value),
        )
        valid = transform(valid, _strip_secret_prefix) if kind == "secret" else valid
        return transform(valid, lambda match: match.withField("kind", lit(kind)))

    prefiltered_text = when(text.rlike("[0-9@:=_]"), text).otherwise("")
    return let(
        prefiltered_text,
        lambda t: concat(*(detect_spans(kind, t) for kind in _DETECTORS)),
    )


def _strip_secret_prefix(match: Column) -> Column:
    prefix_length = F.length(regexp_extract(match.value, _SECRET_PREFIX_PATTERN, 0))
    secret = substr(match.value, prefix_length + 1)
    return match.withField("start", match.start + prefix_length).withField(
        "value", secret
    )


def entity(span: Column) -> Column:
    """Return a span's normalised entity key, ignoring case and card or phone number separators."""
    is_number = span.kind.isin("card", "phone")
    return concat_ws(
        ":",
        span.kind,
        when(is_number, _extract_digits(span.value)).otherwise(lower(span.value)),
    )


def matches(text: Column, pattern: str) -> Column:
    """Return the start, end and value of all matches, deriving offsets from match and gap lengths."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        segment_lengths = zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return zip_with(
            prefix_scan(segment_lengths, lambda acc, length: acc + length),
            values,
            lambda end, value: struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span with `replacement(span, length)`.

    Spans may overlap: `length` counts only the characters not covered by an earlier span, and a
    span that is fully covered by earlier ones gets no replacement.
    """

    def apply_replacements(characters: Column, sorted_spans: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = greatest(end - start, lit(0))
            return concat_ws("", F.slice(characters, start + 1, length))

        def build_segment(span: Column, covered_end: Column) -> Column:
            length = span.end - greatest(span.start, covered_end)
            replacement_text = when(length > 0, replacement(span, length)).otherwise("")
            return concat(slice_text(covered_end, span.start), replacement_text)

        running_max_ends = prefix_scan(
            sorted_spans.end, lambda acc, end: greatest(acc, end)
        )
        segments = zip_with(
            sorted_spans,
            let(running_max_ends, lambda ends: array_lag(ends, 0)),
            build_segment,
        )
        return concat_ws(
            "", segments, slice_text(array_max(sorted_spans.end), size(characters))
        )

    def compare_spans(left: Column, right: Column) -> Column:
        longer_first = right.end - left.end
        return when(left.start == right.start, longer_first).otherwise(
            left.start - right.start
        )

    replaced_text = let(
        split(text, ""),
        lambda characters: let(
            array_sort(spans, compare_spans),
            lambda s: apply_replacements(characters, s),
        ),
    )
    return when(size(spans) > 0, replaced_text).otherwise(text)
