"""All addresses, card numbers, phone numbers, passwords and keys in these tests are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import regex

from lanecast.llm.personal_data import BASE_KINDS
from lanecast.llm.sanitising import DisclosurePolicy, find_disclosures, sanitise
from tests.comparing import to_dict, sorted_rows
from tests.llm.samples import make_documents, sort_rows, edge_case_rows, generate_text


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    reversed_digits = digits(value)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def reference_terms(
    texts: list[str], pii_spans: dict[str, list[tuple]]
) -> dict[str, list[tuple]]:
    """Return the spans of quasi-identifier terms in each text, given its PII spans."""
    matches_by_text = {}
    proximity = defaultdict(Counter)
    texts_by_pii = defaultdict(set)
    doc_freq = Counter()
    for text, copies in Counter(texts).items():
        context = text
        for kind, start, end in pii_spans[text]:
            context = context[:start] + " " * (end - start) + context[end:]
            value = text[start:end].lower()
            texts_by_pii[
                kind, str(digits(value)) if kind in ("card", "phone") else value
            ].add(text)
        matches = matches_by_text[text] = list(
            regex.finditer(r"[\p{L}\p{M}\p{N}]+", context)
        )
        doc_freq.update(dict.fromkeys((term[0].lower() for term in matches), copies))
        for pii_pos in (
            sum(term.start() < start for term in matches)
            for _, start, _ in pii_spans[text]
        ):
            for i, term in enumerate(matches):
                half_width = 2 if regex.fullmatch(r"[\p{Ll}\p{M}]+", term[0]) else 12
                weight = 0.5 ** ((max(i - pii_pos, pii_pos - i - 1) / half_width) ** 2)
                proximity[text][term[0].lower()] = max(
                    proximity[text][term[0].lower()], weight
                )

    masked_terms, copies = defaultdict(set), Counter(texts)
    for pii_texts in texts_by_pii.values():
        information = math.log(len(texts) / sum(copies[text] for text in pii_texts))
        for term in {term for text in pii_texts for term in proximity[text]}:
            joint_texts = [text for text in pii_texts if term in proximity[text]]
            discount = (
                len(joint_texts)
                - 1
                + max(proximity[text][term] for text in joint_texts)
            ) / len(joint_texts)
            prob = sum(copies[text] for text in joint_texts) / doc_freq[term] * discount
            for text in (
                joint_texts if prob and 1 + math.log(prob) / information >= 0.9 else ()
            ):
                masked_terms[text].add(term)
    return {
        t: [m.span() for m in matches if m[0].lower() in masked_terms[t]]
        for t, matches in matches_by_text.items()
    }


def test_quasi_identifiers_match_brute_force(spark):
    rng = random.Random(8)
    people = [
        (f"p{n}@example.org", f"Name{n}", f"trade{chr(97 + n % 9)}") for n in range(25)
    ]

    def make_text(seed: int) -> str:
        tokens = generate_text(seed, rng.randrange(150)).split()
        for person in rng.sample(people, rng.randrange(3)):
            for attribute in rng.sample([*person, f"10.0.0.{seed % 250}"], 3):
                tokens.insert(rng.randint(0, len(tokens)), attribute)
        return " ".join(tokens)

    texts = [row[1] or "" for row in edge_case_rows()] + [
        make_text(n % 90) for n in range(100)
    ]
    texts += ["So \N{OBJECT REPLACEMENT CHARACTER} far, " * 9 + "10.9.9.9"] + [
        ""
    ] * 3000
    expected = reference_terms(texts, {text: reference_spans(text) for text in texts})
    actual = to_dict(
        find_disclosures(make_documents(spark, enumerate(texts))), "doc_id", "spans"
    )
    terms = {
        n: [span[1:3] for span in spans if span.kind == "term"]
        for n, spans in actual.items()
    }
    assert terms == {n: expected[text] for n, text in enumerate(texts)}
    assert sum(map(len, terms.values())) > 100


def test_secrets_are_masked_and_prose_about_them_is_not(spark):
    key_template = "-----BEGIN RSA PRIVATE KEY-----\n{}-----END RSA PRIVATE KEY-----"
    masked = {
        'é🙂 token = "0b96a8c8d79c"###': 'é🙂 token = "[SECRET]"###',
        "DB_PASSWORD=49b0203a&user=x": "DB_PASSWORD=[SECRET]&user=x",
        "{'api-key': 'correct horse'}": "{'api-key': '[SECRET]'}",
        "Authorization: Bearer abc.d3f.ghi": "Authorization: Bearer [SECRET]",
        f"use AKIA{'0' * 16} here": "use [SECRET] here",
        key_template.format("MIIB0gIB\nAAJBAK==\n"): key_template.format("[SECRET]"),
    }
    unchanged = [
        "The secret: happiness.",
        "token = next_token()",
        "token=" * 50_000,
        'pwd="' * 50_000,
    ]
    docs = make_documents(spark, enumerate([*masked, *unchanged]))
    result_df = sanitise(docs, DisclosurePolicy(generalise_at=2, remove_at=2))
    assert to_dict(result_df, "doc_id", "text") == dict(
        enumerate([*masked.values(), *unchanged])
    )


def test_detected_spans_match_reference_regexes(spark):
    rng = random.Random(5)
    parts = (
        "a@b.cc|x_y@z|.|@|-| |+|(|)|%|é|🙂|\n|1|0|25|256|0001|1.2.3.4|10.0.0.|4111 1111 1111 1111|"
        "4111111111111112|+1 (555) 010-9999|+4111111111111111|٣|.org"
    ).split("|")
    random_rows = [
        (100 + n, "".join(rng.choices(parts, k=rng.randrange(14)))) for n in range(1500)
    ]
    rows = [*edge_case_rows(), *random_rows]
    actual = find_disclosures(make_documents(spark, rows)).collect()
    detected = [
        (row.doc_id, [s[:3] for s in row.spans if s.kind in BASE_KINDS])
        for row in actual
    ]
    assert sort_rows(detected) == sort_rows(
        (row[0], reference_spans(row[1])) for row in rows
    )


def test_long_runs_and_lists_do_not_overflow_or_hang(spark):
    addresses = " ".join(f"user{n}@example.com" for n in range(3000))
    rows = [
        (1, "a" * 400_000 + " @ " + "1 " * 100_000 + "x" + "7" * 200_000 + ".1"),
        (2, "x@y" + ".z" * 100_000),
        (3, f"First\nlist {addresses}"),
        (4, f"second\nlist {addresses}"),
    ]
    texts = to_dict(sanitise(make_documents(spark, rows)), "doc_id", "text")
    assert texts[1] == rows[0][1] and texts[2] == "[EMAIL]"
    assert texts[3] == "[REMOVED]\n[REMOVED]" + " [EMAIL]" * 3000


def test_terms_are_removed_generalised_or_kept_by_disclosure_score(
    spark, without_broadcasts
):
    # The email occurs in 2 of 200 documents. A term that is near it in one and occurs in n documents
    # overall has disclosure score 1 - log(n / 2) / log(100): 1 for n = 2, 0.91 for 3, 0.85 for 4.
    rows = [
        (1, "🙂 Ann of Oakham, the 42 sings. luthier: ann@example.com\nalone"),
        (2, "ANN@example.com ann sings, the luthier 42 from Oakham"),
        (3, "Oakham luthier 42 sings"),
        (4, "Quillon sings 10.0.0.1. Elsewhere, quillon"),
        *((n, f"from the text {chr(0x4E00 + n)}") for n in range(5, 201)),
    ]
    actual = {
        row.doc_id: row
        for row in find_disclosures(make_documents(spark, rows)).collect()
    }
    assert (
        actual[1].text
        == "🙂 [REMOVED] of [NAME], the [NUMBER] sings. [WORD]: [EMAIL]\n[REMOVED]"
    )
    assert actual[2].text == "[EMAIL] [REMOVED] sings, the [WORD] [NUMBER] from [NAME]"
    assert [span[:3] for span in actual[1].spans[:2]] == [
        ("email", 40, 55),
        ("term", 2, 5),
    ]
    assert actual[4].text == "[REMOVED] sings [IP]. [REMOVED], [REMOVED]"
    assert all(
        actual[n].text == text and not actual[n].spans
        for n, text in [rows[2], *rows[4:]]
    )


def test_masks_signature_names_across_lines_and_abbreviations(spark):
    # The signatures are fictional.
    rows = [
        (1, "Regards\nAnn Quillon\nann@example.com"),
        (2, "bo@example.com\r\n\r\nBo Tarnwick"),
        (3, "Velmora, Ph.D. at Dept. of Music: cy@example.com"),
        (4, "Regards\nDi Ostrane\ndi@example.com"),
        (5, "Music at di@example.com"),
        *((n, "Regards, Ph.D. at Dept. of Music") for n in range(6, 40)),
    ]
    assert to_dict(sanitise(make_documents(spark, rows)), "doc_id", "text") == dict(
        rows
    ) | {
        1: "Regards\n[REMOVED] [REMOVED]\n[EMAIL]",
        2: "[EMAIL]\r\n\r\n[REMOVED] [REMOVED]",
        3: "[NAME], Ph.D. at Dept. of Music: [EMAIL]",
        4: "Regards\n[REMOVED] [REMOVED]\n[EMAIL]",
        5: "Music at [EMAIL]",
    }


def test_masks_distant_rare_term_only_on_repeated_cooccurrence(spark):
    gap = "\n" + "so " * 5_000 + "\n"
    rows = [
        (1, f"Once{gap}ann@example.com"),
        *((n, f"{'so ' * n}luthier{gap}bo@example.com") for n in range(2, 7)),
        *((n, "so") for n in range(7, 400)),
    ]
    actual = to_dict(sanitise(make_documents(spark, rows)), "doc_id", "text")
    assert actual[1] == f"Once{gap}[EMAIL]"
    assert all(actual[n] == f"{'so ' * n}[WORD]{gap}[EMAIL]" for n in range(2, 7))


def test_masks_overlapping_spans_in_duplicates_and_preserves_columns(spark):
    overlapping = "call +1 192.168.10.20 or pay 4111-1111-1111-1111@bank.example now"
    duplicates = [(doc_id, overlapping) for doc_id in (20, 20, None)]
    docs = make_documents(
        spark, [*edge_case_rows(), *duplicates, (21, "call or pay now")]
    )
    result_df = sanitise(docs, DisclosurePolicy(generalise_at=0.95))
    expected_df = docs.replace(overlapping, "call [PHONE] or pay [EMAIL] now")
    assert result_df.dtypes == docs.dtypes
    assert sorted_rows(result_df) == sorted_rows(expected_df)


def test_masks_card_number_adjacent_to_ip_address(spark):
    [result] = find_disclosures(
        make_documents(spark, [(1, "4111111111111111 10.0.0.1")])
    ).collect()
    assert result.text == "[CARD] [IP]"
    assert [span.kind for span in result.spans] == ["ip", "adjoining"]


def test_empty_input_returns_no_rows(spark):
    assert find_disclosures(make_documents(spark, [])).count() == 0
