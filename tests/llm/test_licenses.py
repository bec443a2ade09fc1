from __future__ import annotations

import random
import re
import textwrap
import time
from itertools import pairwise

import pytest

from lanecast.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    COMMON_LICENSES,
    LicenseTemplate,
)
from lanecast.llm.licenses import AMBIGUOUS, scan_licenses
from tests.comparing import to_dict, sorted_rows
from tests.llm.samples import make_documents, sort_rows, edge_case_rows, generate_text

FULL_TEXTS = {template.license: template.text for template in reversed(COMMON_LICENSES)}


def bigram_list(text: str) -> list[tuple]:
    return list(pairwise(re.findall(r"[^\W_]+", text.lower())))


def bigrams(text: str) -> set[tuple]:
    return set(bigram_list(text))


def dice(left: str, right: str) -> float:
    return (
        2
        * len(bigrams(left) & bigrams(right))
        / (len(bigrams(left)) + len(bigrams(right)))
    )


def reference_matches(text: str, templates: list[LicenseTemplate]) -> list[tuple]:
    """Find matches without pruning by scoring every window of complete bigram runs per template."""
    text_bigrams = bigram_list(text)
    windows = []
    selected = []
    for name, template_text, required_phrases in templates:
        template_bigrams = bigrams(template_text)
        hits = {
            i for i, bigram in enumerate(text_bigrams) if bigram in template_bigrams
        }
        for start in (i for i in hits if i - 1 not in hits):
            for end in (i + 1 for i in hits if i >= start and i + 1 not in hits):
                window = set(text_bigrams[start:end])
                shared = len(window & template_bigrams)
                score = 2 * shared / (len(window) + len(template_bigrams))
                if score >= 0.8 and all(
                    bigrams(phrase) <= window for phrase in required_phrases
                ):
                    rank = (len(window ^ template_bigrams) - shared, -shared, -score)
                    windows.append((rank, end - start, name, start, end))
    for rank, _, name, start, end in sorted(windows):
        overlapping = [
            (r, other) for r, other, lo, hi in selected if lo < end and start < hi
        ]
        if all(r == rank and other != name for r, other in overlapping):
            selected.append((rank, name, start, end))
    ordered = sorted((*rank[1:], *rest) for rank, *rest in selected)
    return [(name, -score, start, end + 1) for _, score, name, start, end in ordered]


def test_detects_every_template_embedded_in_text(spark):
    rows = [
        (n, f"{generate_text(n, 30)} {t.text} {generate_text(-n, 30)}")
        for n, t in enumerate(COMMON_LICENSES)
    ]
    actual = sorted_rows(
        scan_licenses(make_documents(spark, rows)), "doc_id", "licenses", "dice"
    )
    assert actual == [
        (n, [template.license], 1.0) for n, template in enumerate(COMMON_LICENSES)
    ]


def test_matching_tolerates_formatting_spelling_and_holder_names(spark):
    bsd = FULL_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder", "Quiet Otter Software"
    )
    rows = [
        (1, textwrap.indent(textwrap.fill(bsd, 50), " * ") + "\nint main() {}"),
        (2, "RELEASED   under the\nMIT licence!"),
        (
            3,
            "Licensed under CC BY-NC 4.0.\nAll rights reserved.\nReleased under the MIT License.",
        ),
        (4, "A driving license is not a right, and the Apache lived under the stars."),
        (
            5,
            f"{generate_text(1, 50_000)}\n{FULL_TEXTS['MIT']}\n{generate_text(2, 50)}\n{FULL_TEXTS['GPL-2.0']}",
        ),
        (6, "it is to be in\nAll rights reserved.\nof the"),
        (7, "All rights reserved.\n" * 10_000),
    ]
    assert to_dict(
        scan_licenses(make_documents(spark, rows)), "doc_id", "licenses"
    ) == {
        1: ["BSD-3-Clause"],
        2: ["MIT"],
        3: ["CC-BY-NC-4.0", "MIT", ALL_RIGHTS_RESERVED],
        4: [],
        5: ["MIT", "GPL-2.0"],
        6: [ALL_RIGHTS_RESERVED],
        7: [ALL_RIGHTS_RESERVED],
    }


def test_size_bounds_do_not_prune_matching_templates(spark):
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(60)]

    def random_excerpt() -> str:
        return " ".join(vocabulary[rng.randrange(25) : rng.randrange(28, 61)])

    templates = [LicenseTemplate(f"t{n:02}", random_excerpt()) for n in range(4)]
    templates.append(LicenseTemplate("whole", " ".join(vocabulary)))
    rows = [(n, random_excerpt()) for n in range(200)]
    rows += [(200 + n, " ".join(vocabulary[20 : 20 + n])) for n in range(2, 40)]
    expected = []
    for doc_id, text in rows:
        matches = reference_matches(text, templates)
        assert matches or max(dice(text, template.text) for template in templates) < 0.8
        expected.append((doc_id, matches[0][1] if matches else None, matches))
    result_df = scan_licenses(make_documents(spark, rows), templates)
    assert sorted_rows(result_df, "doc_id", "dice", "matches") == expected
    assert 10 < sum(score is None for _, score, _ in expected) < 190


def test_detects_notice_embedded_in_other_license_text(spark):
    rows = [
        (1, "This program is distributed under the MIT License."),
        (2, FULL_TEXTS["Apache-2.0"].partition(" You may obtain")[0]),
        (3, f"{generate_text(1, 20)} or in\nAll rights reserved."),
        (4, f"{generate_text(2, 20)} to in\nAll rights reserved."),
        (
            5,
            "This work is licensed under the MIT License. Released under the GNU GPL v3.",
        ),
    ]
    assert to_dict(scan_licenses(make_documents(spark, rows)), "doc_id", "matches") == {
        1: [("MIT", 1.0, 3, 8)],
        2: [("Apache-2.0", 1.0, 0, 8)],
        3: [(ALL_RIGHTS_RESERVED, 1.0, 22, 25)],
        4: [(ALL_RIGHTS_RESERVED, 1.0, 22, 25)],
        5: [("MIT", 1.0, 0, 8), ("GPL-3.0", 1.0, 8, 14)],
    }


def test_detects_adjacent_edited_licenses(spark):
    # The copyright holders are fictional.
    mit = FULL_TEXTS["MIT"].replace(
        "THE AUTHORS OR COPYRIGHT HOLDERS", "BRISK HERON LTD"
    )
    bsd = FULL_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder", "Quiet Otter Software"
    )
    mit = mit.replace("sublicense", "lend")
    [result] = scan_licenses(make_documents(spark, [(1, f"{mit}\n{bsd}")])).collect()
    assert [match[:2] for match in result.matches] == [
        ("BSD-3-Clause", pytest.approx(dice(bsd, FULL_TEXTS["BSD-3-Clause"]))),
        ("MIT", pytest.approx(dice(mit, FULL_TEXTS["MIT"]))),
    ]


def test_repeated_bigrams_match_brute_force(spark):
    rng = random.Random(4)

    def random_text(max_words: int) -> str:
        return " ".join(rng.choices("abcd", k=rng.randint(3, max_words)))

    templates = [LicenseTemplate(f"t{n}", random_text(14)) for n in range(6)]
    rows = [(n, random_text(40)) for n in range(200)]
    actual = to_dict(
        scan_licenses(make_documents(spark, rows), templates), "doc_id", "matches"
    )
    assert actual == {
        doc_id: reference_matches(text, templates) for doc_id, text in rows
    }
    assert sum(len(matches) > 1 for matches in actual.values()) > 10


def test_shared_prefix_alone_does_not_match_a_license(spark):
    # The Acme agreement and GPL version 9 are fictional.
    notices = {
        "SPDX-License-Identifier: LicenseRef-Proprietary": None,
        "SPDX-License-Identifier: BUSL-1.1": "BUSL-1.1",
        "SPDX-License-Identifier: SSPL-1.0": "SSPL-1.0",
        "SPDX-License-Identifier: Elastic-2.0": None,
        "This work is licensed under the Acme proprietary agreement. Do not copy.": None,
        "This work is licensed under the terms of the GNU GPL, version 2.": "GPL-2.0",
        "This work is licensed under the GNU Free Documentation License.": None,
        "Licensed under the Apache License, Version 1.1": "Apache-1.1",
        FULL_TEXTS["GPL-3.0"].replace("version 3", "version 9"): None,
    }
    result_df = scan_licenses(make_documents(spark, enumerate(notices)))
    assert to_dict(result_df, "doc_id", "license") == dict(enumerate(notices.values()))


def test_licenses_with_edits_and_insertions_match_brute_force(spark):
    rng = random.Random(6)
    mit = FULL_TEXTS["MIT"].split()

    def mutate(text: str) -> str:
        tokens = text.split()
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(tokens) + 1)
            tokens[i : i + rng.randrange(4)] = generate_text(
                i, rng.choice([0, 1, 9, 40])
            ).split()
        return " ".join(tokens)

    insertions = [
        generate_text(1, 9),
        generate_text(2, 70),
        "page " * 500,
        generate_text(3, 90),
    ]
    texts = [" ".join([*mit[:80], insertion, *mit[80:]]) for insertion in insertions]
    for _ in range(60):
        sampled = rng.sample(COMMON_LICENSES[:12], 2) + rng.sample(COMMON_LICENSES, 3)
        texts.append(
            " ".join(mutate(template.text) for template in rng.sample(sampled, 4))
        )
    actual = to_dict(
        scan_licenses(make_documents(spark, enumerate(texts))), "doc_id", "matches"
    )
    assert actual == {
        n: reference_matches(text, COMMON_LICENSES) for n, text in enumerate(texts)
    }
    assert [[match.license for match in actual[n]] for n in range(4)] == [
        ["MIT"]
    ] * 3 + [[]]


def test_detects_all_licenses_in_long_document_within_time_limit(spark):
    notice = "Copyright (c) {}. All rights reserved.\n" + FULL_TEXTS["BSD-3-Clause"]
    text = "\n\n".join(notice.format(generate_text(n, 2)) for n in range(450))
    result_df = scan_licenses(make_documents(spark, [(1, text)]))
    start = time.monotonic()
    [result] = result_df.collect()
    assert time.monotonic() - start < 30
    expected = [("BSD-3-Clause", 1.0)] * 450 + [(ALL_RIGHTS_RESERVED, 1.0)] * 450
    assert [match[:2] for match in result.matches] == expected


def test_tied_licenses_are_ambiguous(spark):
    templates = [
        LicenseTemplate("b", "free to use"),
        LicenseTemplate("a", "Free to use!"),
        LicenseTemplate("c", ""),
    ]
    [result] = scan_licenses(
        make_documents(spark, [(1, "free to use")]), templates
    ).collect()
    assert (result.license, result.licenses) == (AMBIGUOUS, ["a", "b"])


def test_edge_case_rows_have_no_license(spark):
    actual = sorted_rows(scan_licenses(make_documents(spark, edge_case_rows())))
    assert actual == sort_rows((row[0], None, None, [], []) for row in edge_case_rows())


def test_handles_empty_input_or_empty_template_list(spark):
    assert scan_licenses(make_documents(spark, [])).count() == 0
    assert (
        scan_licenses(make_documents(spark, [(1, "All rights reserved")]), [])
        .first()
        .license
        is None
    )
