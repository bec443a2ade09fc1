from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from statistics import NormalDist

from pyspark.sql.functions import col, lit

from lanecast.llm.quality import evaluate_quality, filter_by_quality
from lanecast.llm.risk_control import RiskLimits, allowed_failures, calibrate_cutoffs
from tests.comparing import to_dict, sorted_rows
from tests.llm.samples import (
    make_documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    words,
)

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_measures(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def reference_steps(text: str) -> dict[str, int]:
    """Return the grid index of the highest cutoff reached by each positive signal."""
    n, chars, symbols, dup_lines, repeat_words, _ = reference_measures(text)
    signals = {
        "symbols": symbols / n,
        "repeated_lines": dup_lines / n,
        "repeated_passages": repeat_words / n,
        "long_words": chars / n,
        "short_words": n / chars,
        "poor_vocabulary": 1 - math.log(len(set(words(text)))) / math.log(n),
    }
    return {
        rule: math.floor(math.log(s) / math.log(2) * 8)
        for rule, s in signals.items()
        if s > 0
    }


def reference_cutoffs(
    good: list[dict], bad: list[dict], n_strata: int
) -> dict[str, int]:
    def binomial_tail(failures: int, risk: float) -> float:
        n = len(good)
        return sum(
            math.comb(n, k) * risk**k * (1 - risk) ** (n - k)
            for k in range(failures + 1)
        )

    rule_sets = []
    for n_rules in range(1, 7):
        best = {}
        for rule, step in sorted(
            {pair for steps in good + bad for pair in steps.items()}
        ):
            false_rejects, true_rejects = (
                sum(s.get(rule, -math.inf) >= step for s in group)
                for group in (good, bad)
            )
            gain = true_rejects - 4 * false_rejects
            if (
                gain > 0
                and binomial_tail(false_rejects, 0.05 / n_rules)
                <= 0.05 / 6 / n_strata / 2**n_rules
            ):
                best[rule] = max(best.get(rule, ()), (gain, step, rule))
        rule_sets.append(sorted(best.values(), reverse=True)[:n_rules])
    return {
        rule: step
        for _, step, rule in max(rule_sets, key=lambda rules: sum(c[0] for c in rules))
    }


def reference_verdicts(rows: list[tuple], labels: dict[int, int]) -> list[tuple]:
    """Return (doc_id, kept, failed_rules, certified) for each row that passes the base rules."""
    passed = [row[:3] for row in rows if not reference_measures(row[1])[-1]]
    texts = defaultdict(lambda: (set(), set()))
    for doc_id, text, stratum in passed:
        if labels.get(doc_id) is not None:
            texts[stratum][labels[doc_id]].add(text)
    n_tested_strata = sum(0.95 ** len(good) <= 0.05 / 12 for _, good in texts.values())
    cutoffs_by_stratum = defaultdict(dict)
    for stratum, (bad, good) in texts.items():
        calibration_steps = (
            [reference_steps(text) for text in group] for group in (good, bad - good)
        )
        cutoffs_by_stratum[stratum] = reference_cutoffs(
            *calibration_steps, max(n_tested_strata, 1)
        )

    verdicts = []
    for doc_id, text, stratum in passed:
        cutoffs = cutoffs_by_stratum[stratum]
        failed = sorted(
            r
            for r, step in reference_steps(text).items()
            if step >= cutoffs.get(r, math.inf)
        )
        verdicts.append((doc_id, not failed, failed, bool(cutoffs)))
    return sort_rows(verdicts)


def collect_verdicts(result_df) -> list[tuple]:
    return sorted_rows(
        result_df.filter("NOT base_failed"),
        "doc_id",
        "kept",
        "failed_rules",
        "certified",
    )


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").withColumn(
        "text", lit("x")
    )


def test_metrics_match_brute_force_and_only_base_rules_apply_without_labels(spark):
    rng = random.Random(9)
    parts = ["a ", "a ", "a ", "b ", "é#\n", "\n", " \r\n", "<🙂> "]
    random_rows = [
        (100 + n, "".join(rng.choices(parts, k=rng.randrange(90)))) for n in range(300)
    ]
    rows = [*edge_case_rows(), *random_rows]
    result_df = evaluate_quality(make_documents(spark, rows), make_labels(spark, []))
    expected = [(row[0], *reference_measures(row[1])) for row in rows]
    assert sorted_rows(result_df, "doc_id", *MEASURES, "kept") == sort_rows(
        (*row, not row[-1]) for row in expected
    )


def test_cutoffs_are_calibrated_per_stratum(spark, without_broadcasts):
    # Synthetic low-quality text: pipe-separated words, labelled good only in the "code" stratum.
    def make_text(n: int) -> str:
        return (
            generate_text(n, 30).replace(" ", " | ")
            if n % 10 == 0
            else generate_text(n, 30)
        )

    strata = ["prose"] * 400 + ["code"] * 400 + [None] * 200 + ["rare"] * 100
    rows = [(n, make_text(n), stratum) for n, stratum in enumerate(strata)]
    labels = [
        (n, int(n % 10 > 0 or stratum == "code")) for n, stratum in enumerate(strata)
    ]
    rows += [
        (2000, make_text(2000), "unlabelled"),
        (2001, make_text(2001), "unlabelled"),
        rows[1],
        rows[0],
    ]
    labels += [(None, 0), (1, None), (2, 0), labels[0], (9999, 1)]

    docs = make_documents(spark, rows)
    filtered_df = filter_by_quality(docs, make_labels(spark, labels))
    assert filtered_df.dtypes == docs.dtypes
    expected = [
        (n,)
        for n, _, stratum in rows
        if n % 10 or stratum in ("code", "rare", "unlabelled")
    ]
    assert sorted_rows(filtered_df, "doc_id") == sorted(expected)


def test_labels_do_not_leak_across_strata(spark):
    # Synthetic languages. Long words mean low quality in the first three and are normal in the rest.
    def make_text(n: int, is_long: bool) -> str:
        return generate_text(
            n, 30, "kalomi nuperi satöve zymiko" if is_long else "ka lo mi nu pe ri"
        )

    rows = [(n, make_text(n, n % 130 >= 100), f"small{n // 130}") for n in range(390)]
    rows += [
        (n, make_text(n, True), None if n < 1200 else "barely")
        for n in range(1000, 1400)
    ]
    labels = [(n, int(n % 130 < 100)) for n in range(390)] + [
        (n, 1) for n in (1200, 1201, 1202)
    ]
    result_df = evaluate_quality(
        make_documents(spark, rows), make_labels(spark, labels)
    )
    assert collect_verdicts(result_df) == [(row[0], True, [], False) for row in rows]


def test_cutoffs_and_verdicts_match_brute_force_with_overlapping_classes(spark):
    # Synthetic data: low-quality texts tend to have more symbols, longer words or more repeated lines.
    rng, rows, labels = random.Random(3), [], {}
    for n, stratum in enumerate(["large"] * 1500 + [None] * 500 + ["small"] * 60):
        is_good, tokens = rng.random() < 0.8, generate_text(n, 40).split()
        noise = rng.choice(["#", "long" * 4, "\nagain\n"])
        n_noisy = int(rng.expovariate(1 if is_good else 0.08))
        rows.append(
            (
                n,
                " ".join(w + noise * (i < n_noisy) for i, w in enumerate(tokens)),
                stratum,
            )
        )
        labels[n] = int(is_good) if n % 10 else None
    result_df = evaluate_quality(
        make_documents(spark, rows), make_labels(spark, list(labels.items()))
    )
    expected = reference_verdicts(rows, labels)
    assert collect_verdicts(result_df) == expected
    assert len({rule for _, _, failed, _ in expected for rule in failed}) >= 3


def test_allowed_failures_match_exact_binomial_tail(spark):
    def reference_allowed_failures(trials: int, risk: Fraction, alpha: Fraction) -> int:
        tail = 0
        for k in range(trials + 1):
            tail += math.comb(trials, k) * risk**k * (1 - risk) ** (trials - k)
            if tail > alpha:
                return k - 1

    cases = [(0, 20), (89, 20), (90, 20), (500, 20), (3000, 100), (4000, 4)]
    cases_df = spark.createDataFrame(cases, "trials long, one_in long")
    allowed = allowed_failures(col("trials"), 1 / col("one_in"), lit(0.01))
    assert to_dict(cases_df.withColumn("allowed", allowed), "trials", "allowed") == {
        trials: reference_allowed_failures(
            trials, Fraction(1, one_in), Fraction(1, 100)
        )
        for trials, one_in in cases
    }


def test_allowed_failures_match_normal_approximation_for_large_samples(spark):
    trials, risk = 10**9, 0.05
    allowed = allowed_failures(lit(trials), lit(risk), lit(0.001))
    normal = NormalDist(trials * risk, math.sqrt(trials * risk * (1 - risk)))
    assert abs(spark.range(1).select(allowed).first()[0] - normal.inv_cdf(0.001)) < 3


def test_false_rejection_limit_holds_per_stratum_with_overlapping_classes(spark):
    # Signals of good documents follow Exp(1), so cutoff c has a false rejection rate of exp(-c).
    rng = random.Random(2)
    rows = [
        (
            f"s{stratum}",
            is_good,
            {"rule": rng.expovariate(1 if is_good else 0.25), "idle": 0.0},
        )
        for stratum in range(12)
        for is_good in [True, False] * 500
    ]
    schema = "stratum string, is_good boolean, signals map<string, double>"
    calibration_df = spark.createDataFrame(rows, schema)
    limits = RiskLimits(false_rejection=0.05, rejection_cost=0)
    calibrated = calibrate_cutoffs(calibration_df, 2, limits).collect()
    risks = [math.exp(-cutoff.cutoff) for row in calibrated for cutoff in row.cutoffs]
    assert len(risks) == 12 and 0.005 < min(risks) and max(risks) <= 0.05


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(
            make_documents(spark, []), make_labels(spark, [(1, 1)])
        ).count()
        == 0
    )
