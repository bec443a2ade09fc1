"""Calibrate rejection rule cutoffs with a statistical guarantee on the false rejection rate.

A rule rejects a document whose signal is at or above a cutoff on a fixed geometric grid. A cutoff
is *certified* at a risk level if an exact binomial test on the documents labelled good rules out a
false rejection rate above that level. Stricter cutoffs reject more, so the tests along a grid form
a fixed sequence and need no multiple-testing correction. A Bonferroni correction splits the error
probability across strata, rules and allocations of risk among rules. All certificates then hold
simultaneously, so any selection among them preserves the guarantee. The selection maximises gain
rather than strictness, so the actual false rejection rate is usually far below the limit.

Each stratum is calibrated only on its own labels, since low-quality text in one language may be
normal in another. A stratum with too few labels cannot pass any test and gets no cutoff.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    max_by,
    sequence,
    sort_array,
    sqrt,
    struct,
)

from lanecast.llm import corpus
from lanecast.llm.arrays import one_based_range, let
from lanecast.workspace import stage

_STEPS_PER_DOUBLING = 8
# By Bernstein's inequality, less than 1e-30 of a binomial's mass lies further from the mean than
# this many standard deviations plus this many terms, which is negligible at double precision.
_TAIL_DEVIATIONS, _TAIL_TERMS = 12, 50


@dataclass(frozen=True)
class RiskLimits:
    false_rejection: float = 0.05
    """Maximum fraction of a stratum's good documents that all rules combined may reject."""
    error_probability: float = 0.05
    """Maximum probability, over the sampling of labels, that any stratum exceeds that limit."""
    rejection_cost: float = 4.0
    """Number of bad documents a cutoff must reject to offset one false rejection."""


def grid_step(signal: Column) -> Column:
    """Return the grid step of the highest cutoff at or below `signal`, or null if it is 0."""
    return floor(log2(signal) * _STEPS_PER_DOUBLING)


def calibrate_cutoffs(
    labelled: DataFrame, n_rules: int, limits: RiskLimits
) -> DataFrame:
    """Return one row per `stratum`, including null, with its `n_good` label count and `cutoffs`.

    `labelled` has stratum, is_good, and `signals`, a map from rule to a non-negative number. Each
    cutoff is a struct of rule, step, cutoff, its allocated risk, and the counts of good and bad
    labelled documents it rejects. A stratum with no certified cutoff gets an empty array.
    """
    strata = labelled.groupBy("stratum").agg(count_if("is_good").alias("n_good"))
    strata = stage(strata, "strata")

    signals = labelled.select(
        "stratum", "is_good", explode("signals").alias("rule", "signal")
    )
    cumulative_window = Window.partitionBy("stratum", "rule").orderBy(desc("step"))
    rejections = (
        signals.groupBy("stratum", "rule", grid_step(col("signal")).alias("step"))
        .agg(count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad"))
        .filter(isnotnull("step"))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in ("good", "bad")}
        )
        .withColumn("gain", col("bad") - limits.rejection_cost * col("good"))
    )
    certified = corpus.join_null_safe(
        rejections.filter(col("gain") > 0),
        _compute_rejection_budgets(strata, n_rules, limits),
        ["stratum"],
    ).filter(col("good") <= col("allowed"))

    selected = corpus.join_null_safe(
        strata, _select_best_cutoffs(certified), ["stratum"], "left"
    )
    return stage(
        selected.withColumn("cutoffs", coalesce("cutoffs", array())), "cutoffs"
    )


def allowed_failures(trials: Column, risk: Column, error_probability: Column) -> Column:
    """Return the largest k with P(Binomial(trials, risk) <= k) <= `error_probability`, else -1.

    Only the terms around the mean are summed, each relative to the first such term, so the cost is
    O(sqrt(trials)).
    """
    mean = trials * risk
    radius = _TAIL_DEVIATIONS * sqrt(mean * (1 - risk)) + _TAIL_TERMS
    min_k = greatest(floor(mean - radius), lit(0))
    max_k = least(ceil(mean + radius), trials)

    def make_state(term: Column, tail: Column, allowed: Column) -> Column:
        return struct(term.alias("term"), tail.alias("tail"), allowed.alias("allowed"))

    def sum_terms(limit: Column) -> Column:
        def add_term(acc: Column, k: Column) -> Column:
            tail = acc.tail + acc.term
            ratio = (trials - k) / (k + 1) * risk / (1 - risk)
            return make_state(
                acc.term * ratio, tail, acc.allowed + (tail <= limit).cast("int")
            )

        initial_state = make_state(lit(1.0), lit(0.0), min_k - 1)
        return aggregate(sequence(min_k, max_k), initial_state, add_term)

    return let(
        sum_terms(lit(0.0)).tail,
        lambda total: sum_terms(total * error_probability).allowed,
    )


def _compute_rejection_budgets(
    strata: DataFrame, n_rules: int, limits: RiskLimits
) -> DataFrame:
    """Compute the false rejections allowed per rule when `sharers` rules split the risk equally.

    Each additional active rule halves the allocated error probability, so the fractions sum to less
    than 1. Strata that could not pass any test even on their own are excluded from the correction
    (Tarone, 1990).
    """
    alpha_per_rule = limits.error_probability / n_rules
    testable = strata.filter(
        F.pow(1 - limits.false_rejection, "n_good") <= alpha_per_rule / 2
    )
    n_active_rules = col("sharers")
    risk = limits.false_rejection / n_active_rules
    alpha = alpha_per_rule / max(testable.count(), 1) / F.pow(2, n_active_rules)
    allocations = testable.withColumn("sharers", explode(one_based_range(lit(n_rules))))
    allowed = allowed_failures(col("n_good"), risk, alpha)
    budgets = allocations.select(
        "stratum", "sharers", risk.alias("risk"), allowed.alias("allowed")
    )
    return stage(budgets, "allowances")


def _select_best_cutoffs(certified: DataFrame) -> DataFrame:
    """Select the best cutoff per rule, then the top rules per rule count, then the best count."""
    cutoff = F.pow(2, col("step") / _STEPS_PER_DOUBLING).alias("cutoff")
    candidate = struct("gain", "step", "rule", cutoff, "risk", "good", "bad")
    best_per_rule = certified.groupBy("stratum", "sharers", "rule").agg(
        F.max(candidate).alias("best")
    )
    top_cutoffs = F.slice(
        sort_array(collect_list("best"), asc=False), 1, col("sharers")
    )
    rule_sets = best_per_rule.groupBy("stratum", "sharers").agg(
        top_cutoffs.alias("cutoffs")
    )
    total_gain = aggregate("cutoffs.gain", lit(0.0), lambda acc, gain: acc + gain)
    sort_key = struct(total_gain, -col("sharers"))
    return rule_sets.groupBy("stratum").agg(
        max_by("cutoffs", sort_key).alias("cutoffs")
    )
