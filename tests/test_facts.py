"""Hand-computed tests for the order-line and order fact tables. All invalid data is synthetic."""

from __future__ import annotations

import math

import pytest

from lanecast.plans import delivery, facts
from tests.comparing import assert_same_rows, to_dict, sorted_rows, settings
from tests.made_up import MarketplaceBuilder

CATEGORY = "product_category_name_english"


def test_rejected_lines_get_first_matching_reason(spark, tmp_path):
    builder = MarketplaceBuilder().sale("kept").item("no_order")
    builder.sale("not_delivered", status="Delivered", price="abc")
    builder.order("no_purchase_time", bought="2024-01-01", delivered=None).item(
        "no_purchase_time"
    )
    builder.sale("no_delivery_time", delivered="2024-02-30 10:00:00").sale(
        "no_estimate", promised=""
    )
    builder.sale("no_customer_state", customer="C1").sale("no_price", price="12,50")
    builder.order("no_seller_state").item("no_seller_state", seller=None, price=None)
    builder.order("no_freight").item("no_freight", freight="NaN")
    data_dir = builder.write(tmp_path)

    reasons = to_dict(facts.rejected_lines(spark, data_dir), "order_id", "reason")

    assert len(reasons) == 9 and all(
        order_id == reason for order_id, reason in reasons.items()
    )
    assert sorted_rows(facts.order_lines(spark, data_dir), "order_id") == [("kept",)]


def test_duplicate_join_keys_fan_out_lines_but_not_orphan_items(spark, tmp_path):
    builder = MarketplaceBuilder().sale("o1").order("o1").item("lost")
    data_dir = builder.seller("s1", "BB").translation("spiele", "games").write(tmp_path)
    assert facts.order_lines(spark, data_dir).count() == 2 * 2 * 2
    assert sorted_rows(facts.rejected_lines(spark, data_dir), "order_id") == [("lost",)]


def test_empty_join_keys_never_match(spark, tmp_path):
    builder = MarketplaceBuilder().sale("").sale("o1", customer="").customer("", "AA")
    lines = facts.joined_lines(spark, builder.write(tmp_path))
    assert sorted_rows(lines, "order_id", "customer_state") == [("o1", None)]


@pytest.mark.parametrize(
    ("report", "rows"),
    [
        (facts.coercion_report, 12),
        (facts.key_integrity_report, 5),
        (facts.load_marketplace_files, 28),
    ],
)
def test_report_on_empty_exports_returns_all_rows_with_zero_counts(
    spark, tmp_path, report, rows
):
    builder = MarketplaceBuilder()
    for table_rows in builder.rows.values():
        table_rows.clear()
    actual = report(spark, builder.write(tmp_path)).drop("text_length").collect()
    assert len(actual) == rows and {count for row in actual for count in row[2:]} == {0}


def test_median_volume_is_imputed_only_for_unknown_products(spark, tmp_path):
    builder = MarketplaceBuilder().product(
        "flat", "untranslated", "-40", ("2", None, "4")
    )
    builder.product("heavy", "spiele", None, ("10", "10", "10"))
    for product in ("p1", "flat", "heavy", "nowhere"):
        builder.sale(product, product=product)
    lines = facts.order_lines(spark, builder.write(tmp_path))
    # The median weight is computed from -40 and 100, before negatives are clipped to 0.
    assert sorted_rows(
        lines, "order_id", CATEGORY, "product_weight_g", "volume_cm3"
    ) == [
        ("flat", "unknown", 0, 0),
        ("heavy", "toys", 30, 1000),
        ("nowhere", "unknown", 30, 24),
        ("p1", "toys", 100, 24),
    ]


def test_order_is_late_only_if_delivered_strictly_after_promised_time(spark, tmp_path):
    builder = (
        MarketplaceBuilder()
        .sale("just_in_time", delivered=10)
        .sale("late", delivered=10.5)
    )
    builder.sale("promised_before_purchase", promised=-2, approved=-1)
    timing_cols = (
        "late_delivery",
        "delivery_slip_days",
        "promised_lead_days",
        "approval_lag_hours",
    )
    assert sorted_rows(
        facts.order_lines(spark, builder.write(tmp_path)), "order_id", *timing_cols
    ) == [
        ("just_in_time", 0, 0, 10, 0),
        ("late", 1, 0.5, 10, 0),
        ("promised_before_purchase", 1, 7, 1, 0),
    ]


def test_order_is_attributed_to_first_seller(spark, tmp_path):
    builder = (
        MarketplaceBuilder()
        .seller("s2", "BB", city=None)
        .seller("s0", "CC", "Unnumbered")
    )
    builder.product("p2", "buch").translation("buch", "books").order("o1")
    builder.item("o1", "1", "10", "2", seller="s2").item(
        "o1", "3", "30", "6", product="p2"
    )
    builder.item("o1", None, "20", "4", product="nowhere", seller="s0")

    order = delivery.order_rollup(spark, builder.write(tmp_path)).first()

    # The first seller's city is null, so that column falls back to the next line.
    assert (order.seller_id, order.seller_state, order.seller_city) == (
        "s2",
        "BB",
        "Town",
    )
    assert (order[CATEGORY], order.item_count) == ("books", 3)
    assert (order.total_price, order.total_freight, order.avg_item_price) == (
        60,
        12,
        20,
    )


def test_missing_approval_lag_is_imputed_with_order_level_median(spark, tmp_path):
    builder = (
        MarketplaceBuilder()
        .sale("a", approved=-1 / 24)
        .sale("b", approved=2 / 24)
        .sale("c", approved=10 / 24)
    )
    builder.sale("d", approved=None).item("c", "2").item("c", "3").item("c", "4")
    features = delivery.order_features(spark, builder.write(tmp_path))
    assert to_dict(features, "order_id", "approval_lag_hours") == {
        "a": 0,
        "b": 2,
        "c": 10,
        "d": 2,
    }


def test_non_finite_features_are_imputed_with_median(spark, tmp_path):
    builder = (
        MarketplaceBuilder()
        .sale("small", price="1")
        .sale("large", price="3")
        .sale("refund", price="-5")
    )
    builder.sale("huge", price="1e308").item("huge", "2", "1e308")
    matrix = delivery.delivery_feature_matrix(spark, builder.write(tmp_path))
    assert to_dict(matrix, "order_id", "total_price")["huge"] == 1
    log_prices = to_dict(matrix, "order_id", "price_log")
    assert (
        log_prices["huge"]
        == log_prices["refund"]
        == pytest.approx((math.log(2) + math.log(4)) / 2)
    )


@pytest.mark.parametrize("days", [range(10), [0] * 10, [0, 0, 0, 0, 0, 1, 1, 1, 1, 2]])
def test_train_split_is_70_percent_even_with_tied_timestamps(spark, tmp_path, days):
    builder = MarketplaceBuilder()
    for idx, day in reversed(list(enumerate(days))):
        builder.sale(f"o{idx}", day)
    scored = delivery.baseline_order_scores(spark, builder.write(tmp_path))
    splits = to_dict(scored, "order_id", "split")
    assert list(splits.values()) == ["train"] * 7 + ["validation"] * 3


def test_unseen_category_is_encoded_as_unknown_without_shifting_codes(spark, tmp_path):
    builder = MarketplaceBuilder()
    for day, state in enumerate("bdcbbbb" + "adc"):
        builder.customer(f"in-{day}", state).sale(f"o{day}", day, customer=f"in-{day}")
    encoded = delivery.encode_later_orders(spark, builder.write(tmp_path))
    assert to_dict(encoded, "order_id", "customer_state_code") == {
        "o7": -1,
        "o8": 2,
        "o9": 1,
    }


def test_seller_scorecard_requires_eight_orders_and_a_city(spark, tmp_path):
    builder = (
        MarketplaceBuilder()
        .seller("seven", "AA")
        .seller("eight", "AA")
        .seller("homeless", "AA", city="")
    )
    for seller, order_count in {"seven": 7, "eight": 8, "homeless": 9}.items():
        for idx in range(order_count):
            builder.order(f"{seller}{idx}").item(f"{seller}{idx}", seller=seller)
    sellers = delivery.seller_scorecard(spark, builder.write(tmp_path))
    assert sorted_rows(sellers, "seller_id", "orders", "total_revenue") == [
        ("eight", 8, 80)
    ]


def test_features_are_independent_of_session_time_zone(spark, awkward):
    expected = delivery.delivery_feature_matrix(spark, awkward).toArrow()
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_same_rows(delivery.delivery_feature_matrix(spark, awkward), expected)
