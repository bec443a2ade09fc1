"""Tests for refreshing a build from saved models and evaluating scores against order outcomes."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest

from lanecast.cli import main
from lanecast.models.delivery import LateDeliveryClassifier
from lanecast.models.demand import DemandRegressor
from lanecast.models.saved_build import SavedBuild
from lanecast.operators.kpis import BuildLabels
from lanecast.plans.analysis import DecisionAnalysis
from lanecast.plans.fitted import build_products, score_open_orders
from lanecast.publishing.products import PRODUCT_NAMES
from tests.comparing import to_dict, read_published_rows
from tests.made_up import MarketplaceBuilder, table
from tests.test_models import FEW_TREES


def make_two_lane_marketplace() -> MarketplaceBuilder:
    """Build a marketplace with 70 daily orders in state AA (every fifth late) and one in BB."""
    builder = (
        MarketplaceBuilder()
        .customer("c2", "BB")
        .customer("c3", "CC")
        .sale("lone", 60, customer="c2")
    )
    for day in range(70):
        builder.sale(f"o{day}", day, delivered=day + (5 if day % 5 else 12))
    return builder


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Yield a directory with the two-lane products and saved models, with retraining disabled."""
    build_dir = tmp_path_factory.mktemp("built")
    training = replace(
        FEW_TREES, delivery=replace(FEW_TREES.delivery, min_rows_per_leaf=2)
    )
    market = make_two_lane_marketplace().open(spark, build_dir / "tables")
    build_products(
        market,
        str(build_dir / "first"),
        training,
        BuildLabels("Planning"),
        str(build_dir / "models"),
    )
    with pytest.MonkeyPatch.context() as patch:
        for model_cls in (LateDeliveryClassifier, DemandRegressor):
            patch.delattr(model_cls, "fit")
        yield build_dir


def test_refresh_without_updates_publishes_same_products(spark, built, tmp_path):
    tables_dir = str(built / "tables")
    options = [
        "--parquet",
        "--model-dir",
        str(built / "models"),
        "--updates",
        tables_dir,
    ]
    assert main(["refresh", tables_dir, str(tmp_path), *options], spark) == 0
    for name in PRODUCT_NAMES:
        assert (
            read_published_rows(tmp_path, name)
            == read_published_rows(built / "first", name)
            != []
        )


def test_refresh_imputes_missing_values_with_saved_medians(spark, built, tmp_path):
    builder = (
        MarketplaceBuilder()
        .product("heavy", "spiele", "9000")
        .product("unweighed", "spiele", None)
    )
    builder.sale("o1", 0, product="heavy").sale("o2", 60, product="unweighed")
    saved_build = SavedBuild.load(spark, str(built / "models"))
    orders = DecisionAnalysis.refreshed(
        builder.open(spark, tmp_path), saved_build
    ).delivery.orders
    assert to_dict(orders, "order_id", "product_weight_g") == {"o1": 9000, "o2": 100}


def test_refresh_without_saved_models_writes_nothing(spark, awkward, tmp_path, capsys):
    options = ["--parquet", "--model-dir", str(tmp_path / "models")]
    assert main(["refresh", awkward, str(tmp_path / "out"), *options], spark) == 2
    assert "No build has saved" in capsys.readouterr().err and not list(
        tmp_path.iterdir()
    )
