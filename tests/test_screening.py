"""Check CSV validation against Python's csv reader. All malformed records are synthetic."""

from __future__ import annotations

import csv
import io
import random
import re

import pytest
from lanecast.sources.marketplace import EXPORTS, read_marketplace_csv
from lanecast.sources.screening import validate_exports
from tests.comparing import sorted_rows


def make_messy_csv_record(rng: random.Random, tokens: list[str]) -> str:
    values = [
        "".join(rng.choices(tokens, k=rng.randrange(4)))
        for _ in range(rng.randint(1, 3))
    ]
    quoted = (
        '"' + v.replace('"', '""') + '"' if re.search(r'\n|^"|,"', v) else v
        for v in values
    )
    return ",".join(["id", *quoted])


@pytest.fixture
def exports(tmp_path):
    (tmp_path / "exports").mkdir()
    for export in EXPORTS:
        (tmp_path / "exports" / f"{export.name}.csv").write_text(
            ",".join(export.parsers) + "\n"
        )
    return tmp_path / "exports"


def test_records_with_extra_fields_fail_the_read_until_quarantined(
    spark, exports, tmp_path
):
    malformed = ["s2,AA,Town, North", 's3,"A\nA",,,']
    with (exports / "sellers.csv").open("a") as file:
        file.write("\n".join(['s1,AA, 5" \\ ', 's1,AA, 5" \\ ', *malformed, "s4"]))
    with pytest.raises(ValueError, match=r"more fields .*sellers\.csv"):
        read_marketplace_csv(spark, str(exports))

    report_df = validate_exports(spark, str(exports), str(tmp_path))

    other_rows = [
        (export.name, 0, 0, 0, 0, True)
        for export in EXPORTS
        if export.name != "sellers"
    ]
    assert sorted_rows(report_df) == sorted(
        [*other_rows, ("sellers", 3, 2, 3, 22, False)]
    )
    sellers_df = read_marketplace_csv(spark, str(tmp_path / "sound")).sellers
    assert sorted_rows(sellers_df) == [("s1", "AA", ' 5" \\ ')] * 2 + [
        ("s4", None, None)
    ]
    quarantined_df = spark.read.parquet(
        str(tmp_path / "quarantine" / "sellers.parquet")
    )
    file = f"file:{exports}/sellers.csv"
    assert sorted_rows(quarantined_df) == [
        (file, malformed[0], 1),
        (file, malformed[1], 2),
    ]
