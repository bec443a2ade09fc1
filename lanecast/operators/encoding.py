"""Dictionary encoding of categorical strings as integer codes for the models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit

from lanecast.operators.ranking import with_position

UNSEEN_CODE = -1


def build_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct (column_name, value, code) rows, coded from 0 per column in code point order."""
    distinct_values = (
        df.unpivot([], list(columns), "column_name", "value").dropna().distinct()
    )
    ranked = with_position(distinct_values, ["column_name", "value"])
    # Collects only one row per column, regardless of cardinality.
    offsets = dict(ranked.groupBy("column_name").agg(F.min("position")).collect())
    offset_map = create_map(
        *(lit(x) for name in columns for x in (name, offsets.get(name, 0)))
    )
    code = (col("position") - offset_map[col("column_name")]).cast("int")
    return ranked.select("column_name", "value", code.alias("code"))


def with_codes(
    df: DataFrame, dictionary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add `<column>_code` for each column, using `UNSEEN_CODE` for values not in the dictionary."""
    encoded = df
    for column in columns:
        lookup = dictionary.filter(col("column_name") == column).select("value", "code")
        encoded = encoded.join(lookup.toDF(column, f"{column}_code"), column, "left")
    code_columns = [f"{column}_code" for column in columns]
    return encoded.select(*df.columns, *code_columns).fillna(
        UNSEEN_CODE, subset=code_columns
    )
