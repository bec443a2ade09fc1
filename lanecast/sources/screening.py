"""Validate the CSV exports before a build, so that no value is silently misaligned or dropped."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, length, lit, zeroifnull

from lanecast.operators.reshaping import literal_table
from lanecast.sources import filesystem
from lanecast.sources.csv_files import screen_csv, write_csv
from lanecast.sources.marketplace import find_csv_exports
from lanecast.workspace import ZSTD_OPTIONS, run_in_parallel, staged_briefly

SOUND, QUARANTINE = "sound", "quarantine"

_REPORT_SCHEMA = (
    "table_name string, sound_records long, ragged_records long, surplus_fields long, "
    "sound_text_length long, accepted boolean"
)


def validate_exports(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Split the six exports in `folder` into valid and ragged records, and report on each export.

    A ragged record has more fields than the header, even if the extra fields are empty, and causes
    a build to reject its file. Valid records are written unchanged to `sound/<table>.csv` under
    `output_dir`, ready for a build. Ragged records are written in full, with their source file, to
    `quarantine/<table>.parquet` for the data owner to fix. Neither folder may already exist.

    The report counts valid and ragged records (including duplicates), extra fields, and the code
    points in valid values. An export is `accepted` if it has no ragged records.
    """
    paths = find_csv_exports(spark, folder, file_names)
    if {SOUND, QUARANTINE} & set(filesystem.list_names(spark, output_dir)):
        raise ValueError(f"{output_dir} already holds screened exports")
    tasks = (
        partial(_validate_export, spark, table, path, output_dir)
        for table, path in paths.items()
    )
    return literal_table(spark, run_in_parallel(spark, *tasks), _REPORT_SCHEMA)


def _validate_export(
    spark: SparkSession, table: str, path: str, output_dir: str
) -> dict:
    header, parsed_df = screen_csv(spark, path)
    value_columns = [
        col("values")[index].alias(name) for index, name in enumerate(header)
    ]
    is_ragged = col("surplus_fields") > 0
    with staged_briefly(
        spark, parsed_df, "screened-records", **ZSTD_OPTIONS
    ) as staged_df:
        valid_df = staged_df.filter(~is_ragged).select(*value_columns)
        write_csv(
            valid_df, filesystem.join(output_dir, SOUND, f"{table}.csv"), mode="error"
        )
        ragged_df = staged_df.filter(is_ragged).select(
            "file", "record", "surplus_fields"
        )
        ragged_df.write.parquet(
            filesystem.join(output_dir, QUARANTINE, f"{table}.parquet")
        )
        report_df = staged_df.agg(
            lit(table).alias("table_name"),
            count_if(~is_ragged).alias("sound_records"),
            count_if(is_ragged).alias("ragged_records"),
            zeroifnull(F.sum("surplus_fields")).alias("surplus_fields"),
            zeroifnull(F.sum(length(concat_ws("", "values")))).alias(
                "sound_text_length"
            ),
            (count_if(is_ragged) == 0).alias("accepted"),
        )
        return report_df.first().asDict()
