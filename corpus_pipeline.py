"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input columns,
including extra columns of any name. Texts are never truncated, ids may be null or duplicated, and
every stage returns an empty table for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lanecast.llm.corpus import read_documents, read_table, stage_texts
from lanecast.llm.mixing import materialise_mix
from lanecast.llm.packing import assemble_sequences, pack_pieces
from lanecast.llm.quality import filter_by_quality
from lanecast.llm.queries import SEQUENCE_LENGTH, SOURCE_WEIGHTS, training_pieces
from lanecast.llm.sanitising import sanitise
from lanecast.llm.simhash import drop_near_duplicates
from lanecast.session import build_session

MAX_EPOCHS = 3


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using thresholds certified on the labels table.

    Null and empty texts are dropped. Each language, including null, uses its own labels and falls
    back to the base rules if it has too few. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one document per SimHash cluster.

    The smallest id is kept, with nulls last. Identical rows count as duplicates, as do all texts
    without words.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII, secrets and the terms that reveal them, and recompute `n_chars` if present.

    No rows are dropped. Null and empty texts are unchanged, and duplicates are masked identically.
    """
    sanitised = sanitise(docs)
    if "n_chars" not in docs.columns:
        return sanitised
    return sanitised.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice yields two rows.

    Null is treated as a separate source. Texts without words are dropped, and duplicate rows are
    sampled equally often.
    """
    return materialise_mix(docs, SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a sequence.

    Every row is packed, so duplicate rows yield duplicate pieces, usually in different sequences. A
    null or empty text yields only the end-of-document id. Other columns are dropped.
    """
    return pack_pieces(training_pieces(docs), SEQUENCE_LENGTH, copies=MAX_EPOCHS)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_copies),
    ("personal_data", hide_personal_data),
    ("source_mix", mix),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing each result to the shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, transform in STAGES:
        docs = stage_texts(transform(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "folder", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the sequences, one padded row of ids each"
    )
    parser.add_argument("--pad-id", type=int, default=0, help="default: %(default)s")
    parser.add_argument(
        "--pieces", action="store_true", help="write the placed pieces instead"
    )
    arguments = parser.parse_args(argv)
    result = run(spark or build_session("corpus-pipeline"), arguments.folder)
    if not arguments.pieces:
        result = assemble_sequences(result, SEQUENCE_LENGTH, arguments.pad_id)
    result.write.parquet(arguments.output)


if __name__ == "__main__":
    main()
