"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

# The operators' intermediate and output column names, which may collide with input columns.
CONFLICTING_COLUMNS = (
    "row size draw copies budget order text_key bucket fingerprint identity repeat found spans "
    "block score license matches length start piece offset measures stratum kept _salt"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ri sa tö Ve zy"
) -> str:
    """Generate `num_words` random words of two to four syllables each."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and long texts, odd whitespace and duplicates."""
    shared_text = generate_text(1, 60)
    return [
        (1, f"{generate_text(2, 30)}\n{shared_text}", "en", "web"),
        (2, f"{shared_text} \t {generate_text(3, 25)}", None, "web"),
        (3, None, "en", None),
        (4, "", "de", "books"),
        (5, " \n\t\x0b\x0c\r ", None, None),
        (6, "One", "en", "Zines"),
        (7, "no break stays É 🙂 é \x00\x1c\x85 İΣ", "fr", "éditions"),
        (8, generate_text(4, 40), "en", "web"),
        (8, generate_text(4, 40), "en", "web"),
        (9, generate_text(4, 40), "en", "books"),
        (10, generate_text(5, 22), "en", "books"),
        (10, generate_text(6, 22), "de", "books"),
        (None, f"{generate_text(7, 10)} {shared_text}", "en", "web"),
        (-(2**63), generate_text(8, 21), "en", "web"),
        (11, generate_text(9, 60_000), "en", "books"),
        (12, "la " * 5_000, "es", "web"),
    ]


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows and add `CONFLICTING_COLUMNS`."""
    records = [dict(zip(DOCUMENTS.names, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS))
    return df.repartition(partitions).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, matching `tests.comparing.sorted_rows`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
