from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from lanecast.llm import corpus
from tests.comparing import sorted_rows
from tests.llm.samples import make_documents, edge_case_rows


@pytest.mark.parametrize(
    ("smallest_split", "is_dealt_out"), [(2**30, True), (1, False)]
)
def test_repartitions_only_when_corpus_is_too_small_to_split(
    spark, tmp_path, monkeypatch, smallest_split, is_dealt_out
):
    monkeypatch.setattr(corpus, "_BYTES_WORTH_A_TASK", 1)
    monkeypatch.setattr(corpus, "_SMALLEST_SPLIT", smallest_split)
    source_df = make_documents(spark, edge_case_rows(), partitions=1)
    source_df.write.parquet(str(tmp_path / "documents.parquet"))

    docs_df = corpus.read_documents(spark, str(tmp_path))
    num_partitions = docs_df.select(spark_partition_id()).distinct().count()
    assert sorted_rows(docs_df) == sorted_rows(source_df)
    parallelism = spark.sparkContext.defaultParallelism
    assert num_partitions == (
        min(parallelism, len(edge_case_rows())) if is_dealt_out else 1
    )
