"""Vocabulary aggregation scales by adding partitions, so partition size stays bounded as the input grows."""

from touchline.retrieval import index
from touchline.retrieval.index import count_terms, build_vocabulary
from touchline.session import session_settings
from touchline.sources.scratch import materialize


def test_vocabulary_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    def get_max_partition_rows(num_docs):
        docs_df = materialize(
            spark.range(num_docs).selectExpr(
                "id AS doc_id", "sha2(string(id), 512) AS text"
            )
        )
        vocabulary_df = build_vocabulary(count_terms(docs_df, ["doc_id"]), num_docs)
        partitions_df = vocabulary_df.selectExpr(
            "spark_partition_id() AS task", "input_file_name() AS file"
        )
        max_rows, total_rows = (
            partitions_df.groupBy("task", "file")
            .count()
            .selectExpr("max(count)", "sum(count)")
            .first()
        )
        assert total_rows == num_docs
        return max_rows

    monkeypatch.setattr(index, "_SUMMED_BYTES_PER_TASK", 64 << 10)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert get_max_partition_rows(12_000) < 1.5 * get_max_partition_rows(3000)
