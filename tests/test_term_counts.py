"""Term counting scales by adding partitions, so partition size stays bounded as the input grows."""

from touchline.retrieval import index
from touchline.retrieval.index import count_terms
from touchline.sources.scratch import materialize


def test_term_count_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    def get_max_partition_rows(num_docs):
        docs_df = materialize(
            spark.range(num_docs).selectExpr(
                "id AS doc_id", "sha2(string(id), 512) AS text"
            )
        )
        partition_counts_df = (
            count_terms(docs_df, ["doc_id"])
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        max_rows, total_rows = partition_counts_df.selectExpr(
            "max(count)", "sum(count)"
        ).first()
        assert total_rows == num_docs
        return max_rows

    monkeypatch.setattr(index, "_COUNTED_BYTES_PER_TASK", 64 << 10)
    assert get_max_partition_rows(12_000) < 1.5 * get_max_partition_rows(3000)
