"""Small Parquet files skip dictionary encoding and statistics, which only benefit large files."""

import pyarrow.parquet as pq

from tests.support import collect_sorted
from touchline.sources.filing import write_partitioned


def test_only_large_files_use_dictionary_encoding_and_statistics(spark, tmp_path):
    def read_metadata_flags(team):
        [file] = (tmp_path / "table" / f"team={team}").iterdir()
        column = pq.read_metadata(file).row_group(0).column(0)
        return column.has_dictionary_page, column.is_stats_set

    df = spark.range(3000).selectExpr(
        "id % 7 AS goals", "IF(id < 50, 'small', 'large') AS team"
    )
    write_partitioned(df.repartition(2, "team"), ["team"], str(tmp_path / "table"))
    assert (read_metadata_flags("small"), read_metadata_flags("large")) == (
        (False, False),
        (True, True),
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "table"))
    ) == collect_sorted(df)
