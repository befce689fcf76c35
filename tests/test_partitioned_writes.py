"""Test that partitioned writes shuffle only the rows that would otherwise produce small files."""

from pathlib import Path

import pyarrow.parquet as pq

from deedflow.sources.versioned import VersionedTable
from tests.shuffles import measure_shuffled_rows


def test_only_small_partitions_are_shuffled_into_one_file(spark, tmp_path):
    year_expr = "CASE id % 1000 WHEN 0 THEN 2216 WHEN 1 THEN NULL ELSE 2025 END AS year"
    df = spark.range(100_000, numPartitions=4).selectExpr(
        "md5(string(id)) AS key", year_expr
    )
    table = VersionedTable(spark, str(tmp_path), df.schema, "year")
    _, shuffled_row_count = measure_shuffled_rows(spark, lambda: table.replace(df))

    folders = {
        year: Path(uri.removeprefix("file:"))
        for year, uri in table.partitions().items()
    }
    files = {year: list(folder.glob("*.parquet")) for year, folder in folders.items()}
    assert shuffled_row_count == 200
    assert {year: len(paths) for year, paths in files.items()} == {
        2025: 4,
        2216: 1,
        None: 1,
    }
    assert pq.read_metadata(files[None][0]).num_rows == 100
    assert table.read().count() == 100_000 and df.exceptAll(table.read()).isEmpty()
    assert table.unused_folders() == []
