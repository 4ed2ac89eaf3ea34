from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barsmith.llm.numbering import with_row_number, with_file_order

PART_FILES = [
    f"part-{partition_id:05d}-0a1b2c3d-c123-4567-89ab-c01234567890-c{file_counter:03d}.snappy.parquet"
    for partition_id, file_counter in [
        (2, 0),
        (20_000, 999),
        (20_000, 1000),
        (99_999, 0),
        (100_000, 0),
    ]
]


@pytest.mark.parametrize(
    "names", [PART_FILES, ["a.parquet", "bb.parquet", "c.parquet"]]
)
def test_row_numbers_follow_write_order(spark, tmp_path, names):
    for index, name in enumerate(names):
        pq.write_table(
            pa.table({"written": [2 * index, 2 * index + 1]}), tmp_path / name
        )
    positioned_df = with_file_order(spark.read.parquet(str(tmp_path)), "place")
    numbered_rows = (
        with_row_number(positioned_df, "number", "place").orderBy("written").collect()
    )
    assert [row.number for row in numbered_rows] == list(range(2 * len(names)))
