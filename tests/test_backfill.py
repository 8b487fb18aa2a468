import pyarrow.parquet as pq

from rollcall.streaming.backfill import backfill


def test_backfill_writes_all_rows_with_zstd_compression(spark, warehouse, tmp_path):
    def start_query(_, inbox):
        writer = (
            inbox.read(spark, "id long")
            .writeStream.format("noop")
            .trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=str(tmp_path / "checkpoint"))

    backfill(start_query, warehouse, str(tmp_path / "inbox"), spark.range(90), "id")
    file_metadata = [
        pq.read_metadata(path) for path in (tmp_path / "inbox").rglob("*.parquet")
    ]
    assert sum(metadata.num_rows for metadata in file_metadata) == 90
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}
