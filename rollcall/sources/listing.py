"""Distributed directory listing to find the empty files that Spark's readers skip."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from rollcall.operators.frames import repartition_evenly
from rollcall.sources.files import FileSystem

_ENTRY_SCHEMA = "below string, is_folder boolean"


def find_empty_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return the ``path`` of each zero-byte file, listing subdirectories in parallel.

    The directory must be accessible to PyArrow on the executors.
    """
    filesystem = FileSystem(spark, directory)
    uri = filesystem.uri(directory)

    def expand_directories(df: DataFrame, recursive: bool) -> DataFrame:
        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            arrow_fs, root = fs.FileSystem.from_uri(uri)
            for batch in batches:
                for relative_path, is_dir in zip(*batch.to_pydict().values()):
                    entries = [(relative_path, False)]
                    if is_dir:
                        file_infos = arrow_fs.get_file_info(
                            fs.FileSelector(root + relative_path, False, recursive)
                        )
                        entries = [
                            (info.path[len(root) :], not info.is_file)
                            for info in file_infos
                            if not info.size
                        ]
                    if entries:
                        yield pa.record_batch(
                            list(map(list, zip(*entries))), batch.schema.names
                        )

        return df.mapInArrow(list_entries, _ENTRY_SCHEMA)

    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS below", "true AS is_folder"
    )
    entries_df = expand_directories(
        repartition_evenly(expand_directories(root_df, recursive=False)), recursive=True
    )
    path = concat(lit(filesystem.absolute(directory).rstrip("/")), "below")
    return entries_df.where(~col("is_folder")).select(path.alias("path"))
