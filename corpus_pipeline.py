"""Convert raw documents to token ids: filter, deduplicate, redact, mix and encode.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage reads the previous stage's output. All but the last preserve the input columns.
See the operators in ``rollcall.llm`` for how nulls, duplicates and other edge cases are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rollcall.llm import settings
from rollcall.llm.mixing import assign_cyclic_weights, resample
from rollcall.llm.near_duplicates import drop_near_duplicates
from rollcall.llm.piece_codec import encode_documents
from rollcall.llm.quality import drop_low_quality
from rollcall.llm.secret_scan import SecretScanner
from rollcall.llm.tables import stage
from rollcall.queries.dataset import Dataset
from rollcall.session import build_session
from rollcall.sources.scratch import Scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null, highly repetitive and under-50-word texts."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per group of exact, near or full-row duplicates."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted_df = SecretScanner.trained_on(docs).redact(docs)
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to each source's target weight, including null.

    Upsampled documents keep their ids. Texts with no words are never sampled.
    """
    return resample(
        docs, assign_cyclic_weights(docs, settings.SOURCE_WEIGHTS), settings.MIX_CONFIG
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, even duplicates, to ``(doc_id, ids, lossless)``. Null text gives null ids."""
    return encode_documents(docs, settings.load_piece_model())


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``sf_dir``. An empty table gives no row."""
    docs = input_df = Dataset(spark, sf_dir)["documents"]
    with Scope() as pipeline_scope:
        for _, transform in STAGES:
            with Scope() as stage_scope:
                result_df = stage_scope.keep(stage(transform(spark, docs, sf_dir)))
            if docs is not input_df:
                pipeline_scope.drop(docs)
            docs = result_df
        return pipeline_scope.keep(docs)


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
