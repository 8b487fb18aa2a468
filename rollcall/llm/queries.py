"""Queries that run each corpus operator on its full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, lit, sha2, size, transform

from rollcall.llm import settings
from rollcall.llm.embedding_duplicates import find_embedding_duplicates
from rollcall.llm.language_id import identify_languages
from rollcall.llm.language_model import fit_language_model
from rollcall.llm.mixing import assign_cyclic_weights, mix_sources
from rollcall.llm.near_duplicates import find_duplicate_groups
from rollcall.llm.piece_codec import encode_documents
from rollcall.llm.quality import score_quality
from rollcall.llm.secret_scan import PATTERN_DETECTORS, SecretScanner
from rollcall.llm.sharding import shard_documents
from rollcall.llm.token_counts import compute_length_histogram
from rollcall.llm.training_order import write_training_shards
from rollcall.queries.dataset import Dataset
from rollcall.sources.scratch import scratch_folder


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled token shards to the scratch folder, and return their index."""
    docs = Dataset(spark, data_dir)["documents"]
    folder = scratch_folder(spark, "shards")
    return write_training_shards(docs, settings.load_byte_pair_tokenizer(), folder.path)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    docs = Dataset(spark, data_dir)["documents"]
    weights = assign_cyclic_weights(docs, settings.SOURCE_WEIGHTS)
    return mix_sources(docs, weights, settings.MIX_CONFIG).documents


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a token length histogram, with what each context length would retain and truncate."""
    return compute_length_histogram(
        Dataset(spark, data_dir)["documents"], settings.load_byte_pair_tokenizer()
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates."""
    return find_duplicate_groups(Dataset(spark, data_dir)["documents"])


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a hash of pattern-matched spans."""
    docs = Dataset(spark, data_dir)["documents"]
    spans = col("spans")
    pattern_kinds = [detector.kind for detector in PATTERN_DETECTORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(span_array, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    scanned_df = SecretScanner.trained_on(docs).scan(docs, whole_matches=True)
    return scanned_df.select(
        "doc_id",
        *map(count_spans, pattern_kinds),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        count_spans("random"),
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text."""
    return encode_documents(
        Dataset(spark, data_dir)["documents"], settings.load_piece_model()
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label links (cosine similarity >= 0.93) and connected component."""
    return find_embedding_duplicates(
        Dataset(spark, data_dir)["embeddings"], threshold=0.93
    )


def linked_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of eight shards.

    ``law`` names the guarantee, here ``bytes``: shards are nearly equal in size. Nothing is
    guaranteed about assignments after adding a ninth shard, so ``grown_shard`` is null.
    """
    sharded_df = shard_documents(Dataset(spark, data_dir)["documents"], shards=8)
    guarantee = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", guarantee, "shard", "slot", grown_shard
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics, filter decision and probability of being good."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored_df = score_quality(Dataset(spark, data_dir)["documents"])
    return scored_df.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language using a text model trained on the labelled documents."""
    tables = Dataset(spark, data_dir)
    return identify_languages(tables["pages"], fit_language_model(tables["documents"]))
