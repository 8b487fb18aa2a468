"""Exact token statistics derived from a histogram of tokenized document lengths.

The corpus is tokenized once. T tokens yield at most sqrt(2 T) + 1 distinct lengths, so the
histogram stays small, and its suffix sums give the statistics for any context limit without a
second pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from rollcall.llm.byte_pairs import BytePairTokenizer
from rollcall.llm.tables import stage
from rollcall.operators.ordering import add_running_sum


def compute_length_histogram(
    docs_df: DataFrame, tokenizer: BytePairTokenizer
) -> DataFrame:
    """Return one row per distinct ``length`` in tokens, with these columns:

    - ``n_docs``: the number of documents of this length;
    - ``docs_longer``, ``tokens_longer``: the number of longer documents and their total tokens;
    - ``share_within``: the fraction of documents that fit in a context of this length;
    - ``truncated_total``: the tokens remaining if every document is truncated to this length;
    - ``total_docs``, ``total_tokens``: totals for the whole corpus.

    Null and empty texts have length 0. Long texts are tokenized in full, and duplicate rows are
    counted separately. Empty input returns no rows.
    """
    length = col("length")
    counts_df = stage(
        docs_df.groupBy(tokenizer.length(col("text")).alias("length"))
        .agg(count("*").alias("n_docs"))
        .withColumns({"n_tokens": length * col("n_docs"), "longest_first": -length})
    )
    totals = counts_df.agg(F.sum("n_docs"), F.sum("n_tokens")).first()
    total_docs, total_tokens = (lit(total).cast("long") for total in totals)
    cumulative_df = stage(
        add_running_sum(counts_df, "n_docs", "docs_longer", "longest_first")
    )
    cumulative_df = add_running_sum(
        cumulative_df, "n_tokens", "tokens_longer", "longest_first"
    )
    dropped_tokens = col("tokens_longer") - length * col("docs_longer")
    return cumulative_df.select(
        "length",
        "n_docs",
        "docs_longer",
        "tokens_longer",
        ((total_docs - col("docs_longer")) / total_docs).alias("share_within"),
        (total_tokens - dropped_tokens).alias("truncated_total"),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def compute_length_quantiles(
    histogram_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return ``(share, length)``: the minimum length that fits each given fraction of documents."""
    exploded_df = histogram_df.withColumn(
        "share", explode(lit(list(probabilities)).cast("array<double>"))
    )
    candidates_df = exploded_df.where(col("share_within") >= col("share"))
    return candidates_df.groupBy("share").agg(F.min("length").alias("length"))


def compute_truncated_totals(
    histogram_df: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Return ``(limit, tokens, docs_cut)``: the tokens kept and documents truncated per limit."""
    limit = col("limit")
    exploded_df = histogram_df.withColumn(
        "limit", explode(lit(list(limits)).cast("array<long>"))
    )
    bin_within_limit = when(
        col("length") <= limit, struct("length", "truncated_total", "docs_longer")
    )
    nearest_bin_df = exploded_df.groupBy("limit", "total_docs").agg(
        F.max(bin_within_limit).alias("below")
    )
    truncated_docs = coalesce("below.docs_longer", "total_docs")
    extra_tokens = (limit - zeroifnull("below.length")) * truncated_docs
    kept_tokens = zeroifnull("below.truncated_total") + extra_tokens
    return nearest_bin_df.select(
        "limit", kept_tokens.alias("tokens"), truncated_docs.alias("docs_cut")
    )
