"""Exact trigram similarity join for names and other short strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_union,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    expr,
    getbit,
    greatest,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rollcall.functions.text import char_ngrams
from rollcall.operators.lookup import lookup
from rollcall.operators.similarity.signatures import select_distinct_texts
from rollcall.session import setting, estimate_sort_partitions
from rollcall.sources.scratch import Scope, materialize

# Each signature combines this many of a string's rarest trigrams.
_TRIGRAMS_PER_SIGNATURE = 3
# Longer strings combine trigrams only within hash classes, to limit the number of signatures.
_TRIGRAMS_PER_CLASS = 40
# Guards products such as 0.6 * 15 against floating-point error before rounding.
_FLOAT_TOLERANCE = 1e-9
# Estimated number of signatures per character of a name. Used only to size partitions.
_SIGNATURES_PER_CHARACTER = 5
# When disabled, inputs already partitioned by one of their join keys are joined without a shuffle.
_CO_PARTITION_CONFIG_KEY = "spark.sql.requireAllClusterKeysForCoPartition"


def trigram_similarity_join(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(left, right, similarity)`` for all string pairs with similarity >= ``threshold``.

    Both inputs must have a single column. Similarity is the Jaccard index of the trigram sets.

    Uses prefix filtering: with trigrams sorted rarest first, a similar pair overlaps so much that
    its rarest shared trigrams fall in a short prefix of both lists. Signatures are built from that
    prefix, which excludes frequent trigrams such as those of a popular first name.
    """
    if not 0.1 <= threshold <= 1:
        raise ValueError("the threshold must lie between 0.1 and 1")
    texts = select_distinct_texts(left).withColumn("is_left", lit(True))
    texts = texts.unionByName(
        select_distinct_texts(right).withColumn("is_left", lit(False))
    )
    with Scope() as scope:
        texts = materialize(texts)
        total_chars = texts.agg(F.sum(length("text"))).first()[0] or 0
        tokenized = scope.keep(materialize(_tokenize_by_frequency(texts, total_chars)))
        candidates = scope.keep(
            _find_candidate_pairs(tokenized, total_chars, threshold)
        )
    left_tokens, right_tokens = _split_left_right(tokenized)
    pairs = candidates.join(left_tokens.toDF("left", "a", "left_number"), "left_number")
    pairs = pairs.join(right_tokens.toDF("right", "b", "right_number"), "right_number")
    similarity = F.size(array_intersect("a", "b")) / F.size(array_union("a", "b"))
    scored = pairs.select("left", "right", similarity.alias("similarity"))
    return scored.where(col("similarity") >= threshold)


def _tokenize_by_frequency(texts: DataFrame, total_chars: int) -> DataFrame:
    """Add ``tokens`` (trigram IDs sorted rarest first) and a unique ``number`` to each string."""
    partitioned = texts.repartition(
        estimate_sort_partitions(texts.sparkSession, total_chars), "text"
    )
    trigrams = partitioned.withColumn("trigram", explode(char_ngrams("text", 3)))
    # Materialize so Spark knows the true size and can broadcast it, avoiding a trigram shuffle.
    frequencies = materialize(trigrams.groupBy("trigram").count())
    token = struct("count", xxhash64("trigram").alias("id"))
    return (
        lookup(trigrams, frequencies, ["trigram"])
        .groupBy("is_left", "text")
        .agg(sort_array(collect_list(token))["id"].alias("tokens"))
        .withColumn("number", monotonically_increasing_id())
    )


def _split_left_right(tokenized: DataFrame) -> list[DataFrame]:
    return [
        tokenized.where(predicate).drop("is_left")
        for predicate in ("is_left", "NOT is_left")
    ]


def _find_candidate_pairs(
    tokenized: DataFrame, total_chars: int, threshold: float
) -> DataFrame:
    """Materialize the ID pairs of strings that share a signature and pass the bitmap filter.

    Chance signature collisions grow quadratically with the number of strings, so they are filtered
    in the join itself. Each bit in which two bitmaps differ implies at least one trigram that only
    one of the strings has. This gives an upper bound on similarity, with no false negatives.
    """
    spark = tokenized.sparkSession
    a, b = (
        _build_prefix_signatures(side, total_chars, threshold)
        for side in _split_left_right(tokenized)
    )
    total_size = col("a.size") + col("b.size")
    hamming_dist = expr("bit_count(a.low ^ b.low) + bit_count(a.high ^ b.high)")
    pairs = (
        a.alias("a")
        .join(b.alias("b").hint("merge"), ["signature", "lead"])
        .where(
            total_size - hamming_dist
            >= (total_size + hamming_dist) * threshold - _FLOAT_TOLERANCE
        )
        .select(
            col("a.number").alias("left_number"), col("b.number").alias("right_number")
        )
    )
    with setting(spark, _CO_PARTITION_CONFIG_KEY, "false"):
        return materialize(pairs.distinct())


def _token_bitmap(word_index: int) -> Column:
    """Return one 64-bit word of a 128-bit bitmap in which each of the ``tokens`` sets one bit."""

    def set_bit(acc: Column, token: Column) -> Column:
        mask = call_function(
            "shiftleft", lit(1).cast("long"), pmod(token, 64).cast("int")
        )
        return when(getbit(token, lit(6)) == word_index, acc.bitwiseOR(mask)).otherwise(
            acc
        )

    return aggregate("tokens", lit(0).cast("long"), set_bit)


def _build_prefix_signatures(
    tokenized: DataFrame, total_chars: int, threshold: float
) -> DataFrame:
    """Generate signatures from the prefix of ``tokens``, a string's trigram IDs rarest first.

    Both strings of a pair must use the same number of classes, so each generates signatures for
    every class count from that of its smallest possible match up to its own. By the pigeonhole
    principle, among ``extra_tokens * classes + 1`` shared tokens some class has enough for a
    signature. Padding tokens, common to all strings, cover those too short to share that many.

    A string is shuffled once for each token that can be the first (``lead``) of a signature. Its
    far more numerous signatures are generated after the shuffle, in the task that joins them.
    """
    extra_tokens = _TRIGRAMS_PER_SIGNATURE - 1
    size = F.size("tokens")
    min_overlap = ceil(size * threshold - _FLOAT_TOLERANCE).cast("int")

    def num_class_bits(num_tokens: Column) -> Column:
        return greatest(ceil(log2(num_tokens / _TRIGRAMS_PER_CLASS)), lit(0))

    padded = concat("tokens", lit(list(range(extra_tokens))).cast("array<bigint>"))
    prefix = F.slice(padded, 1, size - min_overlap + 1 + extra_tokens * col("classes"))
    class_tokens = F.filter(
        prefix, lambda token: pmod(token, "classes") == col("class")
    )
    spark = tokenized.sparkSession
    class_prefixes = (
        tokenized.repartition(estimate_sort_partitions(spark, total_chars), "number")
        .withColumns({"size": size, "low": _token_bitmap(0), "high": _token_bitmap(1)})
        .withColumn(
            "bits", explode(sequence(num_class_bits(min_overlap), num_class_bits(size)))
        )
        .withColumn("classes", F.pow(lit(2), "bits").cast("int"))
        .withColumn("class", explode(sequence(lit(0), col("classes") - 1)))
        .withColumns({"signature": col("bits"), "pool": class_tokens})
    )
    signatures = (
        class_prefixes.select("*", posexplode_outer("pool").alias("taken", "lead"))
        .where(col("taken") < F.size("pool") - extra_tokens)
        .withColumn("pool", F.slice("pool", col("taken") + 2, F.size("pool")))
        .repartition(
            estimate_sort_partitions(spark, total_chars * _SIGNATURES_PER_CHARACTER),
            "lead",
        )
        .withColumn("taken", lit(-1))
    )
    for _ in range(extra_tokens):
        updates = {
            "signature": xxhash64("signature", "lead", "token"),
            "taken": col("place"),
        }
        signatures = (
            signatures.select("*", posexplode("pool").alias("place", "token"))
            .where(col("place") > col("taken"))
            .withColumns(updates)
            .drop("place", "token")
        )
    return signatures.select("number", "size", "low", "high", "lead", "signature")
