"""Distinguish former surnames from middle names, which the sync treats identically.

The directory's own first and last names are the training data. A naive Bayes model over word
prefixes and suffixes is trained with aggregations and applied with a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    exp,
    explode,
    left,
    lit,
    log,
    lower,
    right,
    when,
    zeroifnull,
)

from rollcall.functions.people import maiden_name, middle_word
from rollcall.functions.text import is_non_empty, strip
from rollcall.operators.lookup import lookup
from rollcall.sources.scratch import materialize

_SUFFIX_LENGTHS = (1, 2, 3, 4)
_PREFIX_LENGTHS = (2,)
_SMOOTHING = 0.5
# Near-zero smoothing lets an exact match on a known name outweigh the other features.
_WORD_SMOOTHING = 1e-9


def score_middle_words(members: DataFrame) -> DataFrame:
    """Return each display name middle word with the probability that it is a surname."""
    words = (
        members.groupBy(lower(maiden_name("display_name")).alias("middle_word"))
        .agg(
            F.count("*").alias("member_rows"),
            count_if(middle_word("display_name").startswith("(")).alias(
                "bracketed_rows"
            ),
        )
        .where(is_non_empty("middle_word"))
    )
    features = words.withColumn("trait", explode(_extract_features(col("middle_word"))))
    log_odds = zeroifnull(F.sum("log_odds"))
    return (
        lookup(features, _compute_feature_log_odds(members), ["trait"])
        .groupBy(words.columns)
        .agg(F.round(1 / (1 + exp(-log_odds)), 6).alias("surname_score"))
    )


def _extract_features(word: Column) -> Column:
    suffixes = [concat(lit(f"end{n}:"), right(word, lit(n))) for n in _SUFFIX_LENGTHS]
    prefixes = [concat(lit(f"start{n}:"), left(word, lit(n))) for n in _PREFIX_LENGTHS]
    length = concat(lit("length:"), F.length(word))
    return array(concat(lit("word:"), word), length, *suffixes, *prefixes)


def _compute_feature_log_odds(members: DataFrame) -> DataFrame:
    """Compute the surname ``log_odds`` of each feature, counting each distinct name once."""
    examples = materialize(
        members.unpivot([], ["first_name", "last_name"], "kind", "name")
        .select(col("kind") == "last_name", lower(strip("name")))
        .toDF("surname", "name")
        .where(is_non_empty("name"))
        .distinct()
    )
    class_counts = [count_if("surname"), count_if(~col("surname"))]
    totals = [total + 1 for total in examples.agg(*class_counts).first()]
    smoothing = when(col("trait").startswith("word:"), _WORD_SMOOTHING).otherwise(
        _SMOOTHING
    )
    surname_likelihood, first_name_likelihood = (
        count / total + smoothing / max(totals)
        for count, total in zip(class_counts, totals)
    )
    return (
        examples.select(
            "surname", explode(_extract_features(col("name"))).alias("trait")
        )
        .groupBy("trait")
        .agg(log(surname_likelihood / first_name_likelihood).alias("log_odds"))
    )
