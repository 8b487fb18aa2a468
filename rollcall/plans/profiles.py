"""Profile the full list history using fixed-size sketches that can be merged across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    try_divide,
    unix_date,
    unix_seconds,
    zeroifnull,
)

from rollcall.functions.people import EMAIL_PLACEHOLDER, PHONE_PLACEHOLDER, full_name
from rollcall.functions.text import fold
from rollcall.plans.contacts import filter_mailing_lists, with_normalized_address

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# A single task merges the frequent-items sketches, so cap them instead of one per file split.
_MAX_SKETCHES = 4_000

SECONDS_PER_DAY = 86_400


def delay_seconds() -> Column:
    """Return whole seconds from 00:00 UTC on ``snapshot_date`` to ``received_at``.

    The result is independent of the session time zone.
    """
    midnight = unix_date("snapshot_date").cast("long") * SECONDS_PER_DAY
    return unix_seconds("received_at") - midnight


def estimate_delivery_delays(snapshots: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of delivery delay per export date."""
    quantiles = percentile_approx("delay", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return (
        snapshots.withColumn("delay", delay_seconds())
        .groupBy("snapshot_date")
        .agg(
            count("*").alias("row_count"),
            quantiles[0].alias("p50_seconds"),
            quantiles[1].alias("p95_seconds"),
            quantiles[2].alias("p99_seconds"),
            F.max("delay").alias("max_seconds"),
        )
    )


def estimate_distinct_addresses(snapshots: DataFrame) -> DataFrame:
    """Estimate the all-time distinct address count per list and across all lists."""
    sketches = (
        with_normalized_address(filter_mailing_lists(snapshots))
        .groupBy("entry_name")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("address", _HLL_BITS).alias("sketch"),
        )
    )
    total = sketches.select(
        lit("total").alias("level"),
        lit("(all)").alias("entry_name"),
        zeroifnull(F.sum("row_count")).alias("row_count"),
        hll_union_agg("sketch", True).alias("sketch"),
    )
    rollup_df = total.unionByName(sketches.withColumn("level", lit("list")))
    return rollup_df.withColumn("reach", hll_sketch_estimate("sketch")).drop("sketch")


def find_hot_match_keys(snapshots: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find emails, phones and names that occur in at least a ``min_support`` fraction of rows.

    A frequent-items sketch yields at most ``1 / min_support`` candidates of each kind, with no
    false negatives. A second scan counts only those, so the long tail of rare keys is never
    shuffled. Spark rejects a support below 0.0001, which bounds the size of the broadcast.
    """
    keys = snapshots.select(
        fold(coalesce("email", lit(EMAIL_PLACEHOLDER))).alias("email"),
        fold(coalesce("phone", lit(PHONE_PLACEHOLDER))).alias("phone"),
        fold(full_name("first_name", "last_name")).alias("name"),
    )
    candidates = (
        keys.coalesce(_MAX_SKETCHES)
        .freqItems(keys.columns, min_support)
        .toDF(*keys.columns)
        .unpivot([], keys.columns, "kind", "suspects")
        .select("kind", explode("suspects").alias("match_key"))
    )
    return (
        keys.unpivot([], keys.columns, "kind", "match_key")
        .join(broadcast(candidates), ["kind", "match_key"])
        .groupBy("kind", "match_key")
        .agg(count("*").alias("row_estimate"))
        .where(try_divide("row_estimate", lit(snapshots.count())) >= min_support)
    )
