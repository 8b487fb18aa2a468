"""Link apparently new members to their most likely existing roster rows.

Scoring the full cross join is infeasible, and even blocks on a shared switchboard number or a
common surname are too large. However, the model uses only field agreements, and an additional
agreement never lowers the score. Every row that shares a blocking key with a new member therefore
scores at least as high as that key's fields alone, so one representative per key is enough. One
lookup per blocking key and similarly spelled name is guaranteed to find a top-scoring row.
"""

from itertools import product

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from rollcall.learning.match_model import (
    NAME_FORMS,
    build_profile,
    score_pairs,
    spelled,
    stem,
)
from rollcall.operators.frames import repartition_evenly
from rollcall.operators.lookup import lookup
from rollcall.operators.similarity.edits import join_within_two_edits
from rollcall.plans.roster import newcomers
from rollcall.sources.scratch import materialize

_PERSON_COLUMNS = ("email", "first_name", "maiden_name", "last_name", "phone")
_ROSTER_OUTPUT_COLUMNS = (*_PERSON_COLUMNS, "employee_id", "active")

_CONTACT_BLOCKING_FIELDS = [(), ("mailbox",), ("phone",), ("mailbox", "phone")]
_NAME_BLOCKING_FIELDS = [(), ("stem",), ("last",), ("stem", "last"), ("first", "last")]
_BLOCKING_FIELD_SETS = [
    contact + name
    for contact, name in product(_CONTACT_BLOCKING_FIELDS, _NAME_BLOCKING_FIELDS)
][1:]


def propose_links(
    model: LogisticRegressionModel,
    roster: DataFrame,
    contacts: DataFrame,
    min_score: float = 0.5,
) -> DataFrame:
    """Return each distinct new member's best roster match, if it scores at least ``min_score``."""
    members = materialize(
        newcomers(roster, contacts)
        .select(*_PERSON_COLUMNS)
        .distinct()
        .withColumn("member", build_profile(*_PERSON_COLUMNS))
        .withColumn("member_no", monotonically_increasing_id())
    )
    roster_row = struct(
        *[col(name).alias(f"roster_{name}") for name in _ROSTER_OUTPUT_COLUMNS]
    )
    records = materialize(
        roster.groupBy(build_profile(*_PERSON_COLUMNS).alias("record"))
        .agg(F.min(roster_row).alias("row"))
        .withColumn("record_no", xxhash64(to_json("record")))
    )

    record = col("record")
    representatives = (
        repartition_evenly(records.select("record_no", "record"))
        .select(
            "record_no",
            _build_blocking_keys(record, record["first"], record["last"]).alias("key"),
        )
        .groupBy("key")
        .agg(F.min("record_no").alias("record_no"))
        # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
        .hint("merge")
    )
    member_keys = repartition_evenly(_expand_name_variants(members, records)).select(
        "member_no",
        _build_blocking_keys(col("member"), col("first"), col("last")).alias("key"),
    )
    candidates = (
        lookup(member_keys, representatives, ["key"], how="inner")
        .drop("key")
        .distinct()
    )
    scored = score_pairs(
        model, candidates.join(records, "record_no").join(members, "member_no")
    )
    return (
        scored.where(col("score") >= min_score)
        .groupBy(*_PERSON_COLUMNS)
        .agg(
            min_by("row", struct(-col("score"), "row")).alias("row"),
            F.max("score").alias("score"),
        )
        .select(*_PERSON_COLUMNS, "row.*", "score")
    )


def _expand_name_variants(members: DataFrame, records: DataFrame) -> DataFrame:
    """Expand each member to every ``first`` and ``last`` name the model treats as agreeing."""
    member = col("member")
    full_name = spelled(col("first"), col("last"))
    forms = [
        struct(member[a].alias("first"), member[b].alias("last")) for a, b in NAME_FORMS
    ]
    member_names = members.select("member_no", "member", inline(array(*forms)))
    roster_names = (
        records.select("record.first", "record.last")
        .distinct()
        .withColumn("right", full_name)
    )
    fuzzy_matches = join_within_two_edits(
        member_names.select(full_name), roster_names.select("right")
    ).join(roster_names, "right")
    fuzzy_variants = member_names.select(
        "member_no", "member", full_name.alias("left")
    ).join(fuzzy_matches, "left")
    return member_names.unionByName(fuzzy_variants.select(member_names.columns))


def _build_blocking_keys(person: Column, first: Column, last: Column) -> Column:
    """Explode to one hashed blocking key per field set, skipping sets that contain a null."""
    fields = {name: person[name] for name in ("mailbox", "phone")}
    fields |= {"stem": stem(first), "first": first, "last": last}
    keys = []
    for set_index, field_names in enumerate(_BLOCKING_FIELD_SETS):
        parts = [fields[name] for name in field_names]
        keys.append(when(concat(*parts).isNotNull(), xxhash64(lit(set_index), *parts)))
    return explode(array_compact(array(*keys)))
