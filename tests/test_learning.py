import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, when

from rollcall.learning import match_model
from rollcall.learning.roster_links import propose_links
from rollcall.plans.roster import newcomers
from rollcall.queries import learned
from rollcall.queries.dataset import Dataset
from tests.brute_force import fold, flatten_members
from tests.helpers import bag, read_rows

PERSON_COLUMNS = ("email", "first_name", "maiden_name", "last_name", "phone")


@pytest.fixture(scope="module")
def reviews(spark, larger_dir):
    return Dataset(spark, larger_dir)["match_reviews"]


@pytest.fixture(scope="module")
def trained(reviews):
    return match_model.train_and_score(reviews)


def test_held_out_scores_meet_accuracy_and_auc_thresholds(reviews, trained):
    rows = trained[1].collect()
    assert len(rows) == reviews.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    pos_scores, neg_scores = (
        np.array([r.score for r in rows if r.same_person == label]) for label in (1, 0)
    )
    assert np.mean(np.concatenate([pos_scores >= 0.5, neg_scores < 0.5])) >= 0.86
    area_under_curve = np.mean(np.sign(pos_scores[:, None] - neg_scores) + 1) / 2
    assert area_under_curve >= 0.92


def test_score_is_independent_of_own_label_and_partitioning(reviews, trained):
    is_target = col("review_id") == reviews.where("same_person = 1").first().review_id
    flipped_df = reviews.withColumn(
        "same_person", when(is_target, 0).otherwise(col("same_person"))
    )
    model, scores_df = match_model.train_and_score(flipped_df.repartition(5))
    assert model.coefficients != trained[0].coefficients
    assert (
        scores_df.where(is_target).first().score
        == trained[1].where(is_target).first().score
    )


def test_saved_model_can_be_loaded(warehouse, trained):
    with warehouse.transaction() as txn:
        match_model.save(txn, trained[0])
    loaded_model = match_model.load(warehouse.latest())
    assert loaded_model.coefficients == trained[0].coefficients
    assert loaded_model.intercept == trained[0].intercept


def test_pairs_are_scored_without_any_labels(reviews):
    _, scores_df = match_model.train_and_score(reviews.where("same_person IS NULL"))
    assert {0 <= row.score <= 1 for row in scores_df.collect()} == {True}


def test_edge_case_pairs_and_labels_are_all_scored(spark, awkward_dir):
    scored_df = learned.learned_match_scores(spark, awkward_dir).where(
        "score BETWEEN 0 AND 1"
    )
    input_df = Dataset(spark, awkward_dir)["match_reviews"].select(
        "review_id", "same_person"
    )
    assert bag(scored_df.select(input_df.columns)) == bag(input_df)


def test_proposed_link_scores_match_best_of_all_pairs(spark, data_dir, trained):
    dataset = Dataset(spark, data_dir)
    model = trained[0]
    unmatched_df = newcomers(dataset["roster"], dataset.contacts())
    members_df = unmatched_df.withColumn(
        "member", match_model.build_profile(*PERSON_COLUMNS)
    )
    roster_profiles = (
        dataset["roster"]
        .select(collect_list(match_model.build_profile(*PERSON_COLUMNS)))
        .scalar()
    )
    all_pairs_df = members_df.withColumn("records", roster_profiles).withColumn(
        "record", explode("records")
    )
    scored_df = match_model.score_pairs(model, all_pairs_df)
    best_scores_df = scored_df.groupBy(*PERSON_COLUMNS).agg(
        F.max("score").alias("score")
    )
    expected = bag(best_scores_df.where("score >= 0.1"))
    proposed_df = propose_links(
        model, dataset["roster"], dataset.contacts(), min_score=0.1
    )
    assert expected
    assert bag(proposed_df.select(*PERSON_COLUMNS, "score")) == expected


def test_match_weights_equal_per_pair_em_estimates(spark, data_dir):
    fields = ["email", "first_name", "last_name", "phone"]

    def field_agrees(row, field):
        left, right = (fold(row[prefix + field]) or "" for prefix in ("c_", "r_"))
        if field == "phone":
            left = re.sub("[^0-9]", "", left)
            right = re.sub("[^0-9]", "", right)
        return left == right and left not in ("", "none")

    def likelihood(pattern, probabilities):
        return math.prod(
            p if agreed else 1 - p for agreed, p in zip(pattern, probabilities)
        )

    rows = read_rows(data_dir, "match_reviews")
    patterns = [[field_agrees(row, field) for field in fields] for row in rows]
    prior, m, u = 0.5, [0.9] * 4, [0.1] * 4
    for _ in range(25):
        odds = (
            prior
            / (1 - prior)
            * np.array([likelihood(p, m) / likelihood(p, u) for p in patterns])
        )
        p_match = odds / (1 + odds)
        p_non_match = 1 / (1 + odds)
        estimates = (
            p_match.mean(),
            np.average(patterns, 0, p_match),
            np.average(patterns, 0, p_non_match),
        )
        prior, m, u = (np.clip(estimate, 0.000001, 0.999999) for estimate in estimates)

    weights = learned.learned_match_weights(spark, data_dir).collect()
    actual = {name: values for name, *values in weights}
    assert actual == {
        field: pytest.approx(
            [prior, m_i, u_i, math.log2(m_i / u_i), math.log2((1 - m_i) / (1 - u_i))]
        )
        for field, m_i, u_i in zip(fields, m, u)
    }


def test_maiden_names_score_high_and_first_names_low(spark, larger_dir):
    members = flatten_members(read_rows(larger_dir, "address_book"))
    first_names = {(member["first_name"] or "").lower() for member in members}
    last_names = {(member["last_name"] or "").lower() for member in members}
    rows = learned.learned_maiden_or_middle(spark, larger_dir).collect()
    assert (
        np.mean([row.surname_score >= 0.5 for row in rows if row.bracketed_rows])
        >= 0.85
    )
    assert (
        np.mean(
            [
                r.surname_score < 0.5
                for r in rows
                if r.middle_word in first_names - last_names
            ]
        )
        >= 0.85
    )


def test_middle_words_are_counted(spark, data_dir):
    bracket_flags_by_word = {}
    for member in flatten_members(read_rows(data_dir, "address_book")):
        tokens = (member["display_name"] or "").split(" ")
        if len(tokens) == 3 and (word := re.sub("[()]", "", tokens[1]).lower()):
            bracket_flags_by_word.setdefault(word, []).append(tokens[1].startswith("("))
    scored_df = learned.learned_maiden_or_middle(spark, data_dir)
    scored_df = scored_df.where("surname_score BETWEEN 0 AND 1")
    expected = [
        (word, len(flags), sum(flags)) for word, flags in bracket_flags_by_word.items()
    ]
    assert bag(scored_df.drop("surname_score")) == bag(expected)
