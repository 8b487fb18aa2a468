"""Queries that train a model and apply it."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.learning import match_model
from rollcall.learning.match_weights import estimate_match_weights
from rollcall.learning.roster_links import propose_links
from rollcall.learning.surnames import score_middle_words
from rollcall.plans.contacts import explode_members
from rollcall.queries.dataset import Dataset


def learned_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a match model on manual review labels, and score every candidate pair."""
    data = Dataset(spark, data_dir)
    model, scores_df = match_model.train_and_score(data["match_reviews"])
    with data.warehouse().transaction() as txn:
        match_model.save(txn, model)
    return scores_df


def learned_roster_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the match model to propose an existing roster row for contacts classified as new."""
    data = Dataset(spark, data_dir)
    return propose_links(
        match_model.train(data["match_reviews"]), data["roster"], data.contacts()
    )


def learned_match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate match weights for email, first name, last name and phone without labels."""
    return estimate_match_weights(Dataset(spark, data_dir)["match_reviews"])


def learned_maiden_or_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each middle word of a display name is a surname, not a middle name."""
    return score_middle_words(explode_members(Dataset(spark, data_dir).pages()))
