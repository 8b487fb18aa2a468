"""Unsupervised estimation of per-field match weights for record linkage.

Fits the Fellegi-Sunter (1969) model by expectation maximisation. The input is the frequency of
each of the 16 agreement patterns, which takes a single scan regardless of table size.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, log2

from rollcall.functions.people import EMAIL_PLACEHOLDER, phone_digits
from rollcall.functions.text import fold, nullify_placeholders
from rollcall.operators.frames import create_small_df

FIELDS = ("email", "first_name", "last_name", "phone")

# Initial EM estimates: match proportion, m probability and u probability.
_INITIAL_PARAMS = (0.5, 0.9, 0.1)
# Clip probabilities away from 0 and 1, where the weights would be infinite.
_PROBABILITY_BOUNDS = (0.000001, 0.999999)


def estimate_match_weights(pairs: DataFrame, iterations: int = 25) -> DataFrame:
    """Estimate each field's m and u probabilities and its log2 match weights.

    m and u are the agreement rates among matches and non-matches, respectively. ``pairs`` must
    contain each field twice, prefixed ``c_`` and ``r_``.
    """
    pattern_counts = sorted(
        pairs.groupBy(*map(_field_matches, FIELDS)).count().collect()
    )
    rows = []
    if pattern_counts:
        pattern_matrix = np.array(pattern_counts, dtype=float)
        match_share, m, u = _fit(
            pattern_matrix[:, :-1], pattern_matrix[:, -1], iterations
        )
        rows = [
            (name, match_share, *probabilities)
            for name, *probabilities in zip(FIELDS, m, u)
        ]
    params_df = create_small_df(
        pairs.sparkSession,
        rows,
        "field_name string, match_share double, m_prob double, u_prob double",
    )
    m_prob, u_prob = col("m_prob"), col("u_prob")
    return params_df.withColumns(
        {
            "agree_weight": log2(m_prob / u_prob),
            "disagree_weight": log2((1 - m_prob) / (1 - u_prob)),
        }
    )


def _field_matches(field: str) -> Column:
    def normalise(column: str) -> Column:
        if field == "phone":
            return phone_digits(column)
        return nullify_placeholders(fold(column), "", EMAIL_PLACEHOLDER.lower())

    return (
        (normalise(f"c_{field}") == normalise(f"r_{field}"))
        .eqNullSafe(True)
        .alias(field)
    )


def _fit(
    patterns: np.ndarray, counts: np.ndarray, iterations: int
) -> tuple[float, np.ndarray, np.ndarray]:
    match_share = _INITIAL_PARAMS[0]
    m = np.full(len(FIELDS), _INITIAL_PARAMS[1])
    u = np.full(len(FIELDS), _INITIAL_PARAMS[2])
    for _ in range(iterations):
        p_match = match_share * np.where(patterns, m, 1 - m).prod(axis=1)
        p_non_match = (1 - match_share) * np.where(patterns, u, 1 - u).prod(axis=1)
        matches = counts * p_match / (p_match + p_non_match)
        non_matches = counts * p_non_match / (p_match + p_non_match)
        match_share = np.clip(matches.sum() / counts.sum(), *_PROBABILITY_BOUNDS)
        m = np.clip(matches @ patterns / matches.sum(), *_PROBABILITY_BOUNDS)
        u = np.clip(non_matches @ patterns / non_matches.sum(), *_PROBABILITY_BOUNDS)
    return match_share, m, u
