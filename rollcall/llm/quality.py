"""Quality filtering by weak supervision.

Heuristic rules vote a document good or junk, or abstain. Expectation-maximisation estimates each
rule's per-class accuracy from the agreement between rules, without labels (Dawid and Skene, 1979).
Each document is then scored by its posterior probability of being good, so a single unreliable rule
cannot reject it, as it could if every rule had to pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, get, lit, when

from rollcall.llm.tables import stage, row_as_struct
from rollcall.llm.text_measures import compute_text_metrics

GOOD, ABSTAIN, JUNK = 1, 0, -1

# Shorter texts are rejected outright, and all rules abstain on them.
MIN_WORDS = 50


@dataclass(frozen=True)
class QualityRule:
    """A labelling function that votes on ``measure``, a SQL expression over the text metrics.

    Votes good at or beyond the ``good`` threshold, junk at or beyond the ``junk`` threshold, and
    abstains in between.
    """

    name: str
    measure: str
    good: float
    junk: float

    def vote(self) -> Column:
        junk_score = (expr(self.measure) - self.good) / (self.junk - self.good)
        vote = when(col("n_words") < MIN_WORDS, ABSTAIN)
        return (
            vote.when(junk_score <= 0, GOOD)
            .when(junk_score >= 1, JUNK)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("symbols", "n_symbols / n_words", good=0.03, junk=0.1),
    QualityRule("plain_words", "n_plain_words / n_words", good=0.85, junk=0.7),
    QualityRule("stop_words", "n_stop_words / n_words", good=0.1, junk=0.05),
    QualityRule("shouting", "n_upper_words / n_words", good=0.1, junk=0.4),
    QualityRule("mark_runs", "n_mark_runs / n_words", good=0.03, junk=0.2),
    QualityRule("word_length", "abs(word_chars / n_words - 6.5)", good=2.5, junk=3.5),
    QualityRule("repeated_phrases", "n_repeat_words / n_words", good=0.25, junk=0.5),
    QualityRule("repeated_lines", "n_dup_lines / n_lines", good=0.3, junk=0.6),
    QualityRule("stutter", "n_echo_words / n_words", good=0.05, junk=0.2),
)

# Priors for the model parameters, and their weight as a pseudo-count of documents.
_PRIOR_GOOD_SHARE = 0.85
_PRIOR_ON_GOOD = 0.97
_PRIOR_ON_JUNK = 0.5
_PRIOR_WEIGHT = 20

# These bounds stop a vote from counting as evidence for the opposite class or as certain, so a
# corpus without junk is not forced into two classes.
_GOOD_SHARE = (0.05, 0.99)
_ON_GOOD = (0.75, 0.99)
_ON_JUNK = (0.3, 0.95)
_TOLERANCE, _MAX_ITERATIONS = 1e-9, 1000


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and on junk documents."""

    good_share: float
    on_good: np.ndarray
    on_junk: np.ndarray

    def evidence(self) -> np.ndarray:
        """Return one row per rule: the log odds of good added by a junk, abstain and good vote."""
        junk_vote_weight = np.log((1 - self.on_good) / self.on_junk)
        good_vote_weight = np.log(self.on_good / (1 - self.on_junk))
        return np.stack(
            [junk_vote_weight, np.zeros_like(junk_vote_weight), good_vote_weight],
            axis=1,
        )

    def prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))


def fit_label_model(
    metrics_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> LabelModel:
    """Estimate the rule accuracies from all rows of text metrics.

    Only the count of each vote pattern is collected to the driver. These counts are sufficient
    statistics for the estimate, and there are at most 3 ** len(rules) of them.
    """
    patterns = metrics_df.groupBy(
        array(*(rule.vote() for rule in rules)).alias("votes")
    ).count()
    patterns = sorted(row for row in patterns.collect() if any(row["votes"]))
    votes = np.array([row["votes"] for row in patterns], int).reshape(-1, len(rules))
    counts = np.array([row["count"] for row in patterns], float)

    def estimate_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float, bounds: tuple
    ) -> np.ndarray:
        return np.clip(
            (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT), *bounds
        )

    def run_m_step(good: np.ndarray, junk: np.ndarray) -> LabelModel:
        return LabelModel(
            float(
                estimate_rate(
                    good.sum(), (good + junk).sum(), _PRIOR_GOOD_SHARE, _GOOD_SHARE
                )
            ),
            estimate_rate(
                good @ (votes == GOOD),
                good @ (votes != ABSTAIN),
                _PRIOR_ON_GOOD,
                _ON_GOOD,
            ),
            estimate_rate(
                junk @ (votes == JUNK),
                junk @ (votes != ABSTAIN),
                _PRIOR_ON_JUNK,
                _ON_JUNK,
            ),
        )

    posterior = np.zeros(len(counts))
    model = run_m_step(posterior, posterior)
    for _ in range(_MAX_ITERATIONS):
        evidence = model.evidence()[np.arange(len(rules)), votes - JUNK].sum(axis=1)
        prev_posterior = posterior
        posterior = 1 / (1 + np.exp(-model.prior_log_odds() - evidence))
        model = run_m_step(counts * posterior, counts * (1 - posterior))
        if np.allclose(prev_posterior, posterior, rtol=0, atol=_TOLERANCE):
            break
    return model


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, cutoff: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the text metrics, ``base_failed``, ``quality`` and ``kept`` for each row.

    ``base_failed`` flags texts under 50 words or with over half their words in repeated phrases.
    The rest are ``kept`` if ``quality``, the probability of being good, is at least ``cutoff``.

    Null and empty texts get 0 for every metric and fail. Long texts are not truncated. Rows with
    null or duplicate ids are scored like any other. Empty input returns no rows.
    """
    return _add_quality_scores(docs, col("doc_id"), rules, cutoff).withColumnRenamed(
        "payload", "doc_id"
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, cutoff: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` keeps, unchanged. The text is never shuffled."""
    return (
        _add_quality_scores(docs, row_as_struct(docs), rules, cutoff)
        .where("kept")
        .select("payload.*")
    )


def _add_quality_scores(
    docs: DataFrame, payload: Column, rules: Sequence[QualityRule], cutoff: float
) -> DataFrame:
    metrics_df = docs.select(
        payload.alias("payload"), compute_text_metrics(col("text")).alias("measures")
    )
    metrics_df = stage(metrics_df).select("payload", "measures.*")
    model = fit_label_model(metrics_df, rules)
    log_odds = lit(model.prior_log_odds())
    for rule, evidence in zip(rules, model.evidence().tolist()):
        log_odds += get(lit(evidence), rule.vote() - JUNK)
    base_failed = (col("n_words") < MIN_WORDS) | (
        2 * col("n_repeat_words") > col("n_words")
    )
    scored_df = metrics_df.withColumns(
        {"base_failed": base_failed, "quality": 1 / (1 + exp(-log_odds))}
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= cutoff)
    )
