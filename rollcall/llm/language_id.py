"""Language identification for web pages by Bayesian fusion of four signals.

    posterior  ~  P(text | language) x P(declared | language) x P(language | host)

A host's prior is estimated from the text of its other pages and smoothed hierarchically: host
towards domain, domain towards suffix, and suffix towards the corpus and the language of the
suffix's country. The reliability of ``<html lang>`` is also estimated from the corpus.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    exp,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from rollcall.llm.arrays import let, numbers, total
from rollcall.llm.language_model import LanguageModel, primary_language
from rollcall.llm.tables import stage
from rollcall.operators.lookup import lookup

# Country-code TLDs in which each language is dominant.
COUNTRY_SUFFIXES = {
    "de": ("de", "at"),
    "en": ("uk", "us", "au", "nz", "ie"),
    "es": ("es", "mx", "ar", "cl", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("pt", "br"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

# Prior assumptions, which counts from the corpus can outweigh.
_COUNTRY_SHARE, _DECLARED_RIGHTLY = 0.8, 0.9

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
)
_DOMAIN_PATTERN = (
    r"(?<![^.])[^.]+\.(?:(?:co|com|org|net|ac|edu|gov)\.[a-z]{2}|[a-z][^.]*)$"
)
_SUFFIX_PATTERN = r"\.([a-z][^.]*)$"
_DECLARED_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([\w-]+)"""
_MARKUP_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)"
    r"|<[a-z/!?][^<>]*>"
    r"|&#x?[0-9a-f]{9,}"
)
_URL_LEVELS = ("suffix", "domain", "host")


def identify_languages(
    pages_df: DataFrame, model: LanguageModel, smoothing: float = 5.0
) -> DataFrame:
    """Predict the language of each ``(page_id, url, html)`` row.

    Returns one row per input row with ``page_id``, ``lang``, its ``probability``, and the signals
    ``text_lang``, ``declared``, ``site_lang``, ``host`` and ``suffix``.

    At each level of the URL hierarchy, the parent level has a pseudo-count of ``smoothing`` pages.
    A page is excluded from its own prior. Scripts, styles, comments, navigation and footers are
    stripped before scoring.

    Signals that are null, empty or unknown to the model are ignored, so a page with no signals gets
    the most common language in the corpus. Ties are broken alphabetically. Long pages are not
    truncated, ids may be null, and duplicate rows are counted separately. Empty input returns no
    rows.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    languages = model.languages
    signals_df = stage(_extract_language_signals(pages_df, model))
    vote_sums = array(*(F.sum(col("vote")[i]) for i in range(len(languages))))
    corpus_prior, declared_likelihood = _estimate_corpus_priors(
        signals_df.groupBy("claim").agg(vote_sums).collect(), languages, smoothing
    )

    host_votes_df = stage(
        signals_df.dropna(subset=["host"])
        .groupBy(*_URL_LEVELS)
        .agg(vote_sums.alias("vote"))
    )
    site_votes_df = host_votes_df.withColumnRenamed("vote", "host_votes")
    for level in ("domain", "suffix"):
        site_votes_df = lookup(
            site_votes_df,
            host_votes_df.groupBy(level).agg(vote_sums.alias(f"{level}_votes")),
            [level],
        )
    prior = _compute_country_prior(corpus_prior, languages)
    for level in _URL_LEVELS:
        prior = _smooth_votes(col(f"{level}_votes"), prior, smoothing)

    scored_df = lookup(
        signals_df, site_votes_df.drop("suffix", "domain"), ["host"]
    ).withColumn("prior", prior)
    scored_df = scored_df.withColumn(
        "posterior",
        _normalise_weights(
            _elementwise_product("prior", "likelihood", declared_likelihood)
        ),
    )

    def argmax_language(probs_col: str) -> Column:
        return get(
            lit(list(languages)), array_position(probs_col, array_max(probs_col)) - 1
        )

    return scored_df.select(
        "page_id",
        argmax_language("posterior").alias("lang"),
        array_max("posterior").alias("probability"),
        when(array_max("vote") > 0, argmax_language("vote")).alias("text_lang"),
        "declared",
        argmax_language("prior").alias("site_lang"),
        "host",
        "suffix",
    )


def _extract_language_signals(pages_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Extract the URL components, declared language and text likelihoods of each page.

    ``likelihood`` is normalised to sum to 1. ``vote`` is the same, but 0 for a page without text.
    ``claim`` is the index of the declared language in the model's languages, or -1.
    """

    def extract_or_null(value: Column, pattern: str, group: int = 1) -> Column:
        return nullif(regexp_extract(value, pattern, group), lit(""))

    html = col("html").cast("string")
    host = col("host")
    scores = col("scores")
    parsed_df = pages_df.select(
        "page_id",
        extract_or_null(lower("url"), _HOST_PATTERN).alias("host"),
        primary_language(extract_or_null(html, _DECLARED_LANG_PATTERN)).alias(
            "declared"
        ),
        model.log_likelihoods(regexp_replace(html, _MARKUP_PATTERN, " ")).alias(
            "scores"
        ),
    )
    relative_likelihoods = let(
        array_max(scores),
        lambda max_score: transform(scores, lambda score: exp(score - max_score)),
    )
    has_text = (array_min(scores) < 0).cast("double")
    declared_index = (
        zeroifnull(array_position(lit(list(model.languages)), col("declared"))) - 1
    )
    return (
        parsed_df.withColumn("likelihood", _normalise_weights(relative_likelihoods))
        .withColumn("vote", transform("likelihood", lambda prob: prob * has_text))
        .withColumn("claim", declared_index.cast("int"))
        .withColumns(
            {
                "domain": extract_or_null(host, _DOMAIN_PATTERN, 0),
                "suffix": extract_or_null(host, _SUFFIX_PATTERN),
            }
        )
        .drop("scores")
    )


def _estimate_corpus_priors(
    votes_by_declared: list[tuple[int, list[float]]],
    languages: Sequence[str],
    smoothing: float,
) -> tuple[np.ndarray, Column]:
    """Return the corpus language distribution and a column of P(declared | language)."""
    num_languages = len(languages)
    counts = np.zeros((num_languages + 1, num_languages))
    for declared_index, votes in votes_by_declared:
        counts[declared_index] = votes
    corpus_prior = (counts.sum(axis=0) + smoothing / num_languages) / (
        counts.sum() + smoothing
    )
    confusion_prior = (
        _DECLARED_RIGHTLY * np.eye(num_languages)
        + (1 - _DECLARED_RIGHTLY) / num_languages
    )
    confusion_counts = counts[:num_languages] + smoothing * confusion_prior
    likelihood_matrix = np.vstack(
        [np.ones(num_languages), confusion_counts / confusion_counts.sum(axis=0)]
    )
    likelihood_rows = array(*(numbers(row) for row in likelihood_matrix))
    return corpus_prior, likelihood_rows[col("claim") + 1]


def _compute_country_prior(
    corpus_prior: np.ndarray, languages: Sequence[str]
) -> Column:
    prior = numbers(corpus_prior)
    for one_hot, language in zip(np.eye(len(languages)), languages):
        if suffixes := COUNTRY_SUFFIXES.get(language):
            country_prior = numbers(
                _COUNTRY_SHARE * one_hot + (1 - _COUNTRY_SHARE) * corpus_prior
            )
            prior = when(col("suffix").isin(*suffixes), country_prior).otherwise(prior)
    return prior


def _smooth_votes(votes: Column, parent_prior: Column, smoothing: float) -> Column:
    leave_one_out_votes = zip_with(
        coalesce(votes, "vote"),
        "vote",
        lambda vote_sum, page_vote: F.abs(vote_sum - page_vote),
    )
    return _normalise_weights(
        zip_with(
            leave_one_out_votes,
            parent_prior,
            lambda count, prob: count + smoothing * prob,
        )
    )


def _elementwise_product(first: str, *others: Column | str) -> Column:
    return reduce(
        lambda left, right: zip_with(left, right, lambda a, b: a * b), others, first
    )


def _normalise_weights(weights: Column) -> Column:
    return let(
        weights,
        lambda values: let(
            total(values), lambda sum_: transform(values, lambda w: w / sum_)
        ),
    )
