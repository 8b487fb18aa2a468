"""Naive Bayes model over hashed byte trigrams that scores a text's likelihood per language."""

from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, nullif, regexp_extract

from rollcall.llm.batches import (
    to_list_array,
    iter_chunk_slices,
    map_texts,
    get_bytes_and_offsets,
)
from rollcall.llm.tables import bounded_sample
from rollcall.sources.scratch import Scope

UNDETERMINED = "und"

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# 2 ** 32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2654435769)
# Interpolation weight for smoothing each language towards the mean of all languages.
_POOLED_WEIGHT = 0.05
# Each byte appears in three trigrams and would otherwise be counted three times.
_TRIGRAM_OVERLAP = 3

# Map non-letter ASCII bytes to a space so that they act as word separators.
_BYTE_NORMALISATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)], np.uint32
)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log-probabilities, with one 256 KB row for each of ``languages``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, text: Column) -> Column:
        """Return one log-likelihood per language, all 0 for a text without letters.

        HTML entities are unescaped before scoring.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            buckets, text_indices = _hash_trigrams(texts)
            scores = [
                np.bincount(text_indices, row[buckets], len(texts))
                for row in self.log_probabilities
            ]
            offsets = np.arange(len(texts) + 1) * len(scores)
            return to_list_array(
                np.stack(scores, axis=1).ravel() / _TRIGRAM_OVERLAP, offsets
            )

        return map_texts(text, score_batch, "array<double>")


def primary_language(tag: Column) -> Column:
    """Extract the primary language subtag (``de`` from ``de-AT``), or null for an invalid tag."""
    return nullif(
        regexp_extract(lower(tag), r"^\s*([a-z]{2,3})(?![a-z0-9])", 1), lit("")
    )


def fit_language_model(
    docs_df: DataFrame, docs_per_language: int = 1000
) -> LanguageModel:
    """Train on a sample of ``(text, lang)``. Rows without a text or language tag are ignored.

    If there are no usable rows, the model contains only the language ``und``.
    """
    labelled_df = docs_df.select(
        primary_language(col("lang")).alias("lang"), col("text").cast("string")
    )
    with Scope():
        sample_df = bounded_sample(
            labelled_df.dropna(subset=["lang"]), docs_per_language, by=["lang"]
        )
        partial_counts_df = sample_df.mapInArrow(
            _count_trigrams, "lang string, bucket long, count long"
        )
        trigram_counts = (
            partial_counts_df.groupBy("lang", "bucket")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
    if not len(trigram_counts):
        return LanguageModel((UNDETERMINED,), np.zeros((1, _BUCKETS), np.float32))
    languages, language_indices = np.unique(
        trigram_counts["lang"].to_numpy(), return_inverse=True
    )
    counts = np.zeros((len(languages), _BUCKETS))
    counts[language_indices, trigram_counts["bucket"].to_numpy()] = trigram_counts[
        "count"
    ].to_numpy()
    probs = counts / counts.sum(axis=1, keepdims=True)
    smoothed_probs = (1 - _POOLED_WEIGHT) * probs + _POOLED_WEIGHT * (
        probs.mean(axis=0) + 1 / _BUCKETS
    ) / 2
    return LanguageModel(tuple(languages), np.log(smoothed_probs).astype(np.float32))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["text"])
    ):
        buckets, text_indices = _hash_trigrams(chunk["text"].fill_null(""))
        labels = chunk["lang"].dictionary_encode()
        flat_indices = (
            labels.indices.to_numpy().astype(np.int64)[text_indices] * _BUCKETS
            + buckets
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        languages = labels.dictionary.take(flat_indices // _BUCKETS)
        yield pa.record_batch(
            {"lang": languages, "bucket": flat_indices % _BUCKETS, "count": counts}
        )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of each trigram centred on a letter byte."""
    padded = [
        f" {unescape(text).lower()} ".replace("\xa0", " ") for text in texts.to_pylist()
    ]
    data, offsets = get_bytes_and_offsets(pa.array(padded, pa.string()))
    data = _BYTE_NORMALISATION_TABLE[data]
    in_word = data[1:-1] != ord(" ")
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[in_word]
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))[1:-1][in_word]
    return (trigrams * _HASH_MULTIPLIER >> (32 - _BUCKET_BITS)).astype(
        np.int64
    ), text_indices
