"""Exact full-text metrics used as input to the quality rules."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from rollcall.llm.batches import dictionary_encode_items, map_texts, split_words

TEXT_METRICS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_lines": "lines that hold a word",
    "n_dup_lines": "those of them that equal an earlier line",
    "n_repeat_words": "words in three-word phrases that occur twice or more",
    "n_echo_words": "words that equal the one before",
    "n_plain_words": "words made of letters, with ordinary punctuation around them",
    "n_stop_words": "words that are on the stop word list",
    "n_upper_words": "words in capitals",
    "n_mark_runs": "words with several symbols or exclamation marks in a row",
}

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was with as on be by are this from have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine
    de la le et les du un une que est pour qui dans par pas au sur
    el en y los se del las por con no su para es al lo
""".split()

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_PLAIN_WORD_PATTERN = r"""^[("'“‘„«¿¡]*[\pL\pM]+([-'’，、。][\pL\pM]+)*[)"'”’»]*[.,;:]*[!?。]?[)"'”’»]*$"""
_REPEATED_PUNCTUATION_PATTERN = r"[!?#*$%&|<>=~^]{2}"


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of all ``TEXT_METRICS``. Every metric is 0 for null text."""
    return map_texts(
        text,
        _compute_batch_metrics,
        f"struct<{', '.join(f'{name}: long' for name in TEXT_METRICS)}>",
    )


def _compute_batch_metrics(texts: pa.Array) -> pa.StructArray:
    words, word_text_indices = split_words(texts)
    vocabulary = words.dictionary
    vocab_indices = words.indices.to_numpy()

    def sum_word_values(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_text_indices, values, len(texts))

    def sum_vocab_values(values: pa.Array) -> np.ndarray:
        return sum_word_values(values.to_numpy(zero_copy_only=False)[vocab_indices])

    lines = pc.split_pattern(texts, "\n")
    lines, line_text_indices = dictionary_encode_items(
        lines, pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    )
    is_duplicate_line = pd.Index(
        _encode_items_per_text(lines, line_text_indices)
    ).duplicated()
    word_ids = _encode_items_per_text(words, word_text_indices)
    metrics = {
        "n_words": np.bincount(word_text_indices, minlength=len(texts)),
        "word_chars": sum_vocab_values(pc.utf8_length(vocabulary)),
        "n_symbols": pc.count_substring_regex(texts, _SYMBOL_PATTERN).to_numpy(),
        "n_lines": np.bincount(line_text_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(
            line_text_indices[is_duplicate_line], minlength=len(texts)
        ),
        "n_repeat_words": sum_word_values(_flag_repeated_ngrams(word_ids)),
        "n_echo_words": sum_word_values(np.diff(word_ids, prepend=-1) == 0),
        "n_plain_words": sum_vocab_values(
            pc.match_substring_regex(vocabulary, _PLAIN_WORD_PATTERN)
        ),
        "n_stop_words": sum_vocab_values(
            pc.is_in(pc.utf8_lower(vocabulary), pa.array(STOP_WORDS))
        ),
        "n_upper_words": sum_vocab_values(pc.utf8_is_upper(vocabulary)),
        "n_mark_runs": sum_vocab_values(
            pc.match_substring_regex(vocabulary, _REPEATED_PUNCTUATION_PATTERN)
        ),
    }
    columns = [metrics[name].astype(np.int64) for name in TEXT_METRICS]
    return pa.StructArray.from_arrays(columns, list(TEXT_METRICS))


def _encode_items_per_text(
    items: pa.DictionaryArray, text_indices: np.ndarray
) -> np.ndarray:
    """Assign an integer id below ``len(items)`` to each distinct (text, item) pair."""
    return pd.factorize(
        text_indices * len(items.dictionary) + items.indices.to_numpy()
    )[0]


def _flag_repeated_ngrams(word_ids: np.ndarray) -> np.ndarray:
    bigram_ids = pd.factorize(word_ids[:-2] * len(word_ids) + word_ids[1:-1])[0]
    repeat_starts = np.flatnonzero(
        pd.Index(bigram_ids * len(word_ids) + word_ids[2:]).duplicated(keep=False)
    )
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    in_repeated_trigram[repeat_starts[:, None] + np.arange(3)] = True
    return in_repeated_trigram
