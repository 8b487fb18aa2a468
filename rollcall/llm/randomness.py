"""Distinguish random strings from ordinary identifiers using two character-level Markov models."""

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    initcap,
    length,
    lit,
    lower,
    pmod,
    position,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from rollcall.llm.arrays import let, numbers, total
from rollcall.llm.tables import bounded_sample, stage

_SEPARATORS = "+/_-"

# Characters used in keys and tokens. State 0 represents the start and any other character.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    _SEPARATORS,
)
ALPHABET = "".join(_CHAR_CLASSES)
_NUM_STATES = len(ALPHABET) + 1
_CLASS_OF_STATE = ("^", *(chars for chars in _CHAR_CLASSES for _ in chars))

# Weight of the character-class estimate in each transition probability. This smoothing keeps a
# foreign word from being classified as random just because its bigrams are unseen.
_BACKOFF_WEIGHT = 0.25

# Common words in source code identifiers, so that any corpus yields some non-random samples.
CODE_WORDS = """
    get set add remove create update delete find load save read write open close parse build run
    start stop init check validate convert format handle process send receive fetch apply reset
    user name value key item list map index count size length type class object data file path
    folder table column row field query result request response client server service manager
    factory handler provider context config settings options default max min total number string
    buffer stream event message error exception status session connection timeout retry cache
    token secret password access auth api http url id test example your here with from to by for
    is has new old first last next current abstract base public private local global version
    source target input output main src lib docs images assets static java python json xml
""".split()

_CORPUS_WORD_PATTERN = r"(?<![\w+/=-])[A-Z]?[a-z]{2,30}(?![\w+/=-])"
_SAMPLES_PER_DOCUMENT = 50
_SEARCH_STATE_SCHEMA = "struct<ahead:double,behind:double,start:double,letter:int,lettered:double,best:double>"


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio, random string versus identifier, of each state transition."""

    step_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score ``token``; positive means it is more likely a random string than an identifier."""
        return let(
            numbers(self.step_ratios),
            lambda ratios: total(
                transform(
                    _encode_transitions(token), lambda transition: ratios[transition]
                )
            ),
        )

    def best_stretch(
        self, token: Column, min_length: int, cost_per_char: float
    ) -> Column:
        """Return the highest score of any candidate substring of ``token``, or null if it has none.

        A candidate is a run of separator-delimited parts with at least ``min_length`` characters,
        including a letter. Its score is its log-likelihood ratio as a standalone string, minus
        ``cost_per_char`` times its length.

        Scores are differences of prefix sums, so a single pass finds the maximum. In the
        accumulator, ``ahead`` is the prefix sum at the candidate's end and ``behind`` the sum at
        its latest possible start. ``start`` is the contribution of the best start so far, and
        ``lettered`` is the same for starts that are followed by a letter.
        """

        def is_boundary(state: Column) -> Column:
            return ~zeroifnull(state).between(1, len(ALPHABET) - len(_SEPARATORS))

        def find_best_score(ratios: Column, transitions: Column) -> Column:
            def score_transition(transition: Column) -> Column:
                return ratios[transition] - cost_per_char

            def update_state(acc: Column, pos: Column) -> Column:
                start_pos = pos - min_length + 1
                start_transition = get(transitions, start_pos)
                end_sum = acc.ahead + score_transition(transitions[pos])
                start_sum = acc.behind + coalesce(
                    score_transition(start_transition), lit(0.0)
                )
                start_score = when(
                    is_boundary(floor(start_transition / _NUM_STATES)),
                    score_transition(start_transition % _NUM_STATES) - start_sum,
                )
                best_start = greatest(acc.start, start_score)
                is_letter = (transitions[pos] % _NUM_STATES).between(
                    1, len(string.ascii_letters)
                )
                last_letter_pos = when(is_letter, pos).otherwise(acc.letter)
                best_valid_start = when(
                    last_letter_pos >= start_pos, best_start
                ).otherwise(acc.lettered)
                candidate_score = when(
                    is_boundary(get(transitions, pos + 1) % _NUM_STATES),
                    best_valid_start + end_sum,
                )
                best_score = greatest(acc.best, candidate_score)
                return struct(
                    end_sum,
                    start_sum,
                    best_start,
                    last_letter_pos,
                    best_valid_start,
                    best_score,
                ).cast(_SEARCH_STATE_SCHEMA)

            positions = sequence(lit(0), size(transitions) - 1)
            initial_state = struct(*map(lit, (0, 0, None, None, None, None))).cast(
                _SEARCH_STATE_SCHEMA
            )
            return aggregate(
                positions, initial_state, update_state, lambda acc: acc.best
            )

        return let(
            numbers(self.step_ratios),
            lambda ratios: let(
                _encode_transitions(token),
                lambda transitions: find_best_score(ratios, transitions),
            ),
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train on ``(sample, is_random)``; rows with a null are ignored.

    Only transition counts are collected, at most 2 x 67 x 67. With no samples, all scores are 0.
    """
    transitions_df = samples.select(
        "is_random", explode(_encode_transitions(col("sample"))).alias("step")
    ).dropna()
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, count in (
        transitions_df.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][divmod(transition, _NUM_STATES)] = count
    prob_pairs = zip(
        _compute_transition_probabilities(counts[True]),
        _compute_transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(log(p_random / p_identifier) for p_random, p_identifier in prob_pairs)
    )


def generate_labelled_samples(docs: DataFrame, per_kind: int = 10_000) -> DataFrame:
    """Generate ``(sample, is_random)`` training data for a corpus with no hand-labelled secrets.

    Produces up to ``per_kind`` samples of each kind: hash digests in common key encodings,
    identifiers built from ``CODE_WORDS``, and identifiers built from words sampled from ``docs``.
    The last kind teaches the model what long words look like in the corpus's languages.
    """
    seeds_df = docs.sparkSession.range(per_kind)
    random_df = seeds_df.select(
        _generate_random_string(col("id")).alias("sample"), lit(True).alias("is_random")
    )

    word_indices = (pmod(xxhash64("id", lit(pos)), len(CODE_WORDS)) for pos in range(3))
    code_words_df = seeds_df.select(
        array(*(get(lit(CODE_WORDS), index) for index in word_indices)).alias("words")
    )
    texts_df = bounded_sample(
        docs.select("text"), -(-per_kind // _SAMPLES_PER_DOCUMENT)
    )
    words = array_join(regexp_extract_all("text", lit(_CORPUS_WORD_PATTERN), 0), " ")
    phrases_df = texts_df.select(
        explode(regexp_extract_all(words, lit(r"\S+ \S+ \S+"), 0))
    )
    corpus_words_df = bounded_sample(stage(phrases_df), per_kind).select(
        split("col", " ").alias("words")
    )

    identifier = _generate_identifier(col("words")).alias("sample")
    identifiers_df = code_words_df.union(corpus_words_df).select(
        identifier, lit(False).alias("is_random")
    )
    return random_df.union(identifiers_df)


def _compute_transition_probabilities(
    counts: Counter[tuple[int, int]],
) -> Iterator[float]:
    """Yield P(dst | src) for all state pairs in order, with add-one smoothing."""
    transitions = list(product(range(_NUM_STATES), repeat=2))
    state_totals = Counter()
    class_totals = Counter()
    class_pair_counts = Counter()
    for src, dst in transitions:
        count = counts[src, dst] + 1
        state_totals[src] += count
        class_totals[_CLASS_OF_STATE[src]] += count
        class_pair_counts[_CLASS_OF_STATE[src], _CLASS_OF_STATE[dst]] += count
    for src, dst in transitions:
        src_class = _CLASS_OF_STATE[src]
        dst_class = _CLASS_OF_STATE[dst]
        class_prob = class_pair_counts[src_class, dst_class] / class_totals[src_class]
        state_prob = (counts[src, dst] + 1) / state_totals[src]
        yield (1 - _BACKOFF_WEIGHT) * state_prob + _BACKOFF_WEIGHT * class_prob / len(
            dst_class
        )


def _encode_transitions(token: Column) -> Column:
    """Encode the transition into each character as ``src * _NUM_STATES + dst``."""
    states = transform(split(token, ""), lambda char: position(char, lit(ALPHABET)))
    return let(
        states,
        lambda state_ids: transform(
            state_ids,
            lambda dst, pos: zeroifnull(get(state_ids, pos - 1)) * _NUM_STATES + dst,
        ),
    )


def _generate_random_string(seed: Column) -> Column:
    hex_digest = sha2(seed.cast("string"), 256)
    base64 = translate(F.base64(unhex(hex_digest)), "=", "")
    base62 = translate(base64, "+/", "")
    encodings = (
        hex_digest,
        upper(hex_digest),
        base64,
        translate(base64, "+/", "-_"),
        base62,
        upper(base62),
        lower(base62),
    )
    return substring(get(array(*encodings), seed % len(encodings)), 1, 32)


def _generate_identifier(words: Column) -> Column:
    snake_case = lower(array_join(words, "_"))
    camel_case = array_join(transform(words, initcap), "")
    number = pmod(
        F.hash(words), F.pow(10, 1 + length(snake_case) % 8).cast("int")
    ).cast("string")
    styles = (
        snake_case,
        upper(snake_case),
        camel_case,
        translate(snake_case, "_", ""),
        translate(snake_case, "_", "-"),
        concat_ws("/", words, number),
        concat_ws("_", number, snake_case),
        concat(camel_case, number),
    )
    return get(array(*styles), pmod(xxhash64(words), len(styles)))
