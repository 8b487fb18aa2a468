"""Detect and redact credentials using only column expressions, without a shuffle.

Three regex patterns match known secret formats. Any other long token is flagged if the character
models in ``randomness`` classify it, or a separator-delimited substring of it, as random.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    floor,
    get,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from rollcall.llm.arrays import let, prefix_scan
from rollcall.llm.randomness import (
    RandomnessModel,
    fit_randomness_model,
    generate_labelled_samples,
)
from rollcall.sources.scratch import Scope

# Take substrings from pages of this many code points, as Spark scans linearly to each offset.
_PAGE_SIZE = 512


@dataclass(frozen=True)
class SecretDetector:
    """Detects matches of ``pattern`` whose capture ``group`` passes the ``accepts`` predicate.

    The group must end where the match ends.
    """

    kind: str
    pattern: str
    group: int = 0
    accepts: Callable[[Column], Column] = lambda value: lit(True)

    def spans(self, text: Column, rank: int, whole_matches: bool = False) -> Column:
        """Return ``(start, rank, end, kind)`` for each accepted leftmost non-overlapping match.

        Spark does not expose match offsets, so end offsets are computed as a prefix sum of the
        lengths of the matches and the gaps between them. Texts with no secret are searched once.
        """

        def extract_value(match: Column) -> Column:
            return (
                regexp_extract(match, self.pattern, self.group) if self.group else match
            )

        def build_span(match: Column, end: Column) -> Column:
            span = struct(
                (end - length(match if whole_matches else extract_value(match))).alias(
                    "start"
                ),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(self.kind).alias("kind"),
            )
            return when(self.accepts(extract_value(match)), span)

        def locate_matches(matches: Column) -> Column:
            gaps = F.slice(split(text, self.pattern), 1, size(matches))
            offset_deltas = zip_with(
                gaps, matches, lambda gap, match: length(gap) + length(match)
            )
            spans = array_compact(
                zip_with(matches, prefix_scan(offset_deltas, add), build_span)
            )
            has_secret = exists(
                matches, lambda match: self.accepts(extract_value(match))
            )
            return when(has_secret, spans).otherwise(array())

        return let(regexp_extract_all(text, lit(self.pattern), 0), locate_matches)


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

PATTERN_DETECTORS = (
    SecretDetector(
        "assign", _ASSIGNMENT_PATTERN, group=2, accepts=lambda value: length(value) >= 6
    ),
    SecretDetector("access", "AKIA[A-Z0-9]{16,}"),
    SecretDetector("hex", "[0-9a-f]{24,}"),
)


@dataclass(frozen=True)
class SecretScanner:
    """Runs the pattern detectors plus a model-based detector for secrets of kind ``random``.

    A ``random`` secret is a token of at least ``min_length`` key characters, including a letter,
    whose log-likelihood ratio is at least ``margin`` plus ``margin_per_char`` per character.
    Every separator-delimited substring is scored, so a key is still detected when joined to words
    by ``+``, ``/``, ``_`` or ``-``. The span includes those words, as they may be part of the key.
    """

    model: RandomnessModel
    min_length: int = 16
    margin: float = 6.0
    margin_per_char: float = 0.25

    @classmethod
    def trained_on(
        cls, docs: DataFrame, samples_per_kind: int = 10_000
    ) -> "SecretScanner":
        with Scope():
            return cls(
                fit_randomness_model(generate_labelled_samples(docs, samples_per_kind))
            )

    def spans(self, text: Column, whole_matches: bool = False) -> Column:
        """Return an array of ``(kind, start, end)`` sorted by start, then detector order.

        Spans of different kinds may overlap. Offsets are zero-based code point positions, and ends
        are exclusive. An assignment's span covers its value, or with ``whole_matches`` the entire
        match starting at its name.
        """

        def is_random(token: Column) -> Column:
            score = self.model.best_stretch(
                token, self.min_length, self.margin_per_char
            )
            return coalesce(score >= self.margin, lit(False))

        random_detector = SecretDetector(
            "random", f"[A-Za-z0-9+/_-]{{{self.min_length},}}", accepts=is_random
        )
        text = coalesce(text, lit(""))
        detectors = enumerate([*PATTERN_DETECTORS, random_detector])
        span_arrays = (
            detector.spans(text, rank, whole_matches) for rank, detector in detectors
        )
        return transform(
            sort_array(concat(*span_arrays)),
            lambda span: struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )

    def scan(self, docs: DataFrame, whole_matches: bool = False) -> DataFrame:
        """Return ``(doc_id, spans)`` for each input row, including rows with null or duplicate ids.

        Null and empty texts have no spans. Long texts are not truncated. Empty input returns no
        rows.
        """
        return docs.select(
            "doc_id", self.spans(col("text"), whole_matches).alias("spans")
        )

    def redact(self, docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
        """Replace each run of overlapping spans in the text with ``mask``. Null texts stay null."""
        text = col("text").cast("string")

        def apply_mask(spans: Column) -> Column:
            return when(size(spans) == 0, text).otherwise(
                array_join(_split_around_spans(text, spans), mask)
            )

        return docs.withColumn("text", let(self.spans(text), apply_mask))


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the text segments before, between and after the sorted ``spans``."""
    segment_starts = concat(array(lit(0)), prefix_scan(spans["end"], greatest))
    segment_ends = concat(spans["start"], array(length(text)))

    def extract_segments(pages: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            page_indices = sequence(floor(start / _PAGE_SIZE), floor(end / _PAGE_SIZE))
            joined_pages = array_join(
                transform(page_indices, lambda index: get(pages, index)), ""
            )
            return when(
                start <= end, substr(joined_pages, start % _PAGE_SIZE + 1, end - start)
            )

        return array_compact(zip_with(segment_starts, segment_ends, extract_segment))

    return let(
        regexp_extract_all(text, lit(f"(?s).{{{_PAGE_SIZE}}}|.+"), 0), extract_segments
    )
