"""String normalization and comparison helpers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    lit,
    lower,
    rtrim,
    sequence,
    transform,
    when,
)

from rollcall.functions.columns import ColumnOrName, as_column

# Maps a value to its comparison key: ``fold`` or ``exact``.
Comparison = Callable[[ColumnOrName], Column]

# All Unicode whitespace (the highest is U+3000), plus the separators U+001C to U+001F.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def fold(text: ColumnOrName) -> Column:
    """Lowercase and remove trailing spaces, to match a case-insensitive database collation."""
    return lower(rtrim(text))


def exact(value: ColumnOrName) -> Column:
    """Return the value unchanged, for exact comparison."""
    return as_column(value)


def strip(text: ColumnOrName) -> Column:
    """Remove all leading and trailing whitespace; Spark's ``trim`` only removes U+0020."""
    return btrim(text, lit(WHITESPACE))


def is_non_empty(text: ColumnOrName) -> Column:
    """Return true if the text is neither null nor empty. The result is never null."""
    return coalesce(as_column(text) != "", lit(False))


def nullify_placeholders(text: ColumnOrName, *placeholders: str) -> Column:
    """Replace placeholder values with null."""
    column = as_column(text)
    return when(~column.isin(*placeholders), column)


def char_ngrams(text: ColumnOrName, length: int) -> Column:
    """Return the distinct n-grams of ``length`` code points, or null if the text is shorter."""
    column = as_column(text)
    start_positions = sequence(lit(1), F.length(column) - length + 1)
    ngrams = transform(start_positions, lambda start: column.substr(start, lit(length)))
    return when(F.length(column) >= length, array_distinct(ngrams))
