"""Normalize and combine names, emails and phone numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    get,
    left,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    translate,
    upper,
    when,
)

from rollcall.functions.columns import ColumnOrName, as_column
from rollcall.functions.text import fold, nullify_placeholders, strip

# Sentinel values used in the stored tables for a missing email or phone.
EMAIL_PLACEHOLDER = "NONE"
PHONE_PLACEHOLDER = "None"


def middle_word(display_name: ColumnOrName) -> Column:
    """Return the second of exactly three tokens split on single spaces, else null. May be empty."""
    tokens = split(display_name, " ", -1)
    return when(size(tokens) == 3, get(tokens, 1))


def maiden_name(display_name: ColumnOrName) -> Column:
    """Extract the former surname from ``First (Former) Last``. A plain middle name also matches."""
    return translate(middle_word(display_name), "()", "")


def clean_email(email: ColumnOrName, keep_nulls: bool = False) -> Column:
    """Uppercase an email without trimming. Null becomes ``EMAIL_PLACEHOLDER`` unless ``keep_nulls``."""
    cleaned = upper(email)
    return cleaned if keep_nulls else coalesce(cleaned, lit(EMAIL_PLACEHOLDER))


def clean_phone(phone: ColumnOrName, keep_nulls: bool = False) -> Column:
    """Remove hyphens, then trim. Null becomes ``PHONE_PLACEHOLDER`` unless ``keep_nulls``."""
    cleaned = strip(replace(phone, lit("-")))
    return cleaned if keep_nulls else coalesce(cleaned, lit(PHONE_PLACEHOLDER))


def phone_digits(phone: ColumnOrName) -> Column:
    """Extract the ASCII digits of a phone number, or null if it has none."""
    return nullify_placeholders(regexp_replace(phone, "[^0-9]", ""), "")


def address(email: ColumnOrName) -> Column:
    """Normalize an email for identity matching. Return null if it has no ``@``."""
    return when(as_column(email).contains("@"), fold(email))


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Concatenate both names with a space. Nulls are treated as empty, and the space is kept."""
    return concat_ws("", first_name, lit(" "), last_name)


def lookup_name(
    first_name: ColumnOrName, former_name: ColumnOrName, last_name: ColumnOrName
) -> Column:
    """Build the full name used in personnel records, preferring the former surname if present."""
    return full_name(first_name, coalesce(former_name, last_name))


def initials(
    first_name: ColumnOrName, last_name: ColumnOrName, surname_letters: Column | int = 1
) -> Column:
    """Concatenate the first initial and a last-name prefix, preserving case: ``JS``, ``JSm``."""
    return concat_ws(
        "", left(first_name, lit(1)), left(last_name, lit(surname_letters))
    )
