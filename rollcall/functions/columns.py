"""Helpers for converting column names to Columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
