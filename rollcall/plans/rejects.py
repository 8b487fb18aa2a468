"""Reprocess contacts that were rejected by earlier jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rollcall.functions.json_values import parse_json_strings
from rollcall.functions.text import is_non_empty, strip

LOADED = "loaded"
CONTACT_FIELDS = ("email", "first_name", "last_name", "phone")


def repair_contacts(rejected_df: DataFrame) -> DataFrame:
    """Parse each JSON ``item`` into trimmed contact fields and add an ``outcome``.

    The outcome is ``loaded`` if the object has an email and both names, ``incomplete`` for any
    other object, and ``unparsable`` if the item is not a JSON object.
    """
    contact = col("_contact")
    is_complete = (
        col("email").contains("@")
        & is_non_empty("first_name")
        & is_non_empty("last_name")
    )
    outcome = (
        when(contact.isNull(), "unparsable")
        .when(is_complete, LOADED)
        .otherwise("incomplete")
    )
    return (
        rejected_df.withColumn("_contact", parse_json_strings("item", CONTACT_FIELDS))
        .withColumns({name: strip(contact[name]) for name in CONTACT_FIELDS})
        .withColumn("outcome", outcome)
        .drop("_contact")
    )
