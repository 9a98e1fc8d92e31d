"""Text normalisation."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, translate


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def category() -> Column:
    """Return the product type, replacing null with ``unknown``."""
    return coalesce("product_type", lit("unknown")).alias("product_type")
