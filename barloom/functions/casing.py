"""Case conversion helpers. Spark's built-ins spend seconds building Unicode tables on first use in each JVM."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, octet_length, translate, when


def upper(text: Column | str) -> Column:
    """Convert Unicode text to upper case, with an ASCII fast path that avoids building the Unicode tables."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, translate(text, ascii_lowercase, ascii_uppercase)).otherwise(
        F.upper(text)
    )


def ascii_lower(text: Column) -> Column:
    """Convert ASCII letters to lower case for matching against ASCII names. Other characters are unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)
