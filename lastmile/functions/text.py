"""Text rules for zipcodes, tracking numbers and integer references."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, because $ also matches before a final line break.
# A zipcode is four ASCII digits followed by one capital letter written twice.
ZIPCODE_PATTERN = r"^[0-9]{4}([A-Z])\1\z"

# Tracking numbers are this prefix followed by exactly ten digits.
TRACKING_PREFIX = "JVLG"
TRACKING_PATTERN = r"^JVLG[0-9]{10}\z"

SIGNED_DECIMAL_PATTERN = r"^-?[0-9]+\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def tracking_number(n: Column) -> Column:
    """Prefix plus the number as ten zero-padded digits. ``format_string``
    widens instead of truncating if a number ever needs more digits."""
    return F.format_string(TRACKING_PREFIX + "%010d", n.cast("long"))


def tracking_value(tn: Column) -> Column:
    """The numeric part of a well-formed tracking number, else null."""
    return F.when(tn.rlike(TRACKING_PATTERN), F.substring(tn, len(TRACKING_PREFIX) + 1, 10).cast("long"))


def strip_spaces(text: Column) -> Column:
    """Remove leading and trailing space characters only."""
    return F.trim(text)


def signed_long(text: Column) -> Column:
    """Value of an optional minus sign and decimal digits that fits 64 bits."""
    return F.when(text.rlike(SIGNED_DECIMAL_PATTERN), text.try_cast("long"))


def is_zipcode(text: Column) -> Column:
    return F.coalesce(text.rlike(ZIPCODE_PATTERN), F.lit(False))


def zipcode_area(zipcode: Column) -> Column:
    """First two characters of a zipcode; null when shorter or missing."""
    return F.when(F.length(zipcode) >= 2, F.substring(zipcode, 1, 2))
