"""Location and country-name expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.text import strip_whitespace


def location_key(col: Column) -> Column:
    """Country lookup key of a raw location.

    The last piece after splitting on U+0020 (the whole string when there is
    no space, the empty string when it ends in a space), stripped of white
    space and upper-cased.
    """
    return F.upper(strip_whitespace(F.substring_index(col, " ", -1)))


def country_name(col: Column) -> Column:
    """A listed country as loaded: stripped of surrounding white space, upper-cased."""
    return F.upper(strip_whitespace(col))


def normalize_name(col: Column) -> Column:
    """Upper-case, turn each run of non [A-Z0-9] characters into one space, trim."""
    return F.trim(F.regexp_replace(F.upper(col), "[^A-Z0-9]+", " "))
