"""Text expressions: tokenising, word extraction and white-space handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts, as a Java regex class body.
WHITESPACE_CLASS = (
    "\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)

# The same characters, as text.
WHITESPACE = "".join(
    map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

# A word of a post text for keyword matching: a maximal run of letters and
# digits of any script.
WORD_PATTERN = "[\\p{L}\\p{N}]+"


def has_ascii_alnum(col: Column) -> Column:
    """True when the string holds an ASCII letter or digit; NULL stays NULL."""
    return col.rlike("[a-zA-Z0-9]")


def split_tokens(col: Column) -> Column:
    """Split on the single space U+0020 only, keeping empty tokens."""
    return F.split(col, " ", -1)


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.trim(col, F.lit(WHITESPACE))


def text_words(col: Column) -> Column:
    """Distinct words of a text: runs of letters and digits in its lower-cased form."""
    return F.array_distinct(F.regexp_extract_all(F.lower(col), F.lit(WORD_PATTERN), 0))


def normalize_phrase(col: Column) -> Column:
    """A tracked phrase trimmed, lower-cased, inner white space collapsed to one space."""
    ws = WHITESPACE_CLASS
    return F.regexp_replace(F.lower(strip_whitespace(col)), f"[{ws}]+", " ")


def phrase_words(col: Column) -> Column:
    """Distinct words of a normalised phrase; empty for an empty phrase."""
    norm = normalize_phrase(col)
    return F.when(norm == "", F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.split(norm, " ", -1))
    )
