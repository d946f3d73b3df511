"""String normalization for ids and codes."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (the highest is U+3000). Excludes tabs and line breaks.
SPACE_SEPARATORS = "".join(
    character
    for character in map(chr, range(0x3001))
    if unicodedata.category(character) == "Zs"
)


def trim_spaces(text: Column) -> Column:
    """Trim leading and trailing Unicode space separators."""
    # Fast path: nearly all values are ASCII, where a plain trim is several times faster.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.trim(text)).otherwise(
        F.btrim(text, F.lit(SPACE_SEPARATORS))
    )


def blank_to_null(text: Column) -> Column:
    """Trim ``text`` and convert empty strings to null, preserving case."""
    return F.nullif(trim_spaces(text), F.lit(""))


def normalize_code(text: Column) -> Column:
    """Trim and uppercase a store or SKU code. Blank codes become empty strings, not null."""
    return F.upper(trim_spaces(text))
