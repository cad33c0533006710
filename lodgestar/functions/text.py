"""Text normalization functions for comparing user-entered strings."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgestar.functions.columns import ColumnOrName, as_column

# Every code point with the Unicode White_Space property, including no-break spaces.
WHITE_SPACE_CODES = (
    *range(0x0009, 0x000E),
    0x0020,
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, WHITE_SPACE_CODES))

# Maps each accented Latin letter to the base letter of its NFD decomposition.
ACCENT_FOLDING_MAP = {
    letter: parts[0]
    for letter in map(chr, (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)))
    if len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def or_default(text: ColumnOrName, default: str = "") -> Column:
    return F.coalesce(text, F.lit(default))


def normalized(text: ColumnOrName) -> Column:
    """Lowercase the text and trim surrounding whitespace. Null becomes an empty string."""
    return F.lower(F.btrim(or_default(text), F.lit(WHITE_SPACE)))


def strip_accents(text: ColumnOrName) -> Column:
    """Remove accents from Latin letters, handling both precomposed characters and combining marks."""
    folded = F.translate(
        text, "".join(ACCENT_FOLDING_MAP), "".join(ACCENT_FOLDING_MAP.values())
    )
    return F.regexp_replace(folded, r"\p{InCombiningDiacriticalMarks}", "")


def remove_char_at(text: ColumnOrName, position: ColumnOrName) -> Column:
    """Remove the code point at the 1-based ``position``. Position 0 leaves the text unchanged."""
    position = as_column(position)
    return F.concat(F.left(text, position - 1), F.substr(text, position + 1))
