"""Column functions for text cleaning. All run inside the JVM (no Python UDF)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatekit.schemas import NULL_TOKENS, TEXT_SENTINELS

# Unicode White_Space: U+0009..U+000D, U+0085 and the separator categories
# (spaces, line and paragraph separators). Written as an explicit class so
# the same pattern means the same thing in every regex engine.
WHITE_SPACE = r"[\x{09}-\x{0D}\x{85}\p{Z}]"

# The same 25 characters as code points: tab, line feed, vertical tab, form
# feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow
# no-break space, medium mathematical space, ideographic space.
WHITE_SPACE_CODE_POINTS = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008,
    0x2009, 0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)
WHITE_SPACE_CHARS = "".join(chr(c) for c in WHITE_SPACE_CODE_POINTS)


def null_tokens(col: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null when the exact, untrimmed text is one of the null tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(list(tokens)), c)


def strip_white_space(col: Column | str) -> Column:
    """Remove all leading and trailing Unicode white space (no regex)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE_CHARS))


def null_if_in(col: Column | str, values: Iterable[str] = TEXT_SENTINELS) -> Column:
    """Null when the text is exactly one of ``values`` (case-sensitive)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(list(values)), c)




def fold_spaces_lower(col: Column | str) -> Column:
    """Lower case, white-space runs as one space, trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    collapsed = F.regexp_replace(F.lower(c), f"{WHITE_SPACE}+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")
