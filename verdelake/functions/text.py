"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad to hair space (U+2000-U+200A), line separator, paragraph separator,
# narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\u000b\u000c\r \u0085  "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)


def trim_ws(c: Column | str) -> Column:
    """Strip every leading and trailing Unicode white-space character.

    Inner white space and case are kept; null stays null and blank text becomes
    empty text. Runs as a JVM string function inside whole-stage codegen.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(WHITESPACE))
