"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's ``str.strip`` sees it: tab, line feed, vertical tab,
# form feed, carriage return, the four information separators, space, next line, no-break space, ogham space, the spaces
# U+2000 to U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space. Spark's ``trim`` removes
# only the ASCII space; a character trim over this set is as fast and needs no
# regular expression.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, keeping case and inner text."""
    c = F.col(col) if isinstance(col, str) else col
    # Most text begins and ends with a visible ASCII character; a trim over the set costs far more than to see that.
    visible = c.between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return F.when(visible, c).otherwise(F.btrim(c, F.lit(WHITE_SPACE)))


def clean_text(col: Column | str) -> Column:
    """Strip white space; the exact text ``nan`` (a pandas artefact) becomes NULL."""
    return F.nullif(strip_ws(col), F.lit("nan"))


def empty_to_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def fold_name(col: Column | str) -> Column:
    """Name comparison key: stripped, lower-cased, inner white space runs collapsed."""
    return F.lower(F.regexp_replace(strip_ws(col), r"(?U)[\s\p{Z}]+", " "))
