"""Text fields cut out of parameter strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_topic(content: Column) -> Column:
    """Banner topic: the text after the first ``@{``, minus the last character.

    With ``p`` the 1-based position of ``@{`` (0 when absent) the topic is the
    ``max(length - p - 2, 0)`` characters from position ``p + 2``, counted in
    Unicode code points. Without ``@{`` this drops the first and the last
    character; the last one is cut even when it is not ``}``. Nothing is
    trimmed.
    """
    position = F.instr(content, "@{")
    length = F.greatest(F.length(content) - position - F.lit(2), F.lit(0))
    return F.substring(content, position + F.lit(2), length)


# Full-width forms of the printable ASCII characters (U+FF01 to U+FF5E) and the
# ideographic space, with the characters they stand for: the same code points
# shifted by 0xFEE0, and a plain space.
FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　"
HALF_WIDTH = "".join(chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)) + " "

# White space trimmed from both ends of a term.
EDGE_SPACE = r"^[ \t\n\r]+|[ \t\n\r]+$"


def normalize_term(term: Column) -> Column:
    """A typed text as it was meant: full-width letters, digits and signs as
    ASCII, the ideographic space as a space, outer white space removed.

    Case and inner spacing are kept, and the whole text is used, however long.
    """
    return F.regexp_replace(F.translate(term, FULL_WIDTH, HALF_WIDTH), EDGE_SPACE, "")


def search_key(term: Column) -> Column:
    """What a typed text searches for, whatever its spelling: full-width forms as ASCII, lower case, single blanks.

    White space of any kind counts, and there is none at either end.
    """
    plain = F.lower(F.translate(term, FULL_WIDTH, HALF_WIDTH))
    return F.trim(F.regexp_replace(plain, r"(?U)\s+", " "))
