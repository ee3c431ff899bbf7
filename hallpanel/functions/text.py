"""String cleaning used by the snapshot and page readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_

# The ampersand comes last, so that an escaped reference is decoded once.
REFERENCES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}
# Leading and trailing white space, including the ideographic space U+3000.
_EDGE_SPACE = r"^[\s　]+|[\s　]+$"


def strip_space(c) -> Column:
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def clean_counter(c, drop: str = r"[,+\s]") -> Column:
    """A counter cell as a long: separators, plus signs and spaces dropped;
    '-', empty or unparseable text becomes null."""
    cleaned = F.regexp_replace(col_(c), drop, "")
    return F.when(cleaned.isin("-", ""), F.lit(None).cast("long")).otherwise(cleaned.try_cast("long"))


def strip_tags(c) -> Column:
    """Inner text of an HTML fragment: tags removed, the usual character references decoded,
    surrounding white space trimmed."""
    text = F.regexp_replace(col_(c), r"<[^>]*>", "")
    for reference, character in REFERENCES.items():
        text = F.replace(text, F.lit(reference), F.lit(character))
    return strip_space(text)


def nonempty(c) -> Column:
    """Null instead of the empty string that regexp_extract returns on no match."""
    return F.nullif(col_(c), F.lit(""))


def ascii_lower(c) -> Column:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(col_(c), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
