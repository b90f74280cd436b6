"""Column functions for cleaning listing text and normalising keys.

Every function maps Columns to a Column and runs inside Spark's generated
code; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that the strip rules remove: space, tab, LF, VT, FF, CR.
_WS = r"[ \t\n\x0B\f\r]"
_EDGE_WS = rf"^{_WS}+|{_WS}+\z"

# Markup removed from HTML descriptions. A script or style element keeps its
# inner text verbatim (group 1); comments, tags (with quoted attribute values
# skipped) and character entities are deleted. The possessive quantifiers
# keep a long unclosed tag from exhausting the regex engine's stack.
HTML_MARKUP = (
    r"""(?is)<(?:script|style)\b(?:"[^"]*"|'[^']*'|[^'">]++)*+>(.*?)</(?:script|style)\s*>"""
    r"|<!--.*?-->"
    r"""|<[!?/]?[a-z](?:"[^"]*"|'[^']*'|[^'">]++)*+>"""
    r"|&#?[a-z0-9]+;"
)

# A word the weighted jobs keep: only Unicode letters and numbers.
_LETTERS_AND_NUMBERS = r"\A[\p{L}\p{N}]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_non_ascii(c: Column | str) -> Column:
    """Delete every character above U+007F; no transliteration."""
    return F.regexp_replace(_col(c), r"[^\x00-\x7F]", "")


def replace_commas(c: Column | str) -> Column:
    """Turn each comma into one space."""
    return F.translate(_col(c), ",", " ")


def flatten_newlines(c: Column | str) -> Column:
    """LF becomes a space and CR is deleted, so CR LF becomes one space."""
    return F.translate(_col(c), "\n\r", " ")


def strip_html(c: Column | str) -> Column:
    """Keep the text nodes of an HTML fragment, joined with no separator."""
    return F.regexp_replace(_col(c), HTML_MARKUP, "$1")


def clean_text(c: Column | str) -> Column:
    """Cleaning applied to every text field of a listing: ASCII only, no commas."""
    return replace_commas(drop_non_ascii(c))


def clean_description(c: Column | str) -> Column:
    """Cleaning of a listing description: clean_text, one line, markup removed."""
    return strip_html(flatten_newlines(clean_text(c)))


def strip_ws(c: Column | str) -> Column:
    """Remove space, tab, LF, VT, FF and CR at both ends."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def concat_text(name: Column | str, description: Column | str, group: Column | str) -> Column:
    """Title, description and group name joined by one space, nulls skipped."""
    return F.concat_ws(" ", _col(name), _col(description), _col(group))


def keep_word(c: Column | str) -> Column:
    """True for words of letters and numbers only, longer than two characters."""
    w = _col(c)
    return w.rlike(_LETTERS_AND_NUMBERS) & (F.length(w) > 2)


def normalize_word(c: Column | str) -> Column:
    """Strip white space at both ends, then lower-case."""
    return F.lower(strip_ws(c))


def normalize_city(c: Column | str, retrim: bool = False) -> Column:
    """City key: stripped, lower-cased, then every decimal digit deleted.

    The digits are deleted after the strip, so 'Austin 78701' keeps a trailing
    space; ``retrim=True`` strips once more and merges it with 'austin'.
    """
    key = F.regexp_replace(F.lower(strip_ws(c)), r"\p{Nd}", "")
    return strip_ws(key) if retrim else key
