"""String expressions over text columns.

All are built-in Spark SQL expressions, so they run inside whole-stage code
generation without Python workers.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that trimming removes: space, tab, carriage return, line feed.
WS_CLASS = "[ \\t\\r\\n]"

# Inline markup tags of the catalog: '<xhtml:...>' or '</xhtml:...>'.
MARKUP_TAG = "</?xhtml:[^>]*>"

# Abbreviations that never end a sentence (matched exactly, lower case).
ABBREVIATIONS = ["e.g.", "i.e."]


def sentence_boundary(abbreviations: list[str]) -> str:
    """The boundary pattern: white space between '.', '!' or '?' and an
    upper-case letter of any script, unless the punctuation closes one of
    ``abbreviations``."""
    guards = "|".join(re.escape(a) for a in abbreviations if a.endswith((".", "!", "?")))
    look = f"(?<!{guards})" if guards else ""
    return "(?<=[.!?])" + look + "[ \\t\\r\\n]+(?=\\p{Lu})"


SENTENCE_BOUNDARY = sentence_boundary(ABBREVIATIONS)

# A term of the bag-of-words model: a maximal run of two or more letters,
# digits or underscores, in any script.
TERM_PATTERN = "[\\p{L}\\p{N}_]{2,}"

# A token of the stand-in annotator: a run of word characters, or one other
# non-space character.
TOKEN_PATTERN = "[\\p{L}\\p{N}_]+|[^\\s\\p{L}\\p{N}_]"


# Characters that no XML 1.0 document can hold.
NOT_IN_XML = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\uFFFE\\uFFFF]"


def trim_ws(c: Column) -> Column:
    """Trim leading and trailing spaces, tabs, CRs and LFs."""
    return F.regexp_replace(c, f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def strip_markup(c: Column) -> Column:
    """Remove inline ``xhtml:`` tags, keeping the words between them."""
    return F.regexp_replace(c, MARKUP_TAG, "")


def clean_prerequisite(c: Column) -> Column:
    """Markup removed, then trimmed; internal white space and case kept."""
    return trim_ws(strip_markup(c))


def split_sentences(c: Column, abbreviations: list[str] | None = None) -> Column:
    """Split a text into its sentences (array), keeping end punctuation.

    The white space at a boundary is dropped and each sentence trimmed.  A
    null text gives null.  ``abbreviations`` (default 'e.g.' and 'i.e.')
    never end a sentence.
    """
    pattern = SENTENCE_BOUNDARY if abbreviations is None else sentence_boundary(abbreviations)
    return F.transform(F.split(c, pattern), trim_ws)


def pad_min(c: Column, width: int) -> Column:
    """Left-pad with '0' to at least ``width`` characters, never shortening."""
    s = c.cast("string")
    return F.lpad(s, F.greatest(F.lit(width), F.length(s)), "0")


def terms(c: Column) -> Column:
    """The model's terms of a text, in order, lower-cased (null text: empty)."""
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(TERM_PATTERN), 0)


def normalize_code(c: Column) -> Column:
    """Trim and upper-case a language code."""
    return F.upper(trim_ws(c))


def normalize_label(c: Column) -> Column:
    """Trim and lower-case a hand label; blank becomes null."""
    v = F.lower(trim_ws(c))
    return F.when(v != "", v)


def xml_escape(c: Column) -> Column:
    """Escape text for XML character data and attribute values.

    Tabs and line ends are written as character references, since readers change
    plain ones.  XML has no way to write other control characters: they raise an error.
    """
    c = F.when(c.rlike(NOT_IN_XML), F.raise_error(F.concat(F.lit("text can't be written as XML: "), F.hex(c)))).otherwise(c)
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    for char, name in {'"': "&quot;", "\t": "&#9;", "\n": "&#10;", "\r": "&#13;"}.items():
        out = F.replace(out, F.lit(char), F.lit(name))
    return out
