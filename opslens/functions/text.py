"""Text jobs over pages and mails, as native string expressions.

Marker slicing uses ``instr``/``substr``/``substring_index`` rather than Python,
so extraction stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from opslens.functions.cleaning import col_of

# Characters trimmed from both ends of extracted text.
EDGE_WHITESPACE = " \t\r\n"

# Whitespace that separates URL tokens inside a link block.
TOKEN_SEPARATORS = r"[ \t\r\n]+"


def java_quote(text: str) -> str:
    """Quote ``text`` as a literal inside a Java regular expression."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def slice_after(body: Column | str, start: str, end: str) -> Column:
    """Text after the first ``start`` up to the next ``end``.

    NULL when ``start`` does not occur or no ``end`` follows it: the rest of a page would
    hold other rows' text. Both markers are matched case-sensitively.
    """
    body = col_of(body)
    pos = F.instr(body, start)
    rest = F.substr(body, pos + F.lit(len(start)))
    return F.when((pos > 0) & (F.instr(rest, end) > 0), F.substring_index(rest, end, 1))


def strip_markup(c: Column | str) -> Column:
    """Each ``&nbsp;``, then each tag (``<``, non-``>`` characters, ``>``) becomes one space.

    Other entities and stray ``<`` stay; runs of spaces are not collapsed.
    """
    c = F.replace(col_of(c), F.lit("&nbsp;"), F.lit(" "))
    return F.regexp_replace(c, r"<[^>]*>", " ")


def replace_each(c: Column | str, needles, replacement: str = " ") -> Column:
    c = col_of(c)
    for needle in needles:
        c = F.replace(c, F.lit(needle), F.lit(replacement))
    return c


def trim_edges(c: Column | str) -> Column:
    return F.btrim(col_of(c), F.lit(EDGE_WHITESPACE))


def clean_section(body: Column | str, start: str, end: str, labels=()) -> Column:
    """One page section: sliced, markup stripped, CRLF and labels spaced, ends trimmed."""
    text = strip_markup(slice_after(body, start, end))
    text = replace_each(text, ("\r\n",) + tuple(labels))
    return trim_edges(text)


def first_non_empty(candidates) -> Column:
    """The first candidate that is non-NULL and non-empty, else NULL."""
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in candidates])


def marked_blocks(body: Column | str, start: str, end: str) -> Column:
    """Array of the contents of each ``start`` .. ``end`` block, left to right.

    The search resumes after each end marker; a start with no later end is ignored.
    """
    pattern = "(?s)" + java_quote(start) + "(.*?)" + java_quote(end)
    return F.regexp_extract_all(col_of(body), F.lit(pattern), 1)


def split_tokens(c: Column | str) -> Column:
    """Split on runs of space, tab, CR and LF, dropping empty tokens."""
    return F.filter(F.split(col_of(c), TOKEN_SEPARATORS), lambda t: t != "")


def percent_encode(c: Column | str) -> Column:
    """Percent-encode UTF-8 bytes, keeping only ASCII letters, digits, '_', '.' and '-'.

    ``url_encode`` is form encoding: it also keeps '*' and writes a space as '+'
    (a literal '+' is already '%2B'), so those two are rewritten afterwards.
    """
    encoded = F.url_encode(col_of(c))
    return F.replace(F.replace(encoded, F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A"))
