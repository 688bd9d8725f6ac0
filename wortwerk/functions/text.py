"""Column helpers for text: Unicode normalisation, trimming, wildcard and literal patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character below U+0300 is NFC-stable and cannot combine with a
# neighbour of that range, so only strings holding a character at or above
# U+0300 need the (reflective, non-codegen) normaliser.
_NEEDS_NFC = r"[^\x{0000}-\x{02FF}]"

# Leading or trailing Unicode white space (spaces, tabs, carriage returns, NBSP ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nfc(c: Column | str) -> Column:
    """Unicode NFC form of a string column, computed in the JVM with ICU; null stays null."""
    c = _col(c)
    composed = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"),
                               c, F.lit(False))
    return F.when(c.rlike(_NEEDS_NFC), composed).otherwise(c)


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (Spark's ``trim`` strips spaces only)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_text(c: Column | str) -> Column:
    """NFC form with surrounding white space removed, case kept."""
    return trim_space(nfc(c))


def clean_form(c: Column | str) -> Column:
    """Search form of a word: NFC, trimmed and lower-cased."""
    return F.lower(clean_text(c))


def wildcard_to_like(token: str) -> str:
    """Turn a search token with ``*`` (any run of characters) into a LIKE pattern.

    Every other character matches only itself, so ``%``, ``_`` and the escape
    character are escaped first.
    """
    out = []
    for ch in token:
        if ch == "*":
            out.append("%")
        elif ch in ("%", "_", "\\"):
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def token_matches(c: Column, token: str) -> Column:
    """Whole-token match: equality, or LIKE when the token holds a ``*`` wildcard."""
    if "*" in token:
        return F.like(c, F.lit(wildcard_to_like(token)), F.lit("\\"))
    return c == F.lit(token)


def regex_literal(text: str) -> str:
    """Java regex source matching ``text`` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def html_escape(c: Column | str) -> Column:
    """Escape & < > " ' as &amp; &lt; &gt; &quot; &#x27; (ampersand first)."""
    c = _col(c)
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c


def strip_bom(c: Column | str) -> Column:
    """Remove one leading byte-order mark."""
    return F.regexp_replace(_col(c), "^﻿", "")
