"""Review text classification as native Column expressions (no Python UDF)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions import lexicon


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """True when any term is a plain substring of ``text`` (null text is null)."""
    out = None
    for term in terms:
        hit = F.instr(text, term) > 0
        out = hit if out is None else (out | hit)
    return out if out is not None else F.lit(False)


def keyword_text(message: Column) -> Column:
    """The message as the keyword classifier sees it: lower-cased, null as ''."""
    return F.lower(F.coalesce(message, F.lit("")))


def keyword_complaint(message: Column, terms: Iterable[str] = lexicon.KEYWORD_COMPLAINT) -> Column:
    """Delivery complaint by keyword substring of the lower-cased message; never null."""
    return contains_any(keyword_text(message), terms)


def keyword_sentiment(
    message: Column,
    negative: Iterable[str] = lexicon.KEYWORD_NEGATIVE,
    positive: Iterable[str] = lexicon.KEYWORD_POSITIVE,
) -> Column:
    """'negative' if any negative keyword occurs, else 'positive' if any positive, else 'neutral'."""
    m = keyword_text(message)
    return (F.when(contains_any(m, negative), F.lit("negative"))
            .when(contains_any(m, positive), F.lit("positive"))
            .otherwise(F.lit("neutral")))


def normalize_text(text: Column) -> Column:
    """Lower-case, fold accents, turn other non [a-z0-9] non-space characters into spaces, trim.

    Null becomes ''. Whitespace is Unicode whitespace (no-break space, tab, CR,
    LF included); inner runs are kept. Each code point outside the kept set,
    emoji included, becomes one space.
    """
    t = F.lower(F.coalesce(text, F.lit("")))
    t = F.translate(t, lexicon.ACCENTED, lexicon.PLAIN)
    t = F.regexp_replace(t, r"(?U)[^a-z0-9\s]", " ")
    return F.regexp_replace(t, r"(?U)^\s+|\s+$", "")


def review_text(title: Column, message: Column) -> Column:
    """Normalized title + ' ' + message, null parts read as ''."""
    return normalize_text(F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(message, F.lit(""))))


def _lexicon_array(words: Iterable[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def lexicon_sentiment(
    normalized: Column,
    positive: Iterable[str] = lexicon.LEXICON_POSITIVE,
    negative: Iterable[str] = lexicon.LEXICON_NEGATIVE,
) -> Column:
    """Compare counts of distinct positive and negative tokens; a tie is 'neutral'."""
    tokens = F.split(normalized, r"(?U)\s+")
    pos = F.size(F.array_intersect(tokens, _lexicon_array(positive)))
    neg = F.size(F.array_intersect(tokens, _lexicon_array(negative)))
    return (F.when(neg > pos, F.lit("negative"))
            .when(pos > neg, F.lit("positive"))
            .otherwise(F.lit("neutral")))


def lexicon_complaint(normalized: Column, terms: Iterable[str] = lexicon.LEXICON_COMPLAINT) -> Column:
    """Delivery complaint by substring of the normalized text; never null."""
    return contains_any(F.coalesce(normalized, F.lit("")), terms)


def display_label(key: Column) -> Column:
    """'credit_card' -> 'Credit Card': underscores to spaces, each word capitalised.

    Words are split on spaces only, so a letter after a hyphen or digit keeps
    its lower case.
    """
    words = F.split(F.regexp_replace(key, "_", " "), " ", -1)
    cap = F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))))
    return F.array_join(cap, " ")
