"""Text expressions. White space, letters and digits are Unicode's throughout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"
MIN_TERM_LENGTH = 4
# Abbreviations whose full stop does not end a sentence.
TITLE_ABBREVIATIONS = "Mr Mrs Ms Dr Prof Sen Rep Gov Gen Col Lt St Jr Sr vs".split()


def null_to_empty(text: Column | str) -> Column:
    """The text, with '' for null."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    """The text, with null for ''."""
    return F.nullif(text, F.lit(""))


def strip(text: Column | str) -> Column:
    """The text without leading and trailing white space; `trim` alone removes only blanks."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def article_text(
    title: Column | str = "title", body: Column | str = "content"
) -> Column:
    """Title, one space and body, a missing part counting as ''."""
    return F.concat(null_to_empty(title), F.lit(" "), null_to_empty(body))


def headline(title: Column | str = "title") -> Column:
    """The title as compared across outlets: lower-cased and single-spaced, null if blank."""
    return empty_to_null(F.trim(F.regexp_replace(F.lower(title), f"{SPACE}+", " ")))


def words(text: Column | str, min_length: int = 1) -> Column:
    """The longest runs of letters in the lower-cased text, in order."""
    pattern = r"\p{L}" * min_length + "+"
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def headline_terms(title: Column | str = "title") -> Column:
    """The words of a title that are long enough to carry meaning."""
    return words(title, MIN_TERM_LENGTH)


def strip_tags(text: Column | str) -> Column:
    """The text with a space in place of every tag."""
    return F.regexp_replace(text, "<[^<>]*>", " ")


def sentences(text: Column | str) -> Column:
    """The text cut at line feeds, and at white space after '.', '!' or '?' and any closing quote.

    The full stop of an initial or of one of the `TITLES` ends no sentence.
    """
    abbreviation = (
        rf"(?<![\p{{L}}\p{{N}}])(?:\p{{Lu}}|{'|'.join(TITLE_ABBREVIATIONS)})\."
    )
    return F.split(
        text, rf"""\n|(?={SPACE})(?<=[.!?]["'”’)]?)(?<!{abbreviation}){SPACE}"""
    )


def count_ascii(text: Column | str, character: str) -> Column:
    """How often an ASCII character occurs in the text."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))
