"""Parse entries from landed RSS 2.0, RSS 1.0 and Atom documents.

Feeds are often malformed, and an XML parser rejects the whole document at the first error.
Each document is therefore split into entries first, and each entry is parsed independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.functions.binding import let
from pressgauge.functions.text import empty_to_null, strip

ENTRY_FIELDS = ("title", "link", "published", "summary", "content")

# Child elements that supply each text field: RSS name first, then Atom name.
_FIELD_ELEMENTS = {
    "title": ("title",),
    "published": ("pubDate", "published"),
    "summary": ("description", "summary"),
    "content": ("content:encoded", "content"),
}
_TEXT_ELEMENT_NAMES = [name for names in _FIELD_ELEMENTS.values() for name in names]
_ENTRY_SCHEMA = ", ".join(
    [f"`{name}` array<string>" for name in _TEXT_ELEMENT_NAMES]
    + [
        "link array<struct<_VALUE: string, _href: string, _rel: string>>",
        "_corrupt_record string",
    ]
)

_FEED_ROOT = r"<(?:rss|feed|channel|(?:\w+:)?RDF)[\s>]"
# Tags inside CDATA sections and comments are ignored. If truncation leaves either unclosed, it runs
# to the end of the document. Possessive quantifiers avoid backtracking and stack overflows on long
# entries.
_CDATA_OR_COMMENT = (
    r"<!\[CDATA\[(?:[^\]]++|\](?!\]>))*+(?:\]\]>)?|<!--(?:[^-]++|-(?!->))*+(?:-->)?"
)
_ENTITY = r"(?:amp|lt|gt|quot|apos|#[0-9]+|#x\p{XDigit}+);"
_OTHER_TAG = r"<(?!/?\2[\s/>])"
_FIELD_NAME_PATTERN = "|".join([*_TEXT_ELEMENT_NAMES, "link"])
_FIELD_START = rf"<(?:{_FIELD_NAME_PATTERN})(?: [^<>]*+(?<!/))?>"
_CLEAN_TEXT = rf"[^<&\r]++|&{_ENTITY}|<!\[CDATA\[[^\]\r]*+\]\]>"
# Most entries need no repair: they have no unescaped ampersands, carriage returns, comments,
# uppercase letters in tag names or tags nested in a field. The pattern tries this fast path first.
# Other entries are captured without their final '>', which flags them for repair without a rescan.
_CLEAN_ENTRY_TAIL = (
    rf"(?: [^<>&]*+(?<!/))?>(?:{_CLEAN_TEXT}|(?={_FIELD_START})<(?:{_CLEAN_TEXT})*+(?=</)"
    rf"|(?!{_FIELD_START}){_OTHER_TAG}/?(?:pubDate|[a-z:]++)[ />])*+</\2>"
)
_LENIENT_ENTRY_TAIL = (
    rf"(?:\s[^<>]*?)?(?:/|>(?:[^<]++|{_CDATA_OR_COMMENT}|{_OTHER_TAG})*+</\2\s*)(?=>)"
)
_ENTRY_PATTERN = (
    rf"{_CDATA_OR_COMMENT}|(<(item|entry)(?:{_CLEAN_ENTRY_TAIL}|{_LENIENT_ENTRY_TAIL}))"
)

_XML_TOKEN = rf"""{_CDATA_OR_COMMENT}|<(?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+>?|[^<]++"""
_UNESCAPED_AMPERSAND = rf"&(?!{_ENTITY})"
_CASE_MISMATCHED_TAG = (
    rf"<(/?)(?!(?:{_FIELD_NAME_PATTERN})[\s/>])(?=(?i:{_FIELD_NAME_PATTERN})[\s/>])"
)


def parse_feeds(payloads: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode each `body` into one row per complete entry, keeping the payload's other columns.

    Adds a zero-based `entry_pos` and the `ENTRY_FIELDS`, which are stripped and null if empty. A
    truncated document yields the entries closed before the truncation, and an entry that cannot be
    repaired has null fields. With `keep_empty`, a payload without entries yields one row with a
    null `entry_pos`.
    """
    passthrough_cols = [column for column in payloads.columns if column != "body"]
    explode = F.posexplode_outer if keep_empty else F.posexplode
    entries = payloads.select(
        *passthrough_cols,
        explode(_extract_entries(F.col("body"))).alias("entry_pos", "_xml"),
    )

    xml = F.col("_xml")
    parsed = entries.select(
        *passthrough_cols,
        "entry_pos",
        xml.startswith("<entry").alias("_atom"),
        F.from_xml(
            _repair_xml(xml), _ENTRY_SCHEMA, {"ignoreSurroundingSpaces": "false"}
        ).alias("_e"),
    )

    entry = F.col("_e")
    values = {
        field: F.coalesce(*[F.get(entry[name], 0) for name in names])
        for field, names in _FIELD_ELEMENTS.items()
    }
    values["link"] = _extract_link(entry["link"], F.col("_atom"))
    # The parser recovers from some errors and returns unreliable values, which must be discarded.
    is_valid = entry["_corrupt_record"].isNull()
    fields = [
        empty_to_null(strip(F.when(is_valid, values[field]))).alias(field)
        for field in ENTRY_FIELDS
    ]
    return parsed.select(*passthrough_cols, "entry_pos", *fields)


def has_entry_end_tag(body: Column) -> Column:
    """Return whether the body has an entry end tag, a cheap check that the poll returned data."""
    return body.isNotNull() & (body.contains("</item>") | body.contains("</entry>"))


def _extract_entries(body: Column) -> Column:
    entries = F.array_remove(F.regexp_extract_all(body, F.lit(_ENTRY_PATTERN), 1), "")
    return F.when(body.rlike(_FEED_ROOT), entries)


def _repair_xml(xml: Column) -> Column:
    """Rewrite markup that the XML parser would reject, alter or misread. Skip clean entries."""
    pieces = F.regexp_extract_all(F.concat(xml, F.lit(">")), F.lit(_XML_TOKEN), 0)
    return F.when(xml.endswith(">"), xml).otherwise(let(pieces, _escape_nested_markup))


def _escape_nested_markup(pieces: Column) -> Column:
    """Escape tags nested in the entry's child elements so that field values keep them verbatim.

    A second copy with its tags intact is appended as a child element that no field reads. This
    makes the parser reject entries with mismatched nested tags.
    """

    def rebuild_entry(outer_positions: Column) -> Column:
        def escape_if_nested(piece: Column, index: Column) -> Column:
            is_nested = piece.rlike("^<[^!?]") & ~F.array_contains(
                outer_positions, index
            )
            escaped = F.regexp_replace(
                F.regexp_replace(piece, "<", "&lt;"), ">", "&gt;"
            )
            return F.when(is_nested, escaped).otherwise(piece)

        without_end_tag = F.transform(
            F.slice(pieces, 1, F.size(pieces) - 1), escape_if_nested
        )
        with_copy = F.concat(without_end_tag, pieces, F.slice(pieces, -1, 1))
        entry_pieces = F.when(F.size(pieces) > 1, with_copy).otherwise(pieces)
        return F.array_join(F.transform(entry_pieces, _repair_xml_token), "")

    return let(_outer_tag_positions(pieces), rebuild_entry)


def _outer_tag_positions(pieces: Column) -> Column:
    """Return the indices of the entry's own tags and those of its direct children."""

    def track_depth(state: Column, index: Column) -> Column:
        piece = pieces[index]
        depth_delta = (
            F.when(piece.startswith("</"), -1)
            .when(piece.endswith("/>"), 0)
            .otherwise(1)
        )
        is_outer = F.least(state.depth, state.depth + depth_delta) <= 1
        positions = F.when(is_outer, F.array_append(state.places, index)).otherwise(
            state.places
        )
        next_state = F.struct(
            (state.depth + depth_delta).alias("depth"), positions.alias("places")
        )
        return F.when(piece.rlike("^<[^!?]"), next_state).otherwise(state)

    initial_state = F.struct(F.lit(0), F.array()).cast(
        "struct<depth: int, places: array<int>>"
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.size(pieces) - 1), initial_state, track_depth
    ).places


def _repair_xml_token(piece: Column) -> Column:
    # The parser drops literal carriage returns, so encode them as entities. It also matches names
    # case-insensitively, so rename tags such as <Title> to keep them from matching a field.
    escaped = F.regexp_replace(piece, _UNESCAPED_AMPERSAND, "&amp;")
    return (
        F.when(
            piece.startswith("<![CDATA["),
            F.regexp_replace(piece, "\r", "]]>&#13;<![CDATA["),
        )
        .when(piece.startswith("<!--"), F.lit(""))
        .when(
            piece.startswith("<"),
            F.regexp_replace(escaped, _CASE_MISMATCHED_TAG, "<$1other-"),
        )
        .otherwise(F.regexp_replace(escaped, "\r", "&#13;"))
    )


def _extract_link(links: Column, is_atom: Column) -> Column:
    alternate_links = F.filter(
        links, lambda link: link["_rel"].isNull() | (link["_rel"] == "alternate")
    )
    return F.when(is_atom, F.get(alternate_links, 0)["_href"]).otherwise(
        F.get(links, 0)["_VALUE"]
    )
