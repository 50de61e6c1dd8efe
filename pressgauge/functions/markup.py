"""HTML sanitization for feed entries.

The markup is tokenized into tags and text, then rebuilt from an allowlist. Anything unrecognized
is dropped or escaped, never passed through.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.execution import collect_config_rows
from pressgauge.functions.binding import let
from pressgauge.functions.text import strip
from pressgauge.functions.urls import resolve_url

# Default allowlist: structural and formatting elements, descriptive attributes, and URL schemes
# that cannot execute code.
SAFE_TAGS = """
    a abbr address article aside audio b blockquote br caption cite code col colgroup dd del details
    dfn div dl dt em figcaption figure footer h1 h2 h3 h4 h5 h6 header hr i img ins kbd li mark ol p
    pre q s samp section small source span strike strong sub summary sup table tbody td tfoot th
    thead time tr u ul var video
""".split()
SAFE_ATTRIBUTES = """
    align alt cite class colspan controls datetime dir height href lang poster rel rowspan src start
    title type width
""".split()
SAFE_SCHEMES = ["ftp", "http", "https", "mailto", "tel"]
# Attributes whose value is a URL.
URL_ATTRIBUTES = (
    "action background cite data formaction href longdesc poster src usemap".split()
)
# Elements that are removed along with their content.
HIDDEN_TAGS = ["applet", "iframe", "object", "script", "style", "template"]

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+>?"""
_HTML_TOKEN = (
    rf"(?is)<({'|'.join(HIDDEN_TAGS)})(?![^\s/>]){_TAG_REST}+(?<!/>).*?(?:</\1\s*>|\z)"
    rf"|<!--.*?(?:-->|\z)|<[!?][^>]*+>?|</?[a-z]{_TAG_REST}|<|[^<]++"
)
_COMPLETE_TAG = r"""^(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])))*+>\z"""
_TAG_NAME = r"^</?([^\s/>]+)"
_ATTRIBUTE = r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?"""
# A URL without a scheme: its first segment has no colon, and no HTML entity that could encode one.
_RELATIVE_URL = r"^(?:[^/?#:&]++|&amp;)*+(?:[/?#]|\z)"


class Allowlist(NamedTuple):
    """Lowercase names of the tags, attributes and URL schemes allowed in sanitized HTML."""

    tags: Sequence[str] = SAFE_TAGS
    attributes: Sequence[str] = SAFE_ATTRIBUTES
    schemes: Sequence[str] = SAFE_SCHEMES

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> Allowlist:
        """Build an allowlist from a `markup_allowlist` table."""
        rows = collect_config_rows(rules_df)
        kinds = ("tag", "attribute", "scheme")
        return cls(*([row.name for row in rows if row.kind == kind] for kind in kinds))


def sanitize_html(
    html: Column, base_url: Column, allowlist: Allowlist = Allowlist()
) -> Column:
    """Remove unsafe elements, attributes and links from HTML, and resolve relative links.

    `HIDDEN_TAGS` are always removed along with their content; a self-closing tag has no content.
    If an attribute is duplicated, only the first occurrence is used, as in a browser.
    """
    allowed_tags = [tag for tag in allowlist.tags if tag not in HIDDEN_TAGS]

    def sanitize_token(token: Column) -> Column:
        tag_name = F.lower(F.regexp_extract(token, _TAG_NAME, 1))
        attributes = _sanitize_attributes(token, base_url, allowlist)
        return (
            F.when(~token.startswith("<"), token)
            .when(token == "<", "&lt;")
            .when(~tag_name.isin(allowed_tags) | ~token.rlike(_COMPLETE_TAG), "")
            .when(token.startswith("</"), F.concat(F.lit("</"), tag_name, F.lit(">")))
            .otherwise(F.concat(F.lit("<"), tag_name, attributes, F.lit(">")))
        )

    tokens = F.transform(
        F.regexp_extract_all(html, F.lit(_HTML_TOKEN), 0), sanitize_token
    )
    return F.when(html.contains("<"), F.array_join(tokens, "")).otherwise(html)


def sanitize_link(
    base_url: Column, link: Column, allowlist: Allowlist = Allowlist()
) -> Column:
    """Resolve a link to an absolute URL, or null if it has or may encode a disallowed scheme."""

    def null_if_unsafe(url: Column) -> Column:
        scheme = F.lower(F.regexp_extract(url, "^[^:]*+:", 0))
        return F.when(
            scheme.isin([f"{s}:" for s in allowlist.schemes])
            | url.rlike(_RELATIVE_URL),
            url,
        )

    return let(
        let(strip(link), null_if_unsafe),
        lambda url: let(resolve_url(base_url, url), null_if_unsafe),
    )


def _sanitize_attributes(tag: Column, base_url: Column, allowlist: Allowlist) -> Column:
    def rebuild_attributes(raw_attrs: Column) -> Column:
        def deduplicate_and_sanitize(names: Column) -> Column:
            def sanitize_first_occurrence(name: Column) -> Column:
                raw_attr = F.element_at(
                    raw_attrs, F.array_position(names, name).cast("int")
                )
                return _sanitize_attribute(name, raw_attr, base_url, allowlist)

            allowed_names = F.filter(
                F.array_distinct(names), lambda name: name.isin([*allowlist.attributes])
            )
            return F.array_join(
                F.transform(allowed_names, sanitize_first_occurrence), ""
            )

        names = F.transform(
            raw_attrs, lambda attr: F.lower(F.regexp_extract(attr, _ATTRIBUTE, 1))
        )
        return let(names, deduplicate_and_sanitize)

    attrs_text = F.regexp_replace(tag, _TAG_NAME, "")
    return let(
        F.regexp_extract_all(attrs_text, F.lit(_ATTRIBUTE), 0), rebuild_attributes
    )


def _sanitize_attribute(
    name: Column, raw_attr: Column, base_url: Column, allowlist: Allowlist
) -> Column:
    """Format the attribute as ` name="value"`, or return null if it is an unsafe link."""
    value = F.regexp_replace(raw_attr, f"^{_ATTRIBUTE}", "$2$3$4")
    safe_value = F.when(
        name.isin(URL_ATTRIBUTES), sanitize_link(base_url, value, allowlist)
    ).otherwise(value)
    for character, entity in (('"', "&quot;"), ("<", "&lt;"), (">", "&gt;")):
        safe_value = F.replace(safe_value, F.lit(character), F.lit(entity))
    return F.concat(F.lit(" "), name, F.lit('="'), safe_value, F.lit('"'))
