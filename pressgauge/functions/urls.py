"""Column expressions for resolving relative links and normalizing URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressgauge.functions.binding import let
from pressgauge.functions.text import strip

SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*:"
_COMPONENTS = ("scheme", "authority", "path", "query", "fragment")
_URL = rf"(?s)^({SCHEME})?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"

# Query parameters used only for referral tracking.
TRACKING_PARAMETERS = ("utm_[a-z]+", "ref", "fbclid", "gclid")


def page_address(url: Column | str) -> Column:
    """Lowercase a URL and strip its scheme, "www.", tracking params, fragment and trailing slash."""
    strip_pattern = (
        rf"^[a-z]+://(?:www\.)?|#.*|[?&](?:{'|'.join(TRACKING_PARAMETERS)})=[^&#]*"
    )
    stripped_url = F.regexp_replace(F.lower(strip(url)), strip_pattern, "")
    with_query_delimiter = F.regexp_replace(stripped_url, "^([^?&]*+)&", "$1?")
    return F.regexp_replace(with_query_delimiter, r"/++(\?|\z)", "$1")


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve a link per RFC 3986, section 5.2. It is unchanged if `base` is not absolute."""
    resolved = let(
        F.array(_split_url(base), _split_url(link)),
        lambda pair: _resolve(pair[0], pair[1]),
    )
    return F.when(~is_absolute(link) & is_absolute(base), resolved).otherwise(link)


def is_absolute(url: Column) -> Column:
    """Return whether a URL starts with a scheme."""
    return url.rlike(f"^{SCHEME}")


def _split_url(url: Column) -> Column:
    """Parse a URL into a struct of components, each including its delimiter, or '' if absent."""
    groups = enumerate(_COMPONENTS, start=1)
    return F.struct(
        *[F.regexp_extract(url, _URL, group).alias(name) for group, name in groups]
    )


def _resolve(base: Column, link: Column) -> Column:
    has_authority = link["authority"] != ""
    uses_base_path = ~has_authority & (link["path"] == "")
    base_dir = F.when(base["path"] == "", "/").otherwise(
        F.regexp_extract(base["path"], "^.*/", 0)
    )
    path = F.when(has_authority | link["path"].startswith("/"), link["path"]).otherwise(
        F.concat(base_dir, link["path"])
    )
    return F.concat(
        base["scheme"],
        F.when(has_authority, link["authority"]).otherwise(base["authority"]),
        F.when(uses_base_path, base["path"]).otherwise(_remove_dot_segments(path)),
        F.when(uses_base_path & (link["query"] == ""), base["query"]).otherwise(
            link["query"]
        ),
        link["fragment"],
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent_case = F.when(segment == "/..", F.regexp_replace(acc, r"/[^/]*\z", ""))
        return parent_case.when(segment == "/.", acc).otherwise(F.concat(acc, segment))

    normalized_path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return F.aggregate(
        F.regexp_extract_all(normalized_path, F.lit("/[^/]*|[^/]+"), 0),
        F.lit(""),
        apply_segment,
    )
