"""Remove boilerplate lines that a site repeats on too many pages, such as menus, footers and notices.

Only line hashes are shuffled, after map-side aggregation, so neither a large site nor a very common
line causes skew. Runs entirely in the JVM.

Lines are split on line feeds and compared exactly after trimming spaces, tabs and carriage returns.
Blank lines are always kept. Every row counts as a page, including duplicates and rows without text,
and pages with a null host are treated as one site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.execution import stage
from pressgauge.functions.binding import let
from pressgauge.operators.skew import join_lookup_table, unique_column_name

MAX_RATIO = 0.001  # Large sites rotate adverts and notices, so each appears on few of their pages.
MIN_PAGES = 3


def host_of(url: Column) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def find_boilerplate_lines(
    pages: DataFrame,
    host: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return (host, line_hash, line_pages, host_pages) for lines on over `max_ratio` of a host's pages.

    Each line is counted once per page, and a line exactly at the ratio is not boilerplate. It must
    also appear on at least `min_pages` pages, since every line of a tiny site exceeds the ratio.
    """
    host_texts = pages.select(host.alias("host"), "text")
    host_counts = stage(host_texts.groupBy("host").agg(F.count("*").alias("n_rows")))
    hashes = F.array_distinct(F.array_compact(F.transform(_split_lines(), _line_hash)))
    lines = host_texts.select("host", F.explode(hashes).alias("line_hash"))
    line_counts = lines.groupBy("host", "line_hash").agg(
        F.count("*").alias("line_pages")
    )
    frequent_lines = line_counts.filter(F.col("line_pages") >= min_pages)
    line_stats = join_lookup_table(
        frequent_lines, F.col("host"), host_counts, "site", spread=F.col("line_hash")
    )
    line_stats = line_stats.select(
        *frequent_lines.columns, F.col("site.n_rows").alias("host_pages")
    )
    return line_stats.filter(F.col("line_pages") / F.col("host_pages") > max_ratio)


def drop_boilerplate(
    pages: DataFrame,
    host: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    page_id: str = "doc_id",
    count_as: str = "lines_dropped",
) -> DataFrame:
    """Remove the lines found by `find_boilerplate_lines` from `text` and count them per page.

    A page with only boilerplate ends up with an empty text, and a null text stays null. The count
    is written to the `count_as` column, replacing it if it exists. Other columns pass through.
    Empty input gives empty output.

    The boilerplate list for a host is bounded regardless of the host's size, at 1 / `max_ratio`
    times the line count of an average page. If the combined lists are too large to broadcast, the
    join is salted by `page_id` to spread large sites across tasks.
    """
    boilerplate = find_boilerplate_lines(pages, host, max_ratio, min_pages)
    hashes_by_host = boilerplate.groupBy(
        "host", F.col("host_pages").alias("n_rows")
    ).agg(F.sort_array(F.collect_list("line_hash")).alias("hashes"))
    site_col = unique_column_name(pages, "site")
    cleaned_col = unique_column_name(pages, "cleaned")
    joined = join_lookup_table(
        pages, host, stage(hashes_by_host), site_col, spread=F.col(page_id)
    )
    hashes = F.col(site_col).hashes

    def remove_boilerplate_lines(lines: Column) -> Column:
        return let(
            F.filter(
                lines,
                lambda line: ~let(
                    _line_hash(line), lambda h: _sorted_array_contains(hashes, h)
                ),
            ),
            lambda content_lines: _build_result_struct(
                F.array_join(content_lines, "\n"), F.size(lines) - F.size(content_lines)
            ),
        )

    result = F.when(
        hashes.isNull() | F.isnull("text"),
        _build_result_struct(F.col("text"), F.lit(0)),
    )
    joined = joined.withColumn(
        cleaned_col, result.otherwise(let(_split_lines(), remove_boilerplate_lines))
    )
    output_columns = {
        "text": F.col(cleaned_col).text,
        count_as: F.col(cleaned_col).dropped,
    }
    return joined.drop(site_col).withColumns(output_columns).drop(cleaned_col)


def _split_lines() -> Column:
    return F.split("text", "\n")


def _line_hash(line: Column) -> Column:
    """Hash the trimmed line, or return null if it is blank."""
    trimmed = F.btrim(line, F.lit(" \t\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Check membership by binary search, avoiding O(page lines * boilerplate lines) work per page."""
    exponents = F.sequence(
        F.log2(F.size(sorted_array)).cast("int"), F.lit(0), F.lit(-1)
    )

    def advance(index: Column, exponent: Column) -> Column:
        next_index = index + F.pow(2, exponent).cast("int")
        return F.when(F.get(sorted_array, next_index) <= value, next_index).otherwise(
            index
        )

    return F.get(sorted_array, F.aggregate(exponents, F.lit(0), advance)).eqNullSafe(
        value
    )


def _build_result_struct(text: Column, n_dropped: Column) -> Column:
    return F.struct(text.alias("text"), n_dropped.cast("long").alias("dropped"))
