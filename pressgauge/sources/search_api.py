"""Parse items from landed news search API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.functions.binding import let

HTTP_OK = 200
ITEM_FIELDS = ("source", "title", "url", "published_at", "description")

_ITEM_SCHEMA = ", ".join(f"{field}: string" for field in ITEM_FIELDS)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def response_items() -> Column:
    """Return the response's `data` array, or null if the request failed.

    A request failed if its `status` is not 200 or its `body` is not valid JSON with a `data` array.
    """
    # A single non-object element makes the whole typed array null. Only in that case, fall back to
    # parsing the body again element by element, so that the valid items are kept.
    fallback_items = F.transform(
        _parse_data_array("string"),
        lambda item: F.from_json(item, f"struct<{_ITEM_SCHEMA}>"),
    )
    return F.when(
        F.col("status") == HTTP_OK,
        F.coalesce(_parse_data_array(f"struct<{_ITEM_SCHEMA}>"), fallback_items),
    )


def item_count() -> Column:
    """Return the number of items in the response, or null if the request failed."""
    count = F.coalesce(
        F.array_size(_parse_data_array("struct<url: string>")),
        F.array_size(_parse_data_array("string")),
    )
    return F.when(F.col("status") == HTTP_OK, count)


def with_items(responses: DataFrame) -> DataFrame:
    """Replace `status` and `body` with the parsed `items`, unless that column already exists."""
    if "items" in responses.columns:
        return responses
    return responses.withColumn("items", response_items()).drop("status", "body")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Explode valid responses into `item_pos` and `ITEM_FIELDS`, keeping their other columns."""
    parsed = with_items(responses)
    passthrough_cols = [column for column in parsed.columns if column != "items"]
    items = parsed.select(
        *passthrough_cols, F.posexplode_outer("items").alias("item_pos", "_item")
    )
    # With a plain explode, Spark would add a filter for empty arrays that parses the body again.
    return items.filter(F.isnotnull("item_pos")).select(
        *passthrough_cols, "item_pos", "_item.*"
    )


def _parse_data_array(element_type: str) -> Column:
    # Spark stops after the first JSON value and returns partial results for malformed input. To
    # detect both, append a sentinel: it is the second and last element only if the body is exactly
    # one complete value. The sentinel is the body's own hash, so the body cannot spoof it.
    part_schema = f"struct<data: array<{element_type}>, seal: string>"
    sentinel = F.xxhash64("body").cast("string")
    wrapped = F.concat(
        F.lit('{"parts":['), F.col("body"), F.lit(',{"seal":"'), sentinel, F.lit('"}]}')
    )

    def extract_data_if_valid(parsed: Column) -> Column:
        parts = parsed["parts"]
        is_complete = (F.array_size(parts) == 2) & (F.get(parts, 1)["seal"] == sentinel)
        return F.when(
            is_complete & parsed["_corrupt_record"].isNull(), F.get(parts, 0)["data"]
        )

    schema = f"parts array<{part_schema}>, _corrupt_record string"
    return let(
        F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_data_if_valid
    )
