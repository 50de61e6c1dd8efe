"""Scratch storage for running a job without modifying its inputs."""

from __future__ import annotations

from pressgauge.execution import make_scratch_path
from pressgauge.sources.news_store import NewsStore
from pressgauge.sources.tables import Tables


def create_scratch_store(tables: Tables) -> str:
    """Create a scratch store as a zero-copy clone of the `news` table and return its path."""
    store_path = make_scratch_path(tables.spark, "store")
    return NewsStore.adopt(tables.spark, store_path, tables.path("news")).path
