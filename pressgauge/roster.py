"""The tracked politicians."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIXED = "Mixed"
MAX_POLITICIANS = 1000


class Politician(NamedTuple):
    """A politician's label, name regex (matched against lowercase text) and search keywords."""

    name: str
    pattern: str
    keywords: str


class Roster:
    """The tracked politicians in their configured order.

    The roster is configuration rather than data. Its patterns become literals in the query plan,
    so each is compiled once per task and tagging articles needs neither a join nor a shuffle.
    """

    def __init__(self, politicians: Iterable[Politician]) -> None:
        self._politicians = tuple(politicians)
        self.names = [politician.name for politician in self._politicians]
        if len(self.names) > MAX_POLITICIANS:
            raise ValueError(f"a roster holds at most {MAX_POLITICIANS} politicians")
        if MIXED in self.names:
            raise ValueError(
                f"{MIXED!r} is reserved for articles that name several politicians"
            )
        if len(set(self.names)) < len(self.names):
            raise ValueError("a politician is listed twice")

    @classmethod
    def from_table(cls, politicians: DataFrame) -> Roster:
        """Load a `politicians` table, raising rather than truncating if it has too many rows."""
        ordered_df = politicians.orderBy("entity_seq").select(
            "politician", "name_pattern", "keywords"
        )
        return cls(Politician(*row) for row in ordered_df.take(MAX_POLITICIANS + 1))

    def __iter__(self) -> Iterator[Politician]:
        return iter(self._politicians)

    @property
    def categories(self) -> list[str]:
        """The article categories in insertion order: each politician's name, then `Mixed`."""
        return [*self.names, MIXED]

    def name_array(self) -> Column:
        """Return the names as a literal array column."""
        return F.lit(self.names).cast("array<string>")

    def tracks(self, column: str = "politician") -> Column:
        """Return a predicate that is true when the label column holds a tracked name."""
        return F.col(column).isin(self.names)
