"""Exceptions raised by jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


class TrawlhouseError(Exception):
    """Base class for all errors defined by this library."""


class NewColumnsError(TrawlhouseError):
    """Incoming data has columns that are not in the stored table's schema."""

    def __init__(self, table: str, columns: Iterable[str]):
        self.table = table
        self.columns = list(columns)
        super().__init__(
            f"Table {table} cannot take the new columns {', '.join(self.columns)}; "
            "adding columns needs a new schema version."
        )


class EmptyLookupError(TrawlhouseError):
    """A refresh would have overwritten lookup tables with empty ones."""

    def __init__(self, row_counts: Mapping[str, int]):
        self.sizes = dict(row_counts)
        self.tables = sorted(
            name for name, row_count in row_counts.items() if row_count == 0
        )
        super().__init__(
            f"Refresh refused, as these tables came out empty: {', '.join(self.tables)}."
        )


class MissingYearsError(TrawlhouseError):
    """Years due for replacement have no usable landing document.

    When raised by an update, ``actions`` maps these years to 'failed' and the others to the action taken.
    """

    def __init__(self, years: Iterable[int], actions: Mapping[int, str] | None = None):
        self.years = sorted(years)
        self.actions = dict(actions or {})
        super().__init__(
            f"No usable document for the years {self.years}; they keep their old rows."
        )


class ChangedFieldsError(TrawlhouseError):
    """The stored fact tables were compiled with different extra fields from those currently declared."""


class DeliveryCheckError(TrawlhouseError):
    """The source's responses are insufficient to determine whether some listed deliveries have changed."""


class RebuildError(TrawlhouseError):
    """A rebuilt database failed validation and was not promoted."""


class ConcurrentWriteError(TrawlhouseError):
    """Another writer committed to the store first."""
