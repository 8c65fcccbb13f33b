"""Merge-on-read keyed tables that support frequent small upserts without a rewrite for each one."""

from collections.abc import Callable, Iterable, Iterator
from itertools import dropwhile, takewhile

from pyspark.sql import DataFrame

from barloom.sources.folders import Folder
from barloom.sources.loads import list_published_loads, publishing
from barloom.sources.tables import Table, create_empty_dataframe

ConflictResolver = Callable[[DataFrame], DataFrame]

# Number of upserts between compactions.
ENTRIES_PER_FOLD = 50
# Number of compactions for which superseded table versions and compacted entries remain readable.
RETAINED_COMPACTIONS = 2

_FOLDED = "_FOLDED"


def _is_uncompacted(entry: Folder) -> bool:
    """Return whether an entry lacks the compaction marker, which covers that entry and all earlier ones."""
    return not (entry / _FOLDED).exists()


def list_compacted_entries(root: Folder) -> Iterator[Folder]:
    """List the journal entries already compacted into the base table."""
    return dropwhile(_is_uncompacted, list_published_loads(root / "journal"))


class JournalledTable:
    """A base table with a journal of upserts.

    An upsert only appends a journal entry, so its cost scales with batch size rather than table size.
    Entries are visible to readers immediately and are periodically compacted into the base table.

    ``resolve`` deduplicates to one row per key. It must keep a minimum or maximum value, so that the result
    is independent of entry order and replaying an entry or a compaction is idempotent.
    """

    def __init__(self, table: Table, resolve: ConflictResolver):
        self.table = table
        self.resolve = resolve
        self._journal = table.root / "journal"
        self._own_entries: list[Folder] = []

    def upsert(self, df: DataFrame) -> None:
        """Atomically append the rows to the journal, compacting once enough entries accumulate."""
        self.table.layout.check_types(df)
        with publishing(self._journal) as entry:
            df.write.parquet(entry.path)
        self._own_entries.append(entry)
        if len(self._recent()) >= ENTRIES_PER_FOLD:
            self.fold()

    def fold(self) -> None:
        """Compact pending entries into the affected partitions and expire this instance's old loads and entries."""
        if pending := self._recent():
            self.table.merge(
                self._rows(pending),
                lambda base_df, new_df: self.resolve(base_df.unionByName(new_df)),
            )
            pending[0].mark(_FOLDED)
            self.table.expire_own_loads(RETAINED_COMPACTIONS)
            while len(self._own_entries) > RETAINED_COMPACTIONS * ENTRIES_PER_FOLD:
                self._own_entries.pop(0).remove()

    def versions(self) -> DataFrame:
        """Return base and pending journal rows without deduplication, so callers can filter by key first."""
        return self.table.read().unionByName(self._rows(self._recent()))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.resolve(self.versions()) if self._recent() else self.table.read()

    def _recent(self) -> list[Folder]:
        return list(takewhile(_is_uncompacted, list_published_loads(self._journal)))

    def _rows(self, entries: Iterable[Folder]) -> DataFrame:
        spark = self.table.spark
        schema = self.table.layout.schema
        paths = [entry.path for entry in entries]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_dataframe(spark, schema)
        )
