"""Parquet tables with a declared schema and atomic partition overwrites."""

import json
import operator
from collections.abc import Callable, Container, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from barloom.sources.folders import Folder
from barloom.sources.loads import list_published_loads, publishing

# Manifest file in each load. Maps every table partition to the load that contained it at publish time.
_PARTITION_MANIFEST = "_HOLDERS"


class ConstraintError(ValueError):
    """Raised when rows violate the target table's schema or constraints."""


@dataclass(frozen=True)
class TableSpec:
    """Column types, unique key and partition columns of a table. Only ``nullable`` columns may be null."""

    columns: Mapping[str, str]
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    nullable: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.nullable]

    def check_types(self, df: DataFrame) -> None:
        """Raise unless every declared column is present with its declared type."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
            for name, dtype in self.columns.items()
            if actual_types.get(name) != dtype
        ]
        if mismatches:
            raise ConstraintError("; ".join(mismatches))

    def check_not_null(self, df: DataFrame) -> None:
        """Raise if a required column contains a null. Parquet scans can use the footer null counts for this."""
        _raise_on_violations(self._nulls(df))

    def check_rows(self, df: DataFrame) -> None:
        """Raise if a required column contains a null or a key is duplicated."""
        duplicate_keys = df.groupBy(*self.key).count().filter(col("count") > 1)
        _raise_on_violations(
            self._nulls(df).union(
                duplicate_keys.select(self._fault(lit("Repeated key")))
            )
        )

    def _nulls(self, df: DataFrame) -> DataFrame:
        message = coalesce(
            *(when(col(name).isNull(), f"Null {name}") for name in self.required)
        )
        # A predicate mixing partition and data columns would prevent both partition pruning and predicate pushdown.
        data_columns = [name for name in self.required if name not in self.partition_by]
        partition_nulls, data_nulls = (
            df.filter(_any_null(columns))
            for columns in (self.partition_by, data_columns)
        )
        return partition_nulls.union(data_nulls).select(self._fault(message))

    def _fault(self, message: Column) -> Column:
        return concat_ws(" at ", message, to_json(struct(*self.key))).alias("fault")

    def filed(self, df: DataFrame) -> DataFrame:
        """Rebalance for writing to limit small files and split large partitions, then sort each file by key."""
        return df.hint("rebalance", *self.partition_by).sortWithinPartitions(
            *self.partition_by, *self.key
        )

    def with_defaults(self, df: DataFrame) -> DataFrame:
        """Add any required, non-key numeric columns missing from ``df``, defaulting to 0."""
        missing = [
            name
            for name in self.required
            if name not in df.columns and name not in self.key
        ]
        missing_numeric = [
            name
            for name in missing
            if self.columns[name] in ("int", "bigint", "double")
        ]
        return df.withColumns(
            {name: lit(0).cast(self.columns[name]) for name in missing_numeric}
        )


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(operator.or_, map(isnull, columns), lit(False))


def _raise_on_violations(violations: DataFrame) -> None:
    for row in violations.orderBy("fault").take(1):
        raise ConstraintError(row.fault)


def create_empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def _get_partition_manifest(load: Folder | None) -> dict[str, str]:
    """Return a mapping from each partition's relative path to the name of the load that contains it."""
    return json.loads((load / _PARTITION_MANIFEST).read_text()) if load else {}


def list_superseded_folders(root: Folder) -> Iterator[Folder]:
    """Yield published loads with no current rows, and the overwritten partitions of the remaining loads."""
    loads = list(list_published_loads(root))
    manifest = _get_partition_manifest(next(iter(loads), None))
    for load in loads:
        if load.name in manifest.values():
            partitions = (
                path
                for path, load_name in _get_partition_manifest(load).items()
                if load_name == load.name
            )
            yield from (
                root / f"{load.name}{path}"
                for path in partitions
                if manifest[path] != load.name
            )
        else:
            yield load


class Table:
    """A table stored as a folder of published loads. Each partition is read from the latest load that contains it."""

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec):
        self.spark = spark
        self.root = Folder(spark, path)
        self.layout = layout
        self._own_loads: list[Folder] = []

    def exists(self) -> bool:
        return any(list_published_loads(self.root))

    def read(self, partitions: Container[str] | None = None) -> DataFrame:
        """Read the current rows. Partition filters prune folders; passing ``partitions`` also skips listing them."""
        manifest = {
            path: load
            for path, load in self._holders().items()
            if partitions is None or unquote(path) in partitions
        }
        return self._scan(
            [f"{self.root.path}/{load}{path}" for path, load in manifest.items()]
        )

    def replace(self, df: DataFrame, audit: bool = False) -> None:
        """Atomically overwrite the partitions present in ``df``, leaving the others unchanged.

        With ``audit``, the written files are checked for nulls and duplicate keys before they are published.
        """
        df = self.layout.with_defaults(df)
        self.layout.check_types(df)
        with publishing(self.root) as load:
            df.select(*self.layout.columns).write.partitionBy(
                *self.layout.partition_by
            ).parquet(load.path)
            if audit:
                self.layout.check_rows(self._scan([load.path]))
            (load / _PARTITION_MANIFEST).write_text(
                json.dumps(
                    self._holders() | dict.fromkeys(self._parts(load), load.name)
                )
            )
        self._own_loads.append(load)

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        audit: bool = False,
    ) -> None:
        """Write ``merge_fn(existing, updates)``, reading and rewriting only the partitions present in ``updates``.

        ``updates`` is evaluated twice, so cache it if it is expensive to compute.
        """
        partition_by = self.layout.partition_by
        if not (partition_by and self.exists()):
            self.replace(merge_fn(self.read(), updates), audit)
            return
        partition_path = concat(
            *(concat(lit(f"/{name}="), name) for name in partition_by)
        )
        # Collects only one value per output partition.
        affected_partitions = {
            row[0] for row in updates.select(partition_path).distinct().collect()
        }
        if affected_partitions:
            self.replace(merge_fn(self.read(affected_partitions), updates), audit)

    def expire_own_loads(self, keep: int) -> None:
        """Delete superseded loads written by this instance, retaining its last ``keep`` for in-flight readers."""
        candidates = self._own_loads[: max(len(self._own_loads) - keep, 0)]
        referenced_loads = set(self._holders().values()) if candidates else set()
        for load in candidates:
            if load.name not in referenced_loads:
                load.remove()
                self._own_loads.remove(load)

    def _holders(self) -> dict[str, str]:
        return _get_partition_manifest(next(list_published_loads(self.root), None))

    def _parts(self, load: Folder) -> list[str]:
        """List a load's relative partition paths. An unpartitioned table has a single empty path."""
        folders = [load]
        for column in self.layout.partition_by:
            folders = [
                entry for folder in folders for entry in folder.entries(f"{column}=")
            ]
        return [folder.path.removeprefix(load.path) for folder in folders]

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_dataframe(self.spark, self.layout.schema)
        reader = self.spark.read.schema(self.layout.schema).option(
            "basePath", self.root.path
        )
        return reader.parquet(*paths).select(*self.layout.columns)
