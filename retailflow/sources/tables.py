"""Parquet tables in the session's catalog."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field
from typing import Any, ClassVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retailflow.runtime import PARQUET_OPTIONS
from retailflow.sources.files import FileSystemClient

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# By default a file stream skips files that are a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

# One value per partition column.
Partition = tuple[str | int | None, ...]


def isin_null_safe(column: str, values: Collection[Any]) -> Column:
    """Build an `isin` predicate in which None matches nulls. Partition pruning still applies."""
    in_values = F.col(column).isin(
        sorted(value for value in values if value is not None)
    )
    return (
        in_values | F.isnull(column)
        if None in values
        else in_values & F.isnotnull(column)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame whose joins and unions the optimizer can eliminate."""
    return spark.createDataFrame([], schema).limit(0)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of file metadata, via Arrow so reads need no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@dataclass(eq=False)
class Table:
    """An external table. Partition columns, if any, come last in the schema.

    The files are the source of truth: on first use, the table is re-registered if its catalog
    entry is missing or points to a former location. The table is created on first write and
    reads as empty until then. Concurrent writers are not supported.
    """

    spark: SparkSession
    files: FileSystemClient
    name: str
    location: str
    schema: StructType
    partitioned_by: tuple[str, ...] = ()
    former_locations: tuple[str, ...] = ()
    _registered: bool = field(default=False, init=False)
    options: ClassVar[dict[str, str]] = PARQUET_OPTIONS

    @property
    def namespace(self) -> str:
        """The namespace part of the qualified table name."""
        return self.name.rpartition(".")[0]

    @property
    def partition(self) -> str:
        """The top-level partition column."""
        return self.partitioned_by[0]

    def exists(self) -> bool:
        """Return whether the table has been created, in this session or an earlier one."""
        return self.files.exists(self.location)

    def create(self) -> None:
        """Create the namespace and the table if they do not exist."""
        if self._registered:
            return
        catalog = self.spark.catalog
        if not catalog.tableExists(self.name):
            self._register()
        elif (comment := catalog.getTable(self.name).description) == _ownership_marker(
            self.location
        ):
            catalog.refreshTable(self.name)
        elif comment in map(_ownership_marker, self.former_locations):
            self.spark.sql(f"DROP TABLE {self.name}")
            self._register()
        else:
            raise ValueError(
                f"{self.name} belongs to something else; configure another namespace"
            )
        self._registered = True

    def unregister(self) -> None:
        """Drop the table from the catalog, keeping its data files."""
        self.create()
        self.spark.sql(f"DROP TABLE {self.name}")
        self._registered = False

    def recover(self) -> None:
        """Recover the table after its writer was killed.

        Uncommitted output is moved aside so that the next append does not commit it. Partitions
        are then synced, as the catalog may have missed additions and removals.
        """
        if self.files.exists(f"{self.location}/_temporary"):
            self.files.move(f"{self.location}/_temporary", self._new_draft())
        if self.partitioned_by and self.exists():
            self._sync_partitions()

    def read(self) -> DataFrame:
        """Read the full table."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        self.create()
        return self.spark.table(self.name)

    def read_partitions(self, values: Collection[Any]) -> DataFrame:
        """Read the given top-level partitions, pruning the rest."""
        return self.read().where(isin_null_safe(self.partition, values))

    def read_stream(self) -> DataFrame:
        """Stream each row once. Only valid for tables that grow by whole partitions."""
        self.create()
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
        )
        return reader.schema(self.schema[:-1]).parquet(self.location)

    def partitions(self) -> set[str | None]:
        """Return the top-level partition values found in storage, as strings."""
        if not self.partitioned_by:
            return set()
        prefix = f"{self.partition}="
        names = self.files.list_names(self.location)
        values = {
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        }
        return {None if value == NULL_PARTITION else value for value in values}

    def has_partition(self, partition_value: int) -> bool:
        """Return whether `add_partition` has published this partition."""
        return self.files.exists(self._partition_folder(partition_value))

    def add_partition(self, partition_value: int, rows: DataFrame) -> None:
        """Publish `rows` as a partition with a single rename, unless it already exists."""
        self.create()
        if not self.has_partition(partition_value):
            staging_path = self._new_draft()
            rows.select(*self.schema.names[:-1]).write.options(**self.options).parquet(
                staging_path
            )
            self.files.move(staging_path, self._partition_folder(partition_value))
        self._announce(partition_value)

    def add_files(self, partition_value: int, paths: Iterable[str]) -> None:
        """Publish Parquet files that match the table's schema as a new partition."""
        self.create()
        staging_path = self._new_draft()
        self.files.make_folder(staging_path)
        self.files.move_all(
            {path: f"{staging_path}/{posixpath.basename(path)}" for path in paths}
        )
        self.files.move(staging_path, self._partition_folder(partition_value))
        self._announce(partition_value)

    def append(self, rows: DataFrame) -> None:
        """Append `rows` as new files."""
        self._insert(rows, overwrite=False)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`, which must not be read from the table itself."""
        if self.partitions():
            self._overwrite_folder(rows, self.location, self.partitioned_by)
            self._sync_partitions()
        else:
            self._insert(rows, overwrite=True)

    def replace_partitions(
        self, rows: DataFrame, vacated: Collection[Partition] = ()
    ) -> None:
        """Overwrite the partitions present in `rows` and truncate any other `vacated` partitions.

        `rows` may be derived from the table itself, but a failure can then lose those partitions,
        so rows that exist nowhere else must go through a `StagedOverwrite`.
        """
        to_truncate = set(vacated)
        if to_truncate:
            to_truncate -= set(
                map(tuple, rows.select(*self.partitioned_by).distinct().collect())
            )
        self._insert(rows, overwrite=True)
        nulls = ", ".join(["NULL"] * (len(self.schema) - len(self.partitioned_by)))
        for values in to_truncate:
            partition_spec = ", ".join(
                map("{} = {}".format, self.partitioned_by, map(_sql_literal, values))
            )
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({partition_spec}) SELECT {nulls} WHERE false"
            )

    def _register(self) -> None:
        has_partitions = bool(self.partitions())
        self.files.make_folder(self.location)
        namespace_location = _sql_literal(posixpath.dirname(self.location))
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {namespace_location}"
        )
        partition_cols = ", ".join(self.partitioned_by)
        partition_clause = (
            f"PARTITIONED BY ({partition_cols})" if partition_cols else ""
        )
        options = ", ".join(
            f"'{name}' '{value}'" for name, value in self.options.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}) USING parquet "
            f"OPTIONS ({options}, partitionOverwriteMode 'dynamic') {partition_clause} "
            f"COMMENT {_sql_literal(_ownership_marker(self.location))} LOCATION {_sql_literal(self.location)}"
        )
        if has_partitions:
            self.spark.catalog.recoverPartitions(self.name)

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        self.create()
        rows.select(*self.schema.names).write.insertInto(self.name, overwrite)
        # A stream writes from its own session, which leaves this session's file listing stale.
        self.spark.catalog.refreshTable(self.name)

    def _overwrite_folder(
        self, rows: DataFrame, folder: str, partition_cols: Sequence[str]
    ) -> None:
        """Overwrite `folder` with `rows`, partitioned by `partition_cols`."""
        self.create()
        data_cols = [
            name for name in self.schema.names if name not in self.partitioned_by
        ]
        writer = rows.select(*data_cols, *partition_cols).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.options(**self.options).parquet(
            folder, mode="overwrite", partitionBy=list(partition_cols)
        )

    def _sync_partitions(self) -> None:
        self.create()
        self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")

    def _announce(self, partition_value: int) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION ({self.partition} = {partition_value})"
        )

    def _new_draft(self) -> str:
        """Return a unique staging path. Its leading underscore hides it from readers."""
        return f"{self.location}/_draft_{uuid.uuid4().hex}"

    def _partition_folder(self, value: int | str | None) -> str:
        return f"{self.location}/{self.partition}={NULL_PARTITION if value is None else value}"


class StagedOverwrite:
    """A staged copy of the rows that a job step uses to overwrite part of a table.

    Staging is atomic. If the overwrite fails, a retry with the same step name reuses the staged
    rows, so it does not depend on partitions that the failed attempt may have corrupted.
    """

    def __init__(self, table: Table, step_name: str) -> None:
        self._table = table
        self._folder = f"{table.location}/_draft_{step_name}"
        self._written_here = False

    def of(self, rows: Callable[[], DataFrame]) -> DataFrame:
        """Return the staged rows, calling `rows` only if no staged copy exists yet."""
        table = self._table
        if not table.files.exists(self._folder):
            temp_path = f"{self._folder}_{uuid.uuid4().hex}"
            writer = rows().select(*table.schema.names).write
            writer.options(**table.options).parquet(f"{temp_path}/rows")
            table.files.move(temp_path, self._folder)
            self._written_here = True
        return table.spark.read.schema(table.schema).parquet(f"{self._folder}/rows")

    def discard(self) -> None:
        """Delete the staged copy once its step is committed. A copy from a failed run is kept."""
        if self._written_here:
            self._table.files.remove_scratch(self._folder)


def _ownership_marker(location: str) -> str:
    return f"Kept by retailflow in {location}"


def _sql_literal(value: str | int | None) -> str:
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
