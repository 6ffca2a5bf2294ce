"""Output tables, stored as plain Parquet tables in one namespace of the session catalog.

Data is never overwritten in place. Replacement rows are written to a new folder, and the table or
partition location is updated only after the write succeeds. A failed job therefore leaves the
previous data readable, and a job can read the table it is rewriting. Cleanup of superseded
folders is left to the storage retention policy.

Each change is first recorded in a metadata log in the namespace's folder. A later process that
opens the same namespace and root re-registers the tables from it, so no metastore is needed.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from datetime import date
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from boxtally.scaling import (
    ROW_BYTES,
    broadcast_if_fits,
    checkpoint_to_shared_folder,
    fits_broadcast,
    get_shared_folder,
)
from boxtally.session import default_settings
from boxtally.sources.table_records import Storage, TableMetadata, TableMetadataLog

# Tables are partitioned by a single low-cardinality column: a date or a bucket number.
PartitionValue = date | int | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Each task keeps one file open per partition, and falls back to sorting only above this limit.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "100"}


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _to_absolute_path(path: str) -> str:
    """Make a local path absolute so the catalog does not resolve it against its own directory."""
    return path if urlparse(path).scheme else os.path.abspath(path)


def _fields_to_ddl(fields: Sequence[StructField]) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in fields
    )


def _partition_label(value: PartitionValue) -> str:
    return _NULL_PARTITION if value is None else str(value)


def _partition_clause(column: str, label: str) -> str:
    return f"PARTITION ({column} = {'NULL' if label == _NULL_PARTITION else _quote_literal(label)})"


def get_partition_values(df: DataFrame, column: str) -> list[PartitionValue]:
    """Collect the distinct values of a low-cardinality partition column."""
    return [value for (value,) in df.select(column).distinct().collect()]


def _partition_filter(column: str, values: Collection[PartitionValue]) -> Column:
    in_values = col(column).isin([value for value in values if value is not None])
    return in_values | col(column).isNull() if None in values else in_values


def _rebalance_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance by the partition column to avoid small files. Large partitions are still split."""
    return df.hint("rebalance", partition_by)


def _write_unsorted(
    df: DataFrame, folder: str, file_format: str, *partition_columns: str
) -> None:
    """Append to a partitioned folder using concurrent writers to avoid a shuffle or spill."""
    with default_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        df.write.save(
            folder, file_format, "append", partitionBy=list(partition_columns)
        )


def _batch_partitions_for_broadcast(
    spark: SparkSession, key_counts: Mapping[PartitionValue, int]
) -> list[dict[PartitionValue, int]]:
    """Group partitions into batches whose combined keys fit in a single broadcast."""
    batches = [{}]
    for value, count in key_counts.items():
        size_bytes = (sum(batches[-1].values()) + count) * ROW_BYTES
        if batches[-1] and not fits_broadcast(spark, size_bytes):
            batches.append({})
        batches[-1][value] = count
    return batches


class Warehouse:
    """The namespace that jobs write to.

    An existing catalog namespace is used as is. Otherwise it is created in a folder of the same
    name under ``root`` (by default the shared folder), and any tables that earlier processes wrote
    there are re-registered.
    """

    def __init__(self, spark: SparkSession, namespace: str, root: str | None = None):
        if not re.fullmatch(r"\w+(\.\w+)?", namespace, re.ASCII):
            raise ValueError(f"Not a plain namespace name: {namespace!r}")
        self.spark = spark
        self.namespace = namespace
        if not spark.catalog.databaseExists(namespace):
            folder = (
                f"{_to_absolute_path(root or get_shared_folder(spark))}/{namespace}"
            )
            spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_quote_literal(folder)}"
            )
        self.location = unquote(spark.catalog.getDatabase(namespace).locationUri)
        self._storage = Storage(spark, self.location)
        self._records = TableMetadataLog(self._storage, f"{self.location}/_tables")
        for table in self._records.tables():
            if not self.exists(table):
                self._create(table, self._records.latest(table))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, uniquely named namespace in the cluster's shared folder."""
        return cls(spark, f"boxtally_{uuid.uuid4().hex[:12]}")

    def name(self, table: str) -> str:
        """Return the table's qualified name."""
        return f"{self.namespace}.{table}"

    def new_folder(self, prefix: str) -> str:
        """Return a unique path under ``prefix`` in the namespace's folder."""
        return f"{self.location}/{prefix}/{uuid.uuid4().hex}"

    def exists(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name(table))

    def read(
        self,
        table: str,
        partition_by: str | None = None,
        values: Collection[PartitionValue] = (),
    ) -> DataFrame:
        """Read the table, optionally filtered to the given partitions."""
        df = self.spark.table(self.name(table))
        return (
            df.filter(_partition_filter(partition_by, values)) if partition_by else df
        )

    def has_partition(self, table: str, value: PartitionValue) -> bool:
        """Return whether the partition exists, even if it is empty."""
        return self.exists(table) and _partition_label(value) in self.partition_labels(
            table
        )

    def partition_labels(self, table: str) -> set[str]:
        """Return the table's partition values as strings."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        return {partition.split("=", 1)[1] for (partition,) in partitions}

    def folder_of(self, table: str) -> str:
        """Return the data location of an unpartitioned table."""
        return self._records.latest(table).location

    def register(self, table: str, path: str, schema: StructType | None = None) -> None:
        """Register a Parquet path as an external table. Pass ``schema`` if it has no files yet."""
        if not self.exists(table):
            metadata = TableMetadata(
                _fields_to_ddl(schema.fields) if schema else "",
                "parquet",
                _to_absolute_path(path),
            )
            self._create(table, metadata)
            if metadata.location.startswith(self.location):
                self._records.add(table, metadata)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows with schema evolution: new columns are added and missing ones are null."""
        if not self.exists(table):
            self.replace(table, df)
            return
        columns_ddl = self._widen(table, df.schema)
        if (
            metadata := self._records.latest(table)
        ) and metadata.columns != columns_ddl:
            self._records.add(table, replace(metadata, columns=columns_ddl))
        aligned = self.read(table).limit(0).unionByName(df, allowMissingColumns=True)
        aligned.write.insertInto(self.name(table))

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
        *,
        gather: bool = True,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows.

        With ``gather=False``, the shuffle is skipped and each task writes a file per partition.
        """
        folder = self.new_folder(table)
        if partition_by and not gather:
            _write_unsorted(df, folder, file_format, partition_by)
        else:
            output_df = _rebalance_for_write(df, partition_by) if partition_by else df
            output_df.write.save(folder, file_format, partitionBy=partition_by)
        self._commit(table, df.schema, folder, partition_by, file_format)
        return self.read(table).select(*df.columns)

    def replace_several(
        self,
        tables: Mapping[str, Sequence[str]],
        df: DataFrame,
        target: Column,
        partition_by: str,
    ) -> None:
        """Overwrite several tables in a single write.

        ``tables`` maps each table name to its columns, and ``target`` gives each row's table.
        """
        folder = self.new_folder("_".join(tables))
        routed = df.withColumn("destination", target)
        _write_unsorted(routed, folder, "parquet", "destination", partition_by)
        for name, columns in tables.items():
            schema = df.select(*columns).schema
            self._commit(name, schema, f"{folder}/destination={name}", partition_by)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: str,
        values: Collection[PartitionValue],
        forget: Collection[PartitionValue] = (),
    ) -> DataFrame:
        """Overwrite only the partitions in ``values`` with ``df`` and return their stored rows.

        The partitions in ``forget`` are dropped in the same commit.
        """
        folder = self.new_folder(table)
        output_df = _rebalance_for_write(df, partition_by) if len(values) > 1 else df
        output_df.write.parquet(folder, partitionBy=partition_by)
        labels = set(map(_partition_label, values))
        dropped = set(map(_partition_label, forget))
        self._commit(
            table, df.schema, folder, partition_by, labels=labels, dropped=dropped
        )
        return self.read(table, partition_by, values).select(*df.columns)

    def merge(
        self,
        table: str,
        updates: DataFrame,
        keys: Sequence[str],
        *,
        remove: DataFrame | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Upsert ``updates`` on non-null ``keys`` and return the full resulting table.

        Existing rows whose key is in ``remove`` are deleted. In a partitioned table, only the
        affected partitions are rewritten. The merge is idempotent.
        """
        if not self.exists(table):
            return self.replace(table, updates, partition_by)
        existing = self.read(table)
        updates = checkpoint_to_shared_folder(updates)
        stale_keys = updates.select(*keys)
        if remove is not None:
            stale_keys = stale_keys.union(remove.select(*keys))
        if partition_by is None:
            self.replace(
                table,
                existing.join(stale_keys, list(keys), "left_anti").unionByName(updates),
            )
        else:
            self._merge_partitions(
                table,
                updates,
                checkpoint_to_shared_folder(stale_keys.distinct()),
                partition_by,
            )
        return self.read(table).select(*updates.columns)

    def _merge_partitions(
        self, table: str, updates: DataFrame, stale_keys: DataFrame, partition_by: str
    ) -> None:
        """Rewrite the partitions that receive ``updates`` or contain a key in ``stale_keys``.

        Unchanged rows are copied without a shuffle by a broadcast anti-join on the stale keys,
        batching as many partitions as fit in one broadcast. A partition is shuffled only if its
        own stale keys are too large to broadcast.
        """
        existing = self.read(table)
        keys = stale_keys.columns
        if partition_by not in keys:
            matched = existing.join(
                broadcast_if_fits(stale_keys, stale_keys.count()), keys, "left_semi"
            )
            stale_keys = checkpoint_to_shared_folder(
                matched.select(*keys, partition_by)
            )
        key_counts = dict.fromkeys(get_partition_values(updates, partition_by), 0)
        key_counts.update(stale_keys.groupBy(partition_by).count().collect())
        folder = self.new_folder(table)
        for batch in _batch_partitions_for_broadcast(self.spark, key_counts):
            in_batch = _partition_filter(partition_by, batch)
            batch_keys = broadcast_if_fits(
                stale_keys.filter(in_batch).select(*keys), sum(batch.values())
            )
            unchanged = existing.filter(in_batch).join(batch_keys, keys, "left_anti")
            merged = unchanged.unionByName(
                _rebalance_for_write(updates.filter(in_batch), partition_by)
            )
            _write_unsorted(merged, folder, "parquet", partition_by)
        self._commit(
            table,
            existing.schema,
            folder,
            partition_by,
            labels=set(map(_partition_label, key_counts)),
        )

    def _commit(
        self,
        table: str,
        schema: StructType,
        folder: str,
        partition_by: str | None,
        file_format: str = "parquet",
        labels: set[str] | None = None,
        dropped: Collection[str] = (),
    ) -> None:
        """Commit ``folder`` as the location of the table, or only the partitions in ``labels``."""
        table_exists = self.exists(table)
        existing_labels = (
            self.partition_labels(table) if table_exists and partition_by else set()
        )
        if labels is None:
            partition_folders = self._storage.names(folder) if partition_by else ()
            labels = {name.split("=", 1)[1] for name in partition_folders}
            dropped = existing_labels - labels
        new_locations = {label: f"{folder}/{partition_by}={label}" for label in labels}
        old_locations = (
            metadata.partitions if (metadata := self._records.latest(table)) else {}
        )
        retained = {
            label: path for label, path in old_locations.items() if label not in dropped
        }
        columns_ddl = (
            self._widen(table, schema)
            if table_exists
            else _fields_to_ddl(schema.fields)
        )
        metadata = TableMetadata(
            columns_ddl, file_format, folder, partition_by, retained | new_locations
        )
        self._records.add(table, metadata)

        if not table_exists:
            self._create(table, metadata)
        elif not partition_by:
            self._alter(table, f"SET LOCATION {_quote_literal(folder)}")
        else:
            for label in existing_labels & labels:
                path = _quote_literal(new_locations.pop(label))
                self._alter(
                    table,
                    f"{_partition_clause(partition_by, label)} SET LOCATION {path}",
                )
            self._add_partitions(table, partition_by, new_locations)
            for label in existing_labels.intersection(dropped):
                self._alter(table, f"DROP {_partition_clause(partition_by, label)}")

    def _create(self, table: str, metadata: TableMetadata) -> None:
        columns = f"({metadata.columns})" if metadata.columns else ""
        partitioning = (
            f"PARTITIONED BY ({metadata.partition_by})" if metadata.partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.name(table)} {columns} USING {metadata.file_format} "
            f"{partitioning} LOCATION {_quote_literal(metadata.location)}"
        )
        self._add_partitions(table, metadata.partition_by, metadata.partitions)

    def _add_partitions(
        self, table: str, column: str | None, locations: Mapping[str, str]
    ) -> None:
        clauses = (
            f"{_partition_clause(column, label)} LOCATION {_quote_literal(locations[label])}"
            for label in locations
        )
        if locations:
            self._alter(table, f"ADD {' '.join(clauses)}")

    def _widen(self, table: str, schema: StructType) -> str:
        """Add any columns missing from the table and return the full schema as DDL."""
        fields = self.read(table).schema.fields
        existing_names = {field.name.lower() for field in fields}
        if new_fields := [
            field for field in schema if field.name.lower() not in existing_names
        ]:
            self._alter(table, f"ADD COLUMNS ({_fields_to_ddl(new_fields)})")
        return _fields_to_ddl(fields + new_fields)

    def _alter(self, table: str, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(table)} {clause}")
