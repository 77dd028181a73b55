"""Result tables on plain files, with atomic overwrites and upserts.

Every write goes to new directories, ``<store>/<table>/commit=<n>``, and becomes visible only once a
small manifest is published. A job that fails midway therefore leaves the store unchanged, multi-table
commits are atomic, and an upsert writes only the changed rows. Files are never overwritten or
deleted; the store's owner may expire directories that the latest manifest does not reference.
"""

import json
import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orbitgauge.operators.joins import prepare_for_skew_join
from orbitgauge.operators.picking import last_per_key
from orbitgauge.schemas import INT, schema_of, types_of
from orbitgauge.session import map_concurrently
from orbitgauge.sources import indexed_csv
from orbitgauge.sources.files import Folder, input_bytes
from orbitgauge.sources.scratch import new_scratch_path

SHARDS_SETTING = "spark.orbitgauge.shards"

# If SHARDS_SETTING is unset, a new table gets MIN_SHARDS plus one shard per this many bytes of input.
INPUT_BYTES_PER_SHARD = 8 * 2**30
MIN_SHARDS = 8


@dataclass(frozen=True)
class Table:
    """Storage layout and update semantics of a table in a store.

    Attributes:
        key: Upsert key. A commit replaces existing rows with a matching key. Without a key, it
            overwrites the whole table.
        ledger: For a table with any number of rows per key, a companion table with one row per key,
            committed with it. A key listed there has all its existing rows removed, even if it has no new ones.
        shard_by: A high-cardinality column, hashed into a fixed number of directories. A point lookup
            reads one directory, without the small-files problem of partitioning by value.
        partition_by: Low-cardinality partition columns, with one directory per value.
        sort_by: The sort order within each file, which lets Parquet statistics skip row groups.
        recency: A key column that increases as data arrives. Reads with ``among`` skip files older
            than all requested keys, and compaction keeps the rows in this order.
        csv: Store indexed CSV instead of Parquet.
    """

    name: str
    key: tuple[str, ...] = ()
    ledger: "Table | None" = None
    shard_by: str | None = None
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    recency: str | None = None
    csv: bool = False


class Store:
    """A single-writer directory of tables. Without a path, a new store is created in the shared folder.

    For each table, the manifest lists the commits that contain each shard's rows.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark, "store")
        self._log = Folder(spark, f"{self.path}/_log")
        self._claimed = 0
        if not path:
            logging.getLogger(__name__).info(
                "No output folder was given; tables go to %s", self.path
            )

    def has(self, table: Table) -> bool:
        return table.name in self._manifest()["tables"]

    def note(self, name: str):
        """Return the metadata value last committed under this name, or None."""
        return self._manifest()["notes"].get(name)

    def commit(
        self, table_dfs: Mapping[Table, DataFrame], *, replace: bool = False, **notes
    ) -> None:
        """Atomically commit the tables and JSON notes. With ``replace``, keyed tables are also overwritten."""
        self._commit(table_dfs, dict.fromkeys(table_dfs) if replace else {}, notes)

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Commit one table and return its stored rows."""
        self.commit({table: df})
        return self.read(table)

    def read(
        self, table: Table, *, among: DataFrame | None = None, **filters
    ) -> DataFrame:
        """Return the table's current rows.

        ``filters`` are column equality filters. ``among`` is semi-joined on its columns, which must be
        part of the key; the join runs before versions are deduplicated, so only the requested keys
        are shuffled. Both prune shards that cannot contain matching rows.
        """
        entry = self._entry(table)
        column_types = types_of(StructType.fromJson(entry["schema"]))
        shards, recency_filter = None, F.lit(True)
        if table.shard_by in filters:
            shard_value = F.lit(filters[table.shard_by]).cast(
                column_types[table.shard_by]
            )
            shards = (
                self.spark.sql("VALUES 1").select(_shard_id(shard_value, entry)).first()
            )
        if among is not None and table.shard_by in among.columns:
            shards = among.select(
                F.collect_set(_shard_id(F.col(table.shard_by), entry))
            ).first()[0]
        if among is not None and table.recency in among.columns:
            lower_bound = among.select(F.min(table.recency).cast("string")).first()[0]
            recency_filter = F.col(table.recency) >= F.lit(lower_bound).cast(
                column_types[table.recency]
            )
        df = self._current(table, shards, among).filter(recency_filter)
        for name, value in filters.items():
            df = df.filter(F.col(name) == value)
        return df

    def compact(self, *tables: Table) -> None:
        """Rewrite shards that span multiple commits, so reads skip version deduplication. Pass ledgers too."""
        table_dfs, overwrites = {}, {}
        ledgers = [table.ledger for table in tables]
        for table in tables:
            # A ledger identifies current rows by commit number, so it and its tables must be rewritten in full.
            fragmented = [
                shard
                for shard, commits in enumerate(self._entry(table)["commits"])
                if len(commits) > 1
            ]
            overwrites[table] = None if table.ledger or table in ledgers else fragmented
            if overwrites[table] != []:
                df = self._current(table, overwrites[table])
                by_range = table.recency and not table.shard_by
                table_dfs[table] = (
                    df.repartitionByRange(table.recency, *table.key) if by_range else df
                )
        self._commit(table_dfs, overwrites, {})

    def _commit(
        self,
        table_dfs: Mapping[Table, DataFrame],
        overwrites: Mapping[Table, Collection[int] | None],
        notes: Mapping,
    ) -> None:
        """Write and publish a commit. ``overwrites`` maps tables to the shards to overwrite, or None for all."""
        snapshot = self._manifest()
        number = self._claim_number()

        def write_table(table: Table) -> dict:
            dropped_shards = overwrites.get(
                table, () if table.key or table.ledger else None
            )
            prev_entry = (
                snapshot["tables"].get(table.name)
                if dropped_shards is not None
                else None
            )
            commits = (
                prev_entry["commits"]
                if prev_entry
                else [[]] * self._shard_count(table, table_dfs[table])
            )
            entry = {"schema": table_dfs[table].schema.jsonValue(), "commits": commits}
            written = self._write(table, table_dfs[table], number, entry)
            retained = (
                [] if shard in (dropped_shards or ()) else prev
                for shard, prev in enumerate(commits)
            )
            return entry | {
                "commits": [
                    prev + [number] * (shard in written)
                    for shard, prev in enumerate(retained)
                ]
            }

        entries = dict(
            zip(
                (table.name for table in table_dfs),
                map_concurrently(self.spark, write_table, table_dfs),
            )
        )
        if self._manifest() != snapshot:
            raise RuntimeError(
                f"Another writer has committed to {self.path} meanwhile; run the job again"
            )
        manifest = {
            "tables": snapshot["tables"] | entries,
            "notes": snapshot["notes"] | notes,
        }
        self._log.publish_text(f"{number:010d}.json", json.dumps(manifest))

    def _entry(self, table: Table) -> dict:
        entry = self._manifest()["tables"].get(table.name)
        if entry is None:
            raise FileNotFoundError(
                f"No table {table.name!r} has been committed to {self.path}"
            )
        return entry

    def _manifest(self) -> dict:
        filenames = (
            f"{number:010d}.json" for number in range(self._last_claimed(), 0, -1)
        )
        latest_file = next(filter(self._log.has, filenames), None)
        return (
            json.loads(self._log.read_text(latest_file))
            if latest_file
            else {"tables": {}, "notes": {}}
        )

    def _last_claimed(self) -> int:
        """Find the last claimed commit number. Numbers are contiguous, so exponential search avoids listing the log."""
        step = 1
        while step:
            found = self._log.has(f"{self._claimed + step:010d}.started")
            self._claimed, step = (
                (self._claimed + step, 2 * step)
                if found
                else (self._claimed, step // 2)
            )
        return self._claimed

    def _claim_number(self) -> int:
        """Reserve a commit number that no previous attempt has used, whether or not it completed."""
        number = self._last_claimed() + 1
        self._log.create_text(f"{number:010d}.started")
        return number

    def _shard_count(self, table: Table, df: DataFrame) -> int:
        if not table.shard_by:
            return 1
        return int(
            self.spark.conf.get(SHARDS_SETTING, None)
            or MIN_SHARDS + input_bytes(df) // INPUT_BYTES_PER_SHARD
        )

    def _write(self, table: Table, df: DataFrame, number: int, entry: dict) -> set[int]:
        """Write a table's data for one commit and return the IDs of the shards written."""
        partition_cols = list(table.partition_by)
        if table.shard_by:
            # Unlike repartition, the rebalance hint lets Spark split a skewed shard across several tasks.
            df = df.withColumn("shard", _shard_id(F.col(table.shard_by), entry)).hint(
                "rebalance", "shard"
            )
            partition_cols.insert(0, "shard")
        if table.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *table.sort_by)
        path = f"{self.path}/{table.name}/commit={number}"
        if table.csv:
            indexed_csv.write(df, path, partition_cols)
        else:
            df.write.partitionBy(*partition_cols).parquet(path)
        if not table.shard_by:
            return {0}
        return {
            int(name[len("shard=") :])
            for name in Folder(self.spark, path).names()
            if name.startswith("shard=")
        }

    def _current(
        self,
        table: Table,
        shards: Collection[int] | None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        entry = self._entry(table)
        df = self._scan(table, entry, shards)
        if among is not None:
            df = df.join(prepare_for_skew_join(among), among.columns, "left_semi")
        version_entry = self._entry(table.ledger) if table.ledger else entry
        if max(map(len, version_entry["commits"])) > 1:
            if table.ledger:
                ledger_df = self._scan(table.ledger, version_entry, None)
                latest_commits = ledger_df.groupBy(*table.ledger.key).agg(
                    F.max("commit").alias("commit")
                )
                df = df.join(
                    prepare_for_skew_join(latest_commits),
                    latest_commits.columns,
                    "left_semi",
                )
            else:
                df = last_per_key(df, table.key, ["commit"])
        return df.select(*StructType.fromJson(entry["schema"]).names)

    def _scan(
        self, table: Table, entry: dict, shards: Collection[int] | None
    ) -> DataFrame:
        """Read all row versions in the given shards (all shards if None), with their ``commit`` numbers."""
        base_path = f"{self.path}/{table.name}"
        schema = StructType.fromJson(entry["schema"])
        paths = [
            f"{base_path}/commit={number}"
            + (f"/shard={shard}" if table.shard_by else "")
            for shard in (range(len(entry["commits"])) if shards is None else shards)
            for number in entry["commits"][shard]
        ]
        if table.csv and paths:
            cells = indexed_csv.read_cells(
                self.spark, paths, len(schema), {"commit": INT}, basePath=base_path
            )
            return indexed_csv.match_headers(cells, schema)
        reader = self.spark.read.schema(schema_of(**types_of(schema), commit=INT))
        return reader.option("basePath", base_path).parquet(*paths)


def _shard_id(value: Column, entry: dict) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(len(entry["commits"]))).cast("int")
