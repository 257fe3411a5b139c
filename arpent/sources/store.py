"""Versioned output folders with atomic multi-table commits.

Parquet has no multi-table transactions, so a job stages its data in new folders ("pieces") and
then commits one small manifest that lists them:

    output/_commits/00000002.json
    output/vente/v00000001-5f0c1e9a/part-*.parquet
    output/vente/v00000002-b7d2403c/part-*.parquet

Readers use the latest manifest. A run that stops before committing has no visible effect, and since no
file is ever rewritten or removed, a reader that started earlier keeps a consistent snapshot.
"""

import json
import logging
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, min_by, struct
from pyspark.sql.types import StructType

from arpent.errors import ConcurrentWriteError, MissingInputError
from arpent.frames import broadcast_if_small, union_all
from arpent.session import run_concurrently
from arpent.sources import files, scratch

log = logging.getLogger(__name__)

# An upserted table is compacted into a single piece once it exceeds this many pieces.
_MAX_UPSERT_PIECES = 16
# Tiered compaction merges this many appended pieces of one tier into a single piece of the next.
_PIECES_PER_MERGE = 16


class Store:
    """A snapshot of an output folder at one version, plus any later writes made through this object.

    `notes` holds job metadata that persists between runs, and is committed together with the tables.
    """

    def __init__(self, spark: SparkSession, folder: str, version: int | None = None):
        self.spark = spark
        self.folder = files.qualify(spark, folder)
        self.version = self._newest_version() if version is None else version
        if version and not files.exists(spark, self._manifest(version)):
            raise MissingInputError(f"{self.folder} has no version {version}")
        manifest = (
            json.loads(files.read_text(spark, self._manifest(self.version)))
            if self.version
            else {}
        )
        self.notes: dict = manifest.get("notes", {})
        self._entries: dict[str, dict] = manifest.get("entries", {})

    @classmethod
    def for_job(cls, spark: SparkSession, folder: str | None, job: str) -> "Store":
        """Open a job's output folder, or a new one in the shared folder if none is given."""
        return cls(spark, folder or scratch.new_folder(spark, job))

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def names(self) -> list[str]:
        return sorted(self._entries)

    def paths(self, name: str) -> list[str]:
        """Return an entry's data folders, oldest first."""
        if name not in self._entries:
            raise MissingInputError(f"{self.folder} holds no {name}")
        return [f"{self.folder}/{piece}" for piece in self._entries[name]["pieces"]]

    def path(self, name: str) -> str:
        """Return the data folder of an entry that has exactly one piece."""
        (path,) = self.paths(name)
        return path

    def read(self, name: str) -> DataFrame:
        """Read a table as of this version. For an upserted table, return the latest row for each key."""
        paths = self.paths(name)
        entry = self._entries[name]
        if "schema" not in entry:
            raise MissingInputError(
                f"{name} is not a table but the files in {paths[0]}"
            )
        reader = self.spark.read.schema(entry["schema"])
        if "keys" not in entry or len(paths) == 1:
            return reader.parquet(*paths)
        row_versions = union_all(
            reader.parquet(path).select(
                *entry["keys"], struct("*").alias("row"), lit(age).alias("age")
            )
            for age, path in enumerate(reversed(paths))
        )
        return (
            row_versions.groupBy(*entry["keys"])
            .agg(min_by("row", "age").alias("row"))
            .select("row.*")
        )

    def read_partitions(self, name: str, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions of a table without listing files in the others."""
        paths = [
            path for path in self.paths(name) if _parse_partition(path) in partitions
        ]
        return self.spark.read.schema(self._entries[name]["schema"]).parquet(*paths)

    def reserve(self, name: str) -> str:
        """Reserve and return a new path for files that aren't Parquet tables, replacing the entry `name`."""
        self._entries[name] = {"pieces": [self._new_piece(name)]}
        return self.path(name)

    def write(
        self,
        name: str,
        rows: DataFrame,
        append: bool = False,
        columns: Sequence[str] = ("*",),
    ) -> DataFrame:
        """Overwrite or append to a table and return the written rows. Later reads expose only `columns`."""
        piece = self._new_piece(name)
        rows.write.parquet(f"{self.folder}/{piece}")
        self._record(name, rows.select(*columns).schema, [piece], append)
        return self.spark.read.schema(rows.schema).parquet(f"{self.folder}/{piece}")

    def write_all(
        self, tables: Mapping[str, DataFrame], append: bool = False
    ) -> dict[str, DataFrame]:
        """Write several tables concurrently."""
        writes = [partial(self.write, name, df, append) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def write_routed(
        self,
        rows: DataFrame,
        target_table: Column,
        tables: Mapping[str, Sequence[str]],
        append: bool = False,
    ) -> None:
        """Route each row to its `target_table` in a single pass. `tables` maps table names to their columns."""
        piece = self._write_split(next(iter(tables)), rows, target_table)
        for name, columns in tables.items():
            # Create the folder even if the table received no rows.
            files.make_folder(self.spark, f"{self.folder}/{piece}/part={name}")
            self._record(
                name, rows.select(*columns).schema, [f"{piece}/part={name}"], append
            )

    def write_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition: Column,
        only: Collection[str] | None = None,
    ) -> None:
        """Overwrite a partitioned table. If `only` is given, overwrite those partitions and retain the rest."""
        existing = (
            self._entries[name]["pieces"]
            if only is not None and name in self._entries
            else []
        )
        retained = [piece for piece in existing if _parse_partition(piece) not in only]
        piece = self._write_split(name, rows, partition)
        children = files.list_names(self.spark, f"{self.folder}/{piece}")
        written = [
            f"{piece}/{child}" for child in children if child.startswith("part=")
        ]
        self._record(name, rows.schema, retained + written, append=False)

    def upsert(self, name: str, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert rows by key, writing only the changes. Keys must be unique within `changes`."""
        written_df = self.write(name, changes, append=True)
        self._entries[name]["keys"] = list(keys)
        if len(self.paths(name)) > _MAX_UPSERT_PIECES:
            self.write(name, self.read(name))
        return written_df

    def compact(self, name: str) -> None:
        """Compact the most recent pieces of a table that is appended to in every version.

        Every 16th version merges the pieces of the last 16, every 256th those of the last 256, and so on. Both the
        piece count and the write amplification grow logarithmically with the number of versions.
        """
        version, span = self.version + 1, 1
        while version % (span * _PIECES_PER_MERGE) == 0:
            span *= _PIECES_PER_MERGE
        recent_pieces = [
            piece
            for piece in self._entries[name]["pieces"]
            if _parse_version(piece) > version - span
        ]
        if len(recent_pieces) > 1:
            self.write(name, self._take_out(name, recent_pieces), append=True)

    def delete(self, name: str, keys: DataFrame) -> None:
        """Delete the rows matching `keys` from an appended table, rewriting only the affected pieces."""
        folder_sql = "element_at(split(_metadata.file_path, '/'), -2) AS folder"
        matches = (
            self.read(name)
            .selectExpr(*keys.columns, folder_sql)
            .distinct()
            .join(keys, keys.columns, "left_semi")
        )
        affected_pieces = [
            f"{name}/{row.folder}"
            for row in matches.select("folder").distinct().collect()
        ]
        if affected_pieces:
            df = self._take_out(name, affected_pieces)
            remaining_df = df.join(
                broadcast_if_small(keys), keys.columns, "left_anti"
            ).select(*df.columns)
            self.write(name, remaining_df, append=True)

    def commit(self, **notes: object) -> None:
        """Atomically commit all writes made through this object."""
        self.notes.update(notes)
        manifest = json.dumps(
            {"entries": self._entries, "notes": self.notes}, indent=1, sort_keys=True
        )
        if not files.create_text(
            self.spark, self._manifest(self.version + 1), manifest
        ):
            raise ConcurrentWriteError(
                f"{self.folder} changed while this run was writing; run it again."
            )
        self.version += 1
        log.info("Committed version %d of %s", self.version, self.folder)

    def _take_out(self, name: str, pieces: Collection[str]) -> DataFrame:
        """Remove pieces from the table's entry and return their rows. The files are retained for earlier versions."""
        entry = self._entries[name]
        entry["pieces"] = [piece for piece in entry["pieces"] if piece not in pieces]
        return self.spark.read.schema(entry["schema"]).parquet(
            *(f"{self.folder}/{piece}" for piece in pieces)
        )

    def _write_split(self, name: str, rows: DataFrame, partition: Column) -> str:
        piece = self._new_piece(name)
        rows.withColumn("part", partition).write.partitionBy("part").parquet(
            f"{self.folder}/{piece}"
        )
        return piece

    def _record(
        self, name: str, schema: StructType, pieces: list[str], append: bool
    ) -> None:
        existing = (
            self._entries[name]["pieces"] if append and name in self._entries else []
        )
        ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        self._entries[name] = {"schema": ddl, "pieces": existing + pieces}

    def _new_piece(self, name: str) -> str:
        return f"{name}/v{self.version + 1:08d}-{uuid4().hex[:8]}"

    def _manifest(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:08d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no file listing is needed."""
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self._manifest(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _parse_partition(piece: str) -> str:
    return piece.rpartition("/part=")[2]


def _parse_version(piece: str) -> int:
    return int(piece.rpartition("/v")[2].partition("-")[0])
