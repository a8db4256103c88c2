"""Parquet tables updated through atomic, labelled commits.

A commit is a directory, `commit=<number>_<label>`, published with a single rename. All writes for a batch
are therefore atomic, and the label lets a rerun detect that the batch is already committed.
Commits whose tables have long been superseded are archived in `_retired/` to keep the log short; nothing is
deleted. Each log supports only one writer at a time.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rationcast.sources import files
from rationcast.sources.versions import RETIRED

# Compact a table after this many change sets to bound read amplification.
MAX_CHANGE_SETS = 16

_SCHEMA_FILE = "_schema.json"
_METADATA_FILE = "_note.json"
_COMPACTED = "_compacted"


class CommitLog:
    """A directory of commits, with readers for append-only, overwritten and upserted tables."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def __contains__(self, label: str) -> bool:
        return label in self._labels().values() or files.exists(
            self.spark, f"{self.path}/{RETIRED}/{label}"
        )

    def has_table(self, table: str) -> bool:
        """Return whether any commit wrote the table."""
        return bool(self._parts(table))

    def note(self) -> dict:
        """Return the latest commit's metadata, which carries state to the next commit."""
        metadata_files = files.glob(
            self.spark, f"{self.path}/commit=*/{_METADATA_FILE}"
        )
        return (
            files.read_json(self.spark, metadata_files[-1].path)
            if metadata_files
            else {}
        )

    def notes(self) -> list[dict]:
        """Return the metadata of all active commits, oldest first."""
        metadata_files = files.glob(
            self.spark, f"{self.path}/commit=*/{_METADATA_FILE}"
        )
        return [files.read_json(self.spark, entry.path) for entry in metadata_files]

    @contextmanager
    def commit(self, label: str) -> Iterator["Commit"]:
        """Stage writes and publish them atomically when the context exits successfully."""
        commit_number = max(self._labels(), default=-1) + 1
        with files.publishing(
            self.spark, f"{self.path}/commit={commit_number:08d}_{label}"
        ) as staging_dir:
            commit = Commit(self, staging_dir)
            yield commit
            files.write_json(self.spark, f"{staging_dir}/{_METADATA_FILE}", commit.note)
        if commit.replaced:
            self._retire(commit.maintained)

    def appended(self, table: str, with_commit: bool = False) -> DataFrame:
        """Read an append-only table across all commits. The optional `commit` column sorts in write order."""
        df = self._read(self.additions(table))
        return df if with_commit else df.drop("commit")

    def latest(self, table: str) -> DataFrame:
        """Read an overwritten table from the latest commit that wrote it."""
        return self._read(self._required_parts(table)[-1:]).drop("commit")

    def merged(self, table: str, keys: Sequence[str]) -> DataFrame:
        """Read an upserted table, returning the latest row for each key."""
        snapshot = self.latest(table)
        change_sets = self.change_sets(table)
        if not change_sets:
            return snapshot
        values = F.struct(*(name for name in snapshot.columns if name not in keys))
        changes = (
            self._read(change_sets)
            .groupBy(*keys)
            .agg(F.max_by(values, "commit").alias("newest"))
        )
        return _upsert(snapshot, changes.select(*keys, "newest.*"), keys)

    def additions(self, table: str) -> list[str]:
        """Return the data paths of an append-only table: its last compaction, if any, and all later appends."""
        parts = self._required_parts(table)
        compactions = self._parts(table + _COMPACTED)
        if not compactions:
            return parts
        return [compactions[-1], *(part for part in parts if part > compactions[-1])]

    def change_sets(self, table: str) -> list[str]:
        """Return the paths of the change sets written since the table's last full snapshot."""
        snapshot_path = self._required_parts(table)[-1]
        return [
            part
            for part in self._parts(_changes_table_name(table))
            if part > snapshot_path
        ]

    def _retire(self, tables: Iterable[str]) -> None:
        """Archive superseded commits, retaining each table's previous version for in-flight readers."""
        stale_parts = set()
        for table in tables:
            versions = self._parts(table)
            incremental_table = (
                table.removesuffix(_COMPACTED)
                if table.endswith(_COMPACTED)
                else _changes_table_name(table)
            )
            if len(versions) > 1:
                stale_parts |= {
                    part
                    for part in versions + self._parts(incremental_table)
                    if part < versions[-2]
                }
        active_dirs = {
            part.rpartition("/")[0]
            for part in self._parts("*")
            if part not in stale_parts
        }
        for commit_dir in sorted(
            {part.rpartition("/")[0] for part in stale_parts} - active_dirs
        ):
            name = commit_dir.rpartition("/")[2]
            files.move(
                self.spark,
                commit_dir,
                f"{self.path}/{RETIRED}/{name.partition('_')[2]}/{name}",
            )

    def _labels(self) -> dict[int, str]:
        names = (
            entry.name.removeprefix("commit=")
            for entry in files.glob(self.spark, f"{self.path}/commit=*")
        )
        return {
            int(commit_number): label
            for commit_number, label in (name.split("_", 1) for name in names)
        }

    def _parts(self, table: str) -> list[str]:
        return [
            entry.path
            for entry in files.glob(self.spark, f"{self.path}/commit=*/table={table}")
        ]

    def _required_parts(self, table: str) -> list[str]:
        parts = self._parts(table)
        if not parts:
            raise FileNotFoundError(
                f"No table {table} has been written under {self.path} yet"
            )
        return parts

    def _read(self, parts: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(
            files.read_json(self.spark, f"{parts[-1]}/{_SCHEMA_FILE}")
        )
        schema.add("commit", "string")
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*parts)
            .select(schema.names)
        )


class Commit:
    """The staged writes of one batch, not yet visible to readers of the log."""

    def __init__(self, log: CommitLog, staging_dir: str) -> None:
        self.log = log
        self.note: dict = {}
        self.replaced = False
        self.maintained: set[str] = set()
        self._draft = staging_dir

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` to the staging directory and read it back. The result is valid only until the commit ends."""
        spark = self.log.spark
        path = f"{self._draft}/table={table}"
        df.write.partitionBy(*partition_by).parquet(path)
        files.write_json(spark, f"{path}/{_SCHEMA_FILE}", df.schema.jsonValue())
        return spark.read.schema(df.schema).parquet(path)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Write a full snapshot that supersedes the table's earlier versions. See `write`."""
        self.replaced = True
        self.maintained.add(table)
        return self.write(table, df)

    def extend(self, table: str, df: DataFrame, sort_by: str) -> DataFrame:
        """Append rows to a table, compacting it periodically so that old commits can be archived. See `write`.

        Sorting by `sort_by` enables data skipping on file statistics without partitioning into many small files.
        """
        self.maintained.add(table + _COMPACTED)
        added = self.write(table, df.sortWithinPartitions(sort_by))
        if (
            self.log.has_table(table)
            and len(self.log.additions(table)) > MAX_CHANGE_SETS
        ):
            self.replace(
                table + _COMPACTED,
                self.log.appended(table)
                .unionByName(added)
                .sortWithinPartitions(sort_by),
            )
        return added

    def upsert(self, table: str, changes: DataFrame, keys: Sequence[str]) -> None:
        """Insert or replace rows by their non-null keys, usually without rewriting the other rows."""
        self.maintained.add(table)
        if not self.log.has_table(table):
            self.replace(table, changes)
        elif len(self.log.change_sets(table)) < MAX_CHANGE_SETS:
            self.write(_changes_table_name(table), changes)
        else:
            self.replace(table, _upsert(self.log.merged(table, keys), changes, keys))


def _changes_table_name(table: str) -> str:
    return f"{table}_changes"


def _upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return target.join(changes, list(keys), "left_anti").unionByName(changes)
