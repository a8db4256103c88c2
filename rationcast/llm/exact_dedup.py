"""Exact deduplication using an extendible hash index on shared storage. Runs entirely in the JVM.

    FOLDER/manifest-N.json                 the hash directory and bucket locations after the N-th batch
    FOLDER/entries-*/bucket=B/*.parquet    one entry per distinct text: hash, chain position, text, kept id and count

Inserting a batch rewrites only the affected buckets. The batch is committed by publishing its manifest with a single
rename, so a failed insert leaves the index unchanged. Concurrent writers are not supported.
"""

import json
import string
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rationcast.llm.hash_directory import HashDirectory
from rationcast.llm.tables import document_id, select_rows_by_key, row_key
from rationcast.operators.joins import join_lookup
from rationcast.sources import files
from rationcast.sources.workspace import shared_folder, store

_ENTRY_SCHEMA = "hash long, chain_place int, text string, n_bytes long, text_sha256 string, keep_id long, group_size long"

# Estimated per-row overhead, excluding the text.
_ROW_BYTES = 128


@dataclass(frozen=True)
class IndexLayout:
    """Bucket size and depth limits for a hash index.

    A bucket splits when it exceeds `bucket_bytes`, until its prefix uses `max_depth` of the `hash_bits` hash bits.
    This caps the directory at `2 ** max_depth` slots. Buckets at the maximum depth grow without splitting.
    """

    bucket_bytes: int = 32 << 20
    max_depth: int = 20
    hash_bits: int = 63

    def __post_init__(self) -> None:
        if not 0 < self.max_depth <= min(self.hash_bits, 24) or self.hash_bits > 63:
            raise ValueError(
                "max_depth must lie between 1 and 24, and hash_bits between max_depth and 63"
            )


def lowercase_ascii(text: Column) -> Column:
    """Lowercase only A-Z, treating null as empty. `lower` is much faster, but is only equivalent for ASCII text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _to_lookup_df(
    spark: SparkSession, values: list[int], index_col: str, value_col: str
) -> DataFrame:
    """Convert a list, no longer than the hash directory, to a broadcast lookup table of (index, value) rows."""
    literal = F.from_json(F.lit(json.dumps(values)), "array<int>")
    return F.broadcast(
        spark.range(1, numPartitions=1).select(
            F.posexplode(literal).alias(index_col, value_col)
        )
    )


class HashIndex:
    """Persistent index of the distinct texts in all inserted batches. `layout` applies only to a new index."""

    def __init__(
        self, spark: SparkSession, folder: str, layout: IndexLayout = IndexLayout()
    ):
        self._spark, self._folder = spark, folder
        manifests = files.glob(spark, f"{folder}/manifest-*.json")
        empty_manifest = {"layout": asdict(layout), "batches": [], "homes": {1: None}}
        manifest = (
            files.read_json(spark, manifests[-1].path) if manifests else empty_manifest
        )
        self._layout = IndexLayout(**manifest["layout"])
        self._batches: list[str] = manifest["batches"]
        self._homes: dict[int, str | None] = {
            int(bucket): data_dir for bucket, data_dir in manifest["homes"].items()
        }

    @property
    def directory(self) -> HashDirectory:
        """The current hash directory."""
        return HashDirectory(self._homes)

    def entries(self, buckets: list[int] | None = None) -> DataFrame:
        """Read the entries in the given buckets, or in all buckets by default."""
        buckets = self._homes if buckets is None else buckets
        paths = [
            f"{self._folder}/{self._homes[bucket]}/bucket={bucket}"
            for bucket in buckets
            if self._homes[bucket]
        ]
        if paths:
            return self._spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)
        columns = (
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(_ENTRY_SCHEMA)
        )
        return self._spark.range(0).select(*columns)

    def insert(self, documents: DataFrame, batch_id: str) -> DataFrame:
        """Insert a batch, unless `batch_id` is already committed, and return its deduplication results.

        The output has the same schema as `find_exact_duplicates`. Duplicate groups include earlier batches, so a
        row is not kept if an earlier batch contained the same text with a larger id.
        """
        texts = documents.select(
            document_id(),
            row_key().alias("row_key"),
            lowercase_ascii(F.col("text")).alias("text"),
        )
        texts = texts.withColumn(
            "hash",
            F.shiftrightunsigned(F.xxhash64("text"), 64 - self._layout.hash_bits),
        )
        keys = (
            self._with_digest(texts)
            .drop("text")
            .withColumn("row_no", F.monotonically_increasing_id())
        )
        keys = store(keys, "dedup-keys")
        if batch_id not in self._batches:
            self._rewrite_buckets(texts, keys, batch_id)
        return self._verdicts(keys)

    @staticmethod
    def _with_digest(texts: DataFrame) -> DataFrame:
        n_bytes = F.octet_length("text").cast("long") + _ROW_BYTES
        return texts.withColumns(
            {"n_bytes": n_bytes, "text_sha256": F.sha2("text", 256)}
        )

    def _with_bucket(self, df: DataFrame, directory: HashDirectory) -> DataFrame:
        slot = F.shiftright("hash", self._layout.hash_bits - directory.depth).cast(
            "int"
        )
        slots = _to_lookup_df(self._spark, directory.slots, "slot", "bucket")
        return df.withColumn("slot", slot).join(slots, "slot", "left").drop("slot")

    def _buckets_of(self, df: DataFrame, directory: HashDirectory) -> list[int]:
        return sorted(
            row.bucket
            for row in self._with_bucket(df, directory)
            .select("bucket")
            .distinct()
            .collect()
        )

    def _overfull(self, entry_sizes: DataFrame, directory: HashDirectory) -> list[int]:
        """Return the buckets whose distinct texts exceed the size limit, and any descendants that still would.

        Sizes for all deeper hash prefixes are aggregated at the same time, so repeated splits need no extra pass.
        """
        depth = self._layout.max_depth
        leaf_prefix = F.shiftright("hash", self._layout.hash_bits - depth) + (
            1 << depth
        )
        leaves = self._with_bucket(entry_sizes, directory).groupBy(
            "bucket", leaf_prefix.alias("cell")
        )
        leaves = leaves.agg(F.sum("n_bytes").alias("n_bytes"))
        ancestors = F.array(
            *(F.shiftright("cell", bits) for bits in range(1, depth + 1))
        )
        prefixes = leaves.withColumn("prefix", F.explode(ancestors)).filter(
            F.col("prefix") >= F.col("bucket")
        )
        totals = prefixes.groupBy("prefix").agg(F.sum("n_bytes").alias("n_bytes"))
        return sorted(
            row.prefix
            for row in totals.filter(
                F.col("n_bytes") > self._layout.bucket_bytes
            ).collect()
        )

    def _arrivals(self, texts: DataFrame, keys: DataFrame) -> DataFrame:
        """Prepare incoming rows for the bucket shuffle, pre-aggregating heavily duplicated texts to avoid skew."""
        groups = keys.groupBy("hash").agg(
            (F.sum("n_bytes") - F.max("n_bytes")).alias("copied_bytes")
        )
        hot_keys = store(
            groups.filter(F.col("copied_bytes") > self._layout.bucket_bytes // 4),
            "dedup-crowded",
        )
        rows = texts.select(
            "hash",
            "text",
            F.col("doc_id").alias("keep_id"),
            F.lit(1).cast("long").alias("group_size"),
        )
        if hot_keys.isEmpty():
            return rows
        pre_aggregated = self._merged(
            rows.join(hot_keys, "hash", "left_semi"), "hash", "text"
        )
        return rows.join(hot_keys, "hash", "left_anti").unionByName(pre_aggregated)

    @staticmethod
    def _merged(df: DataFrame, *group_cols: str) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
        )

    def _rewrite_buckets(
        self, texts: DataFrame, keys: DataFrame, batch_id: str
    ) -> None:
        directory = self.directory
        affected_buckets = self._buckets_of(keys, directory)
        existing_entries = self.entries(affected_buckets)
        entry_sizes = keys.select("hash", "n_bytes").unionByName(
            existing_entries.select("hash", "n_bytes")
        )
        for bucket in self._overfull(entry_sizes.distinct(), directory):
            directory.split(bucket)
        output_buckets = self._buckets_of(entry_sizes, directory)

        # Use one partition per bucket. Each task merges byte-identical texts and chains hash collisions.
        rows = self._arrivals(texts, keys)
        rows = self._with_bucket(
            rows.unionByName(existing_entries.select(*rows.columns)), directory
        )
        rows = rows.join(
            _to_lookup_df(self._spark, output_buckets, "owner", "bucket"),
            "bucket",
            "left",
        )
        entries = self._merged(
            rows.repartitionById(max(len(output_buckets), 1), "owner"),
            "owner",
            "bucket",
            "hash",
            "text",
        )
        chain_window = Window.partitionBy("bucket", "owner", "hash").orderBy("text")
        entries = self._with_digest(
            entries.withColumn("chain_place", F.row_number().over(chain_window))
        ).drop("owner")
        data_dir = f"entries-{uuid4().hex}"
        entries.write.partitionBy("bucket").parquet(f"{self._folder}/{data_dir}")

        locations = {
            bucket: self._homes.get(bucket) for bucket in directory.buckets
        } | dict.fromkeys(output_buckets, data_dir)
        batches = [*self._batches, batch_id]
        with files.publishing(
            self._spark, f"{self._folder}/manifest-{len(batches):08d}.json"
        ) as tmp_path:
            files.write_json(
                self._spark,
                tmp_path,
                {
                    "layout": asdict(self._layout),
                    "batches": batches,
                    "homes": locations,
                },
            )
        self._homes, self._batches = locations, batches

    def _verdicts(self, keys: DataFrame) -> DataFrame:
        """Flag the rows to keep, joining to the index on hash and digest to avoid rereading the texts."""
        groups = self.entries().select("hash", "text_sha256", "keep_id", "group_size")
        identity = F.struct("doc_id", "text_sha256").alias("identity")
        tiebreaker = F.struct("row_key.text_hash", "row_no")
        first_rows = keys.groupBy(identity).agg(
            F.min(tiebreaker).alias("first"), F.count("*").alias("rows")
        )
        rows = join_lookup(
            keys.select("*", identity),
            first_rows.filter(F.col("rows") > 1),
            ["identity"],
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (
            F.col("first").isNull() | (F.col("first") == tiebreaker)
        )
        results = rows.join(groups, ["hash", "text_sha256"])
        return results.select(
            "doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            "text_sha256",
            "row_key",
        )


def find_exact_duplicates(
    documents: DataFrame, layout: IndexLayout = IndexLayout()
) -> DataFrame:
    """Group rows whose texts are identical after lowercasing A-Z, using a temporary index in the shared folder.

    Returns one row per input row: `doc_id`, `keep_id` (the group's largest id), `group_size`, `kept`,
    `text_sha256` (of the lowercased text) and `row_key`. The texts are shuffled once.

    Exactly one row per group is kept, even if entire rows are duplicated. Null text is treated as an empty string.
    Non-null ids take precedence over null ids, and `keep_id` is null if all ids in the group are null. Other
    columns are ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession
    with files.temporary_folder(spark, shared_folder(spark)) as folder:
        return store(
            HashIndex(spark, folder, layout).insert(documents, "all"), "copies"
        )


def drop_exact_duplicates(
    documents: DataFrame, layout: IndexLayout = IndexLayout()
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all their original columns."""
    return select_rows_by_key(
        documents, find_exact_duplicates(documents, layout).filter("kept")
    )
