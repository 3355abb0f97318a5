"""Versioned Parquet datasets that stay readable during overwrites and upserts.

Plain Parquet has no transactions, so each write goes to a new subfolder and becomes visible only once
its commit marker exists. An interrupted write leaves the previous version current, and running queries
are unaffected. Only one writer at a time is supported. This module never deletes data; ``superseded``
lists the folders that a retention policy may remove.
"""

import json
import posixpath
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, struct
from pyspark.sql.types import StructType

from legwork.operators.lookups import measure
from legwork.storage import Location, WorkFolder, glob_literal

WORKBOOKS_PER_PART_SETTING = "spark.legwork.table.workbooksPerPart"
DEFAULT_WORKBOOKS_PER_PART = 1024

_COMMIT_MARKER = "_COMMITTED"
_MANIFEST = "_manifest.json"


def workbook_partition_expr(spark: SparkSession) -> str:
    """Return a SQL expression that partitions by workbook id range, for tables loaded by workbook."""
    return f"workbook_id div {int(spark.conf.get(WORKBOOKS_PER_PART_SETTING, str(DEFAULT_WORKBOOKS_PER_PART)))}"


class DataSet:
    """A dataset that is overwritten atomically by committing a new version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.location = Location(spark, folder)

    @property
    def revision(self) -> int:
        """The latest committed revision number, or -1 if there is none."""
        return max(
            (int(name.partition("-")[0]) for name in self._committed()), default=-1
        )

    def exists(self) -> bool:
        return self.revision >= 0

    def replace(self, rows: DataFrame) -> None:
        version = self._new_version(self.revision + 1)
        rows.write.parquet((self.location / version).uri)
        self._commit(version, rows.schema, {"all": version})

    def read(self) -> DataFrame:
        manifest = self._manifest()
        return self._scan(manifest, manifest["parts"])

    def superseded(self) -> list[str]:
        """Return the URIs of older committed versions that the current manifest no longer references."""
        active_versions = {
            path.partition("/")[0] for path in self._manifest()["parts"].values()
        }
        return [
            (self.location / name).uri
            for name in self._committed()[:-1]
            if name not in active_versions
        ]

    def _committed(self) -> list[str]:
        return sorted(
            posixpath.basename(posixpath.dirname(marker))
            for marker in self.location.glob(f"*/{_COMMIT_MARKER}")
        )

    def _new_version(self, revision: int) -> str:
        return f"{revision:012d}-{uuid.uuid4().hex[:12]}"

    def _commit(
        self, version: str, schema: StructType, parts: dict[str, str], **metadata
    ) -> None:
        manifest = {"schema": schema.jsonValue(), "parts": parts, **metadata}
        (self.location / version / _MANIFEST).write_text(json.dumps(manifest))
        (self.location / version / _COMMIT_MARKER).write_text("")

    def _manifest(self) -> dict:
        """Read the latest manifest, which holds the schema and the current path pattern of each partition."""
        versions = self._committed()
        if not versions:
            raise FileNotFoundError(
                f"Nothing has been published in {self.location.uri}"
            )
        return json.loads((self.location / versions[-1] / _MANIFEST).read_text())

    def _scan(
        self, manifest: dict, parts: Iterable[str], partitioned: bool = False
    ) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        root = glob_literal(self.location.uri)
        paths = sorted(
            manifest["parts"][part] for part in parts if part in manifest["parts"]
        )
        scans = []
        # Partition discovery supports only one base path per scan.
        for version, scan_paths in groupby(
            paths, lambda path: partitioned and path.partition("/")[0]
        ):
            options = (
                {"basePath": (self.location / version).uri}
                if version
                else {"recursiveFileLookup": True}
            )
            scan = (
                self.spark.read.schema(schema)
                .options(**options)
                .parquet(*(f"{root}/{path}" for path in scan_paths))
            )
            scans.append(scan.select(*schema.names) if version else scan)
        return (
            reduce(DataFrame.union, scans)
            if scans
            else self.spark.createDataFrame([], schema).limit(0)
        )


class KeyedTable(DataSet):
    """A copy-on-write table: upserts rewrite only the affected partitions, and reads are plain scans.

    ``part`` is a SQL expression that maps the key to an integer partition id, such as a day. It should colocate rows
    that are loaded together, and is fixed when the table is created. A key may have any number of rows, which are
    always replaced together. ``partition_by`` lists additional columns for directory partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        part: str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, folder)
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.part = (
            self._manifest()["part"]
            if self.exists()
            else f"coalesce(bigint({part}), 0)"
        )

    def replace(self, rows: DataFrame) -> None:
        self._write(rows, self.revision + 1, {})

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions that the keys in ``near`` map to."""
        manifest = self._manifest()
        parts = manifest["parts"] if near is None else self.parts_of(near)
        return self._scan(manifest, map(str, parts), bool(self.partition_by))

    def parts_of(self, rows: DataFrame) -> list[int]:
        return rows.agg(collect_set(expr(self.part))).first()[0]

    def upsert(
        self,
        rows: DataFrame,
        *,
        clear: DataFrame | None = None,
        revision: int | None = None,
    ) -> None:
        """Delete existing rows whose key appears in ``rows`` or ``clear``, and insert ``rows``.

        If ``revision`` is given, such as a micro-batch id, an upsert that was already applied is skipped.
        """
        current_revision = self.revision
        revision = current_revision + 1 if revision is None else revision
        if revision <= current_revision:
            return
        if current_revision < 0:
            self._write(rows, revision, {})
            return
        with WorkFolder(self.spark, "upsert") as work_dir:
            rows, manifest = work_dir.store(rows), self._manifest()
            keys = reduce(
                DataFrame.union,
                (df.select(*self.key) for df in (rows, clear) if df is not None),
            )
            keys = measure(keys.distinct(), parts=collect_set(expr(self.part)))
            affected_parts = set(map(str, keys.aggregates["parts"]))
            # Wrap the join key in a struct for null-safe equality.
            replaced_keys = keys.lookup.select(struct(*self.key).alias("_key"))
            existing_df = self._scan(manifest, affected_parts, bool(self.partition_by))
            retained_df = existing_df.join(
                replaced_keys, struct(*self.key) == col("_key"), "left_anti"
            )
            unchanged_parts = {
                part: path
                for part, path in manifest["parts"].items()
                if part not in affected_parts
            }
            self._write(retained_df.unionByName(rows), revision, unchanged_parts)

    def _write(
        self, rows: DataFrame, revision: int, unchanged_parts: dict[str, str]
    ) -> None:
        version = self._new_version(revision)
        partition_cols = [*self.partition_by, "part"]
        rebalanced_df = rows.withColumn("part", expr(self.part)).hint(
            "rebalance", *partition_cols
        )
        rebalanced_df.write.parquet(
            (self.location / version).uri, partitionBy=partition_cols
        )
        glob_prefix = "*/" * len(self.partition_by)
        written_parts = {
            path.rpartition("=")[2]
            for path in (self.location / version).glob(f"{glob_prefix}part=*")
        }
        parts = unchanged_parts | {
            part: f"{version}/{glob_prefix}part={part}" for part in written_parts
        }
        self._commit(version, rows.schema, parts, part=self.part)
