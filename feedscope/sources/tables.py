"""Idempotent writers for Parquet tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from feedscope.execution import cached, spread
from feedscope.functions.clock import utc_date
from feedscope.periods import Period
from feedscope.sources.storage import children, exists, remove

Layout = Callable[..., DataFrame]
Schema = StructType | str

# Each run retains this many of the versions it writes, so in-flight reads of a recent version can finish.
RETAINED_VERSIONS = 3

_SNAPSHOT_NAME = re.compile(r"v(?P<version>-?\d+)_[0-9a-f]+")
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def balanced(frame: DataFrame, *keys: str) -> DataFrame:
    """Rebalance rows to write few files, splitting large partitions across several tasks."""
    return frame.hint("rebalance", *keys)


def as_it_comes(frame: DataFrame, *keys: str) -> DataFrame:
    """Keep the existing layout, avoiding a shuffle when rows are already clustered by partition."""
    return frame


def read_output_table(
    spark: SparkSession, path: str, schema: Schema, days: Iterable[date] | None = None
) -> DataFrame:
    """Read the `schema` columns of a job's output table, or return an empty DataFrame if it does not exist yet.

    If `days` is set, only those `event_date` partitions are listed and read, regardless of the table's size.
    """
    if days is None:
        folders = [path] if exists(spark, path) else []
    else:
        folders = [
            folder
            for day in days
            if exists(spark, folder := f"{path}/event_date={day}")
        ]
    return _read_or_empty(spark, folders, schema, basePath=path)


def collect_event_dates(frame: DataFrame) -> list[date]:
    """Collect the distinct `event_date` values to the driver."""
    return [row.event_date for row in frame.select("event_date").distinct().collect()]


def replace_partitions(
    frame: DataFrame, path: str, *keys: str, layout: Layout = spread
) -> None:
    """Overwrite only the partitions present in `frame` (dynamic partition overwrite).

    The default `layout` writes one file per partition, which suits reports. Use the `balanced` layout for
    user-level or event-level data.
    """
    writer = layout(frame, *keys).write.partitionBy(*keys)
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def replace_date_partitions(
    frame: DataFrame, path: str, period: Period, *, layout: Layout = spread
) -> None:
    """Overwrite every `event_date` partition in `period`, emptying those that have no rows in `frame`."""
    spark = frame.sparkSession
    folders = [
        f"{path}/event_date={day}"
        for day in _list_partition_dates(spark, path)
        if period.meets(day)
    ]
    old_files = {folder: children(spark, folder) for folder in folders}
    replace_partitions(frame, path, "event_date", layout=layout)
    # Every write generates new file names, so an unchanged listing means the partition received no rows.
    for folder in folders:
        if children(spark, folder) == old_files[folder]:
            _read_or_empty(spark, [], frame.drop("event_date").schema).write.mode(
                "overwrite"
            ).parquet(folder)


def append_new(frame: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append rows whose key is not yet in the table. `keys` must include `ts`, whose date partitions the table.

    Each call uses its own staging folder and commits to its own partitions. A plain append would share its
    staging folder with other calls and commit any files left there by a killed job. Concurrent calls are safe
    as long as their keys do not overlap.
    """
    dated_df = frame.withColumn("event_date", utc_date("ts"))
    if days := collect_event_dates(dated_df):
        existing_keys_df = read_output_table(
            frame.sparkSession, path, frame.select(*keys).schema, days
        )
        new_df = dated_df.join(existing_keys_df, list(keys), "left_anti").withColumn(
            "write_id", lit(f"w{uuid.uuid4().hex}")
        )
        replace_partitions(new_df, path, "event_date", "write_id")


class SnapshotTable:
    """A single-writer table that stores a full snapshot for each numbered batch.

    A snapshot is committed once Spark writes its `_SUCCESS` marker. Readers therefore never see a partial merge,
    an interrupted merge can be retried, and no batch is merged twice. Each run prunes its own older snapshots.
    Snapshots from previous runs are left in place; all but the latest are safe to delete.

    `version` is the ID of the last committed batch, loaded when the table is opened and updated on each write.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._written = []
        matches = filter(None, map(_SNAPSHOT_NAME.fullmatch, children(spark, path)))
        snapshots = sorted(
            ((int(match["version"]), f"{path}/{match.string}") for match in matches),
            reverse=True,
        )
        committed_snapshots = (
            snapshot
            for snapshot in snapshots
            if exists(spark, f"{snapshot[1]}/_SUCCESS")
        )
        self.version, self._folder = next(committed_snapshots, (None, None))

    def holds(self, version: int) -> bool:
        """Return whether batch `version` has already been committed."""
        return self.version is not None and version <= self.version

    def read(self, schema: Schema) -> DataFrame:
        """Read the `schema` columns of the latest snapshot. The result is empty before the first batch."""
        return _read_or_empty(
            self.spark, [self._folder] if self._folder else [], schema
        )

    def write(self, version: int, snapshot_df: DataFrame) -> None:
        """Write the snapshot for batch `version`, unless that batch is already committed."""
        if not self.holds(version):
            folder = f"{self.path}/v{version}_{uuid.uuid4().hex[:8]}"
            snapshot_df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(folder)
            self.version, self._folder = version, folder
            _track_and_prune_versions(self.spark, self._written, folder)

    def merge(
        self,
        version: int,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Union the batch with the current rows (read with its schema), apply `merge_fn` and write the result."""
        self.write(version, merge_fn(batch_df.unionByName(self.read(batch_df.schema))))


class DailyTable:
    """A single-writer table where each numbered batch writes a new version of only the dates it affects.

    A date's current rows are in its highest `version` partition. A batch only reads versions before its own, so
    retries and replays are idempotent. Older versions are pruned as in `SnapshotTable`; all but the latest two
    for each date are safe to delete.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._written = {}
        self._versions = {
            day: sorted(
                map(
                    int,
                    _list_partition_values(
                        spark, f"{path}/event_date={day}", "version"
                    ),
                )
            )
            for day in _list_partition_dates(spark, path)
        }

    def read(self, schema: Schema) -> DataFrame:
        """Read the `schema` columns from the latest version of each date."""
        return self._newest(self._versions, schema)

    def merge(
        self,
        version: int,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Union the batch with the current rows for its dates, apply `merge_fn` and write the result."""
        if any(
            latest_version > version
            for versions in self._versions.values()
            for latest_version in versions[-1:]
        ):
            raise RuntimeError(
                f"{self.path} holds later batches than {version}, where the saved progress is"
            )
        with cached(batch_df):
            prior_versions = {
                day: [v for v in self._versions.get(day, []) if v < version]
                for day in collect_event_dates(batch_df)
            }
            merged_df = merge_fn(
                batch_df.unionByName(self._newest(prior_versions, batch_df.schema))
            )
            replace_partitions(
                merged_df.withColumn("version", lit(version)),
                self.path,
                "event_date",
                "version",
            )
        for day, versions in prior_versions.items():
            self._versions[day] = [*versions[-1:], version]
            _track_and_prune_versions(
                self.spark,
                self._written.setdefault(day, []),
                self._folder(day, version),
            )

    def _newest(
        self, versions_by_day: Mapping[date, list[int]], schema: Schema
    ) -> DataFrame:
        folders = [
            self._folder(day, versions[-1])
            for day, versions in versions_by_day.items()
            if versions
        ]
        return _read_or_empty(self.spark, folders, schema, basePath=self.path)

    def _folder(self, day: date, version: int) -> str:
        return f"{self.path}/event_date={day}/version={version}"


def _track_and_prune_versions(
    spark: SparkSession, written_folders: list[str], folder: str
) -> None:
    """Record a version folder written by this run, and delete the oldest once `RETAINED_VERSIONS` is exceeded."""
    if folder not in written_folders:
        written_folders.append(folder)
    if len(written_folders) > RETAINED_VERSIONS:
        remove(spark, written_folders.pop(0))


def _list_partition_dates(spark: SparkSession, path: str) -> list[date]:
    return list(
        map(date.fromisoformat, _list_partition_values(spark, path, "event_date"))
    )


def _list_partition_values(spark: SparkSession, folder: str, key: str) -> list[str]:
    return [
        name.removeprefix(f"{key}=")
        for name in children(spark, folder)
        if name.startswith(f"{key}=")
    ]


def _read_or_empty(
    spark: SparkSession, folders: Sequence[str], schema: Schema, **options: str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if folders:
        return (
            spark.read.schema(schema)
            .options(**options)
            .parquet(*folders)
            .select(*schema.names)
        )
    # limit(0) lets the optimizer detect the empty relation and eliminate joins and unions with it.
    return (
        spark.range(1)
        .limit(0)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
    )
