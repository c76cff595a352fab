"""Read and write operations for the Parquet tables of one environment.

Plain Parquet has no ``DELETE`` or ``MERGE``. Time series are therefore partitioned by UTC day (and by location hash
bucket in large environments), and updates rewrite only the affected partitions. Concurrent writes to the same table
are not supported.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from morrowatt.functions.times import utc_date
from morrowatt.session import materialize
from morrowatt.sources.files import FilePath
from morrowatt.sources.tables import Table

ENVIRONMENTS = ("dev", "uat", "prod")
_DAY, _BUCKET = "utc_day", "location_bucket"
_CODEC = "zstd"


def collect_distinct_days(df: DataFrame, column: str) -> list[date]:
    """Collect the sorted, distinct UTC dates in ``column``. The result is bounded by date range, not row count."""
    return sorted(
        day for (day,) in df.select(utc_date(column)).distinct().collect() if day
    )


class Warehouse:
    """Manages the tables under ``<root>/<environment>``.

    ``external`` maps tables stored elsewhere, such as a catalog table of locations, to the DataFrames that provide
    them. External tables are read-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        environment: str,
        external: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        if environment not in ENVIRONMENTS:
            raise ValueError(
                f"Unknown environment {environment!r}; choose from {', '.join(ENVIRONMENTS)}."
            )
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/{environment}"
        self._supplied = dict(external or {})
        self._buckets = self.read_note("layout").get("location_buckets", 1)

    def create_namespace(self, location_buckets: int | None = None) -> None:
        """Create the environment directory.

        ``location_buckets`` sets the number of hash buckets per day for tables keyed by location. It cannot be
        changed later.
        """
        if location_buckets not in (None, self._buckets):
            if location_buckets < 1 or FilePath(self.spark, self.folder).exists():
                raise ValueError(
                    "Only a new environment can be given a number of buckets, which must be positive."
                )
            self.write_note("layout", {"location_buckets": location_buckets})
            self._buckets = location_buckets
        FilePath(self.spark, self.folder).make_folder()

    def path(
        self, table: Table, day: date | None = None, bucket: int | None = None
    ) -> str:
        parts = (
            f"/{name}={value}"
            for name, value in ((_DAY, day), (_BUCKET, bucket))
            if value is not None
        )
        return f"{self.folder}/{table.name}{''.join(parts)}"

    def exists(
        self, table: Table, day: date | None = None, bucket: int | None = None
    ) -> bool:
        return FilePath(self.spark, self.path(table, day, bucket)).exists()

    def predates(self, table: Table, column: str) -> bool:
        """Return whether the table has files and none of them contains ``column``.

        Checks a single file first, and merges all file schemas only if that file lacks the column.
        """
        schema_probes = (
            self.spark.read.parquet(self.path(table), mergeSchema=merge)
            for merge in (False, True)
        )
        try:
            return self.exists(table) and all(
                column not in df.columns for df in schema_probes
            )
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return False
            raise

    def read(
        self, table: Table, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to an inclusive date range. A missing table reads as empty."""
        df = self._scan(table)
        if first_day is not None:
            df = df.filter(col(_DAY) >= first_day)
        if last_day is not None:
            df = df.filter(col(_DAY) <= last_day)
        return table.conform(df)

    def read_days(self, table: Table, days: Sequence[date] | None) -> DataFrame:
        """Read the given day partitions, or the whole table if ``days`` is ``None``."""
        return table.conform(self._scan(table).filter(_build_partition_filter(days)))

    def day_versions(self, table: Table) -> dict[date, str] | None:
        """Return a fingerprint for each day partition that changes whenever its files do.

        Returns ``None`` if the table is external, has a pending rewrite, or has files outside day partitions.
        """
        if table in self._supplied or self.read_note(table.name):
            return None
        digests = defaultdict(hashlib.sha256)
        for file in sorted(self._files(table)):
            if not (
                match := re.search(rf"/{table.name}/{_DAY}=(\d+-\d+-\d+)/(.+)", file)
            ):
                return None
            digests[date.fromisoformat(match[1])].update(match[2].encode())
        return {day: digest.hexdigest()[:32] for day, digest in digests.items()}

    def publish_names(self, schema: str, tables: Iterable[Table]) -> None:
        """Register each stored table as the SQL view ``<schema>.<name>``, which picks up new days automatically."""
        self.spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?)", [schema])
        for table in filter(self._files, tables):
            escaped_path = self.path(table).replace("`", "``")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {schema}.{table.name} AS SELECT * FROM parquet.`{escaped_path}`"
            )

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table and its schema. The existing data is kept until ``df`` is fully computed."""
        self.rewrite(table, lambda _: df)

    def overwrite_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self.recover(table)
        self._writer(table, df, "overwrite", partitions="dynamic").parquet(
            self.path(table)
        )

    def partition_by_day(self, table: Table) -> None:
        """Migrate an unpartitioned or differently partitioned table to its declared layout."""
        partition_pattern = "".join(
            f"/{name}=[^/]*" for name in (*self._partitions(table), *table.split_by)
        )
        if not all(
            re.search(f"/{table.name}{partition_pattern}/[^/]+$", file)
            for file in self._files(table)
        ):
            self.rewrite(table, lambda target_df: target_df)

    def replace_day(self, table: Table, day: date, df: DataFrame) -> None:
        """Overwrite one day partition with that day's rows from ``df``, emptying it if there are none."""
        self.rewrite(table, lambda _: df.filter(utc_date(table.day_of) == day), [day])

    def append(self, table: Table, df: DataFrame, together: Sequence[str] = ()) -> None:
        """Append ``df`` unless it is empty. Rows with the same values in the ``together`` columns share a file."""
        self.recover(table)
        df = materialize(table.conform(df))
        if not df.isEmpty():
            self._writer(table, df, "append", together=together).parquet(
                self.path(table)
            )

    def append_missing(
        self, table: Table, df: DataFrame, on: Sequence[str] | None = None
    ) -> None:
        """Append only the rows whose key is not already in the table, so the call is idempotent."""
        self.recover(table)
        self.append(
            table, df.join(self.read(table), list(on or table.key), "left_anti")
        )

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        on: Sequence[str] | None = None,
        days: Sequence[date] | None = None,
    ) -> None:
        """Upsert ``df``, replacing existing rows that match on the ``on`` columns (the table key by default).

        Passing the ``days`` that ``df`` covers avoids evaluating it up front to find them.
        """
        self.recover(table)
        df, key = table.conform(df), list(on or table.key)
        if (
            table.day_of
            and (days is None or _BUCKET in self._partitions(table))
            and self.exists(table)
        ):
            df = materialize(df)
            days = collect_distinct_days(df, table.day_of) if days is None else days
        locations_df = df if "location_id" in key else None
        self.rewrite(
            table,
            lambda target_df: target_df.join(df, key, "left_anti").unionByName(df),
            days,
            locations_df,
        )

    def rewrite(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        days: Sequence[date] | None = None,
        locations_df: DataFrame | None = None,
    ) -> None:
        """Apply ``transform`` to the existing rows and overwrite them with the result.

        ``days`` limits the rewrite to those day partitions, and ``locations_df`` to its locations' buckets within them.

        Spark's overwrite deletes old files before the new ones are in place, so the result is first staged and recorded
        in a manifest. If the job fails after that, readers see the staged rows and the next writer publishes them.
        """
        self.recover(table)
        if days is not None and not days:
            return
        target_exists = any(self.exists(table, day) for day in days or [None])
        buckets = None
        if (
            target_exists
            and days
            and locations_df is not None
            and _BUCKET in self._partitions(table)
        ):
            buckets = [
                bucket
                for (bucket,) in locations_df.select(self._bucket())
                .distinct()
                .collect()
            ]
        result_df = transform(
            table.conform(
                self._scan(table).filter(_build_partition_filter(days, buckets))
            )
        )
        if not target_exists:
            self.overwrite_partitions(table, result_df)
            return
        staging_name = f"{table.name}-{uuid.uuid4().hex}"
        table.conform(result_df).write.parquet(
            self._staging(staging_name), compression=_CODEC
        )
        self.write_note(
            table.name,
            {
                "copy": staging_name,
                "days": days and list(map(str, days)),
                "buckets": buckets,
            },
        )
        self.recover(table)
        FilePath(self.spark, self._staging(staging_name)).remove_folder()

    def recover(self, table: Table) -> None:
        """Publish the table's staged rewrite, if any. Called at the start of every write."""
        if table in self._supplied:
            raise ValueError(
                f"Table {table.name} is supplied from outside the warehouse and cannot be changed."
            )
        if not (manifest := self.read_note(table.name)):
            return
        staged_df, days, buckets = self._staged(table, manifest)
        self._writer(
            table, staged_df, "overwrite", "dynamic" if days else "static"
        ).parquet(self.path(table))
        if days:
            columns = self._partitions(table)
            replaced = itertools.product(
                *[days, range(self._buckets) if buckets is None else buckets][
                    : len(columns)
                ]
            )
            for partition in set(replaced) - set(
                staged_df.select(columns).distinct().collect()
            ):
                if self.exists(table, *partition):
                    table.conform(staged_df).limit(0).write.mode("overwrite").parquet(
                        self.path(table, *partition)
                    )
        self.write_note(table.name, {})

    def read_note(self, name: str) -> dict:
        """Read a JSON metadata file stored alongside the tables. Returns ``{}`` if it is missing or truncated."""
        metadata_file = FilePath(self.spark, self._staging(f"{name}.json"))
        text = metadata_file.read_text() if metadata_file.exists() else ""
        return json.loads(text) if text.endswith("}") else {}

    def write_note(self, name: str, metadata: dict) -> None:
        FilePath(self.spark, self._staging(f"{name}.json")).write_text(
            json.dumps(metadata)
        )

    def _staging(self, name: str) -> str:
        return f"{self.folder}/_staging/{name}"

    def _staged(
        self, table: Table, manifest: dict
    ) -> tuple[DataFrame, list[date] | None, list[int] | None]:
        df = self._placed(
            table,
            self.spark.read.schema(table.schema).parquet(
                self._staging(manifest["copy"])
            ),
        )
        return (
            df,
            manifest["days"] and list(map(date.fromisoformat, manifest["days"])),
            manifest.get("buckets"),
        )

    def _scan(self, table: Table) -> DataFrame:
        if table in self._supplied:
            return self._placed(table, self._supplied[table])
        if not (manifest := self.read_note(table.name)):
            return self._published(table)
        staged_df, days, buckets = self._staged(table, manifest)
        return (
            self._published(table)
            .filter(~_build_partition_filter(days, buckets).eqNullSafe(True))
            .unionByName(staged_df)
        )

    def _published(self, table: Table) -> DataFrame:
        if not self.exists(table):
            return self._placed(table, table.of_rows(self.spark, []))
        partition_ddl = (
            f", {name} {'date' if name == _DAY else 'int'}"
            for name in self._partitions(table)
        )
        return self.spark.read.schema(table.ddl + "".join(partition_ddl)).parquet(
            self.path(table)
        )

    def _files(self, table: Table) -> list[str]:
        return self._published(table).inputFiles() if self.exists(table) else []

    def _partitions(self, table: Table) -> list[str]:
        if not table.day_of:
            return []
        return (
            [_DAY, _BUCKET]
            if self._buckets > 1 and "location_id" in table.key
            else [_DAY]
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(col("location_id").cast("long")), lit(self._buckets)).cast(
            "int"
        )

    def _placed(self, table: Table, df: DataFrame) -> DataFrame:
        for name in self._partitions(table):
            df = df.withColumn(
                name, utc_date(table.day_of) if name == _DAY else self._bucket()
            )
        return df

    def _writer(
        self,
        table: Table,
        df: DataFrame,
        mode: str,
        partitions: str = "static",
        together: Sequence[str] = (),
    ) -> DataFrameWriter:
        """Build the table's writer. Rebalancing gives small partitions one file and splits large ones across tasks."""
        df = self._placed(table, table.conform(df))
        partition_cols = self._partitions(table)
        if together:
            df = df.repartition(*together)
        elif partition_cols and not (table.day_by_day and partition_cols == [_DAY]):
            df = df.hint("rebalance", *partition_cols)
        if sort_cols := [*partition_cols, *table.split_by, *(table.order or table.key)]:
            df = df.sortWithinPartitions(*sort_cols)
        writer = df.write.mode(mode).options(
            partitionOverwriteMode=partitions, compression=_CODEC
        )
        return (
            writer.partitionBy(*partition_cols, *table.split_by)
            if partition_cols
            else writer
        )


def _build_partition_filter(
    days: Sequence[date] | None, buckets: Sequence[int] | None = None
) -> Column:
    day_filter = lit(True) if days is None else col(_DAY).isin(list(days))
    return (
        day_filter if buckets is None else day_filter & col(_BUCKET).isin(list(buckets))
    )
