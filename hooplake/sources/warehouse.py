"""Versioned Parquet tables with atomic commits, based on a folder convention.

Spark writes each change to a new folder. A small numbered manifest, committed last, lists
the folders that make up that version of the table::

    <root>/<namespace>/<table>/data/_write=<id>/dwh_date=<day>/part-*.parquet
    <root>/<namespace>/<table>/versions/<number>.json

Readers use the highest-numbered manifest, so they never see partial or failed writes.
Earlier versions remain available for rollback.
"""

from __future__ import annotations

import dataclasses
import json
import re
from bisect import bisect_left
from collections.abc import Collection, Iterator, Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hooplake.errors import (
    InvalidDefinitionError,
    ConcurrentWriteError,
    MissingTableError,
)
from hooplake.functions.dates import RUN_DATE
from hooplake.operators.shapes import create_empty_df, quoted
from hooplake.sources.files import Location
from hooplake.sources.scratch import create_work_folder

WRITE_FOLDER = "_write"
# Each task writes one file per run date. Above this many dates, rebalance by date before writing.
MAX_FILES_PER_TASK = 8


@dataclasses.dataclass(frozen=True)
class Version:
    """Metadata for one snapshot of a table.

    ``run_dates`` and ``origin`` identify the runs and the input that produced it, so a restarted
    job can detect completed work. ``parent`` is the number of the version it was based on.
    """

    number: int
    schema_json: str
    partition_by: str | None
    folders: list[str]
    run_dates: list[date] = dataclasses.field(default_factory=list)
    origin: str | None = None
    parent: int | None = None

    @classmethod
    def from_json(cls, text: str) -> Version:
        manifest = json.loads(text)
        return cls(
            **{
                **manifest,
                "run_dates": [date.fromisoformat(day) for day in manifest["run_dates"]],
            }
        )

    def to_json(self) -> str:
        return json.dumps(dataclasses.asdict(self), indent=1, default=date.isoformat)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema_json))

    def stored_dates(self) -> list[date]:
        """Return the run dates that have a partition, oldest first."""
        return sorted(
            map(
                date.fromisoformat,
                set(re.findall(rf"/{RUN_DATE}=([\d-]+)", " ".join(self.folders))),
            )
        )

    def folders_of(self, dates: Collection[date]) -> list[str]:
        """Return the partition folders for the given run dates."""
        suffixes = tuple(f"/{RUN_DATE}={day}" for day in dates)
        return [folder for folder in self.folders if folder.endswith(suffixes)]


@dataclasses.dataclass(frozen=True)
class UncommittedWrite:
    """Data written to a table's folders but not yet referenced by any version."""

    schema: StructType
    folders: list[str]


class Warehouse:
    """Namespaced tables under one root folder. The default root is temporary and lasts until the application exits."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location.of(spark, root) if root else create_work_folder(spark)

    def table(self, full_name: str) -> Table:
        """Return a handle to the table ``namespace.name``, which may not exist yet. Names are case-sensitive."""
        if not re.fullmatch(r"\w+\.\w+", full_name):
            raise InvalidDefinitionError(
                f"{full_name!r} is not a table name of the form namespace.name"
            )
        return Table(self, *full_name.split("."))

    def namespaces(self) -> list[str]:
        """List the names of existing namespaces."""
        return self.root.names("[!_.]*")

    def tables(self, namespace: str) -> list[Table]:
        """List the existing tables in a namespace."""
        candidates = [
            Table(self, namespace, name) for name in (self.root / namespace).names()
        ]
        return [table for table in candidates if table.exists()]

    def create_namespace(self, namespace: str) -> None:
        """Create the namespace if it does not exist."""
        (self.root / namespace).make_folder()


class Table:
    """A versioned table in a :class:`Warehouse`. Supports concurrent readers and a single writer."""

    def __init__(self, warehouse: Warehouse, namespace: str, name: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.namespace = namespace
        self.name = name
        self.data = warehouse.root / f"{namespace}/{name}/data"
        self._notes = warehouse.root / f"{namespace}/{name}/versions"

    def __str__(self) -> str:
        return f"{self.namespace}.{self.name}"

    def exists(self) -> bool:
        return self._note(1).exists()

    def version(self, number: int) -> Version:
        if not self._note(number).exists():
            raise MissingTableError(f"table {self} has no version {number}")
        return Version.from_json(self._note(number).read_text())

    def current(self) -> Version | None:
        """Return the latest version, if any. Numbers are contiguous, so exponential search avoids a full listing."""
        upper = 1
        while self._note(upper).exists():
            upper *= 2
        latest = bisect_left(
            range(1, upper),
            True,
            lo=upper // 2,
            key=lambda n: not self._note(n).exists(),
        )
        return self.version(latest) if latest else None

    def require(self) -> Version:
        """Return the latest version, or raise ``MissingTableError`` if the table does not exist."""
        if (version := self.current()) is None:
            raise MissingTableError(f"table {self} does not exist")
        return version

    def lineage(self) -> Iterator[Version]:
        """Yield the latest version and its ancestors, newest first, excluding rolled-back versions."""
        version = self.current()
        while version:
            yield version
            version = self.version(version.parent) if version.parent else None

    def state(self) -> str:
        """Return the table name and latest version number, for downstream tables to record as their origin."""
        return f"{self}@{self.require().number}"

    def came_from(self, origin: str) -> bool:
        """Return whether the latest version was produced from the given origin."""
        current = self.current()
        return current is not None and current.origin == origin

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot of the table, by default the latest. Later commits do not affect the result."""
        version = version or self.require()
        if not version.folders:
            return create_empty_df(self.spark, version.schema)
        base_path = str(self.data)
        reader = self.spark.read.schema(version.schema).option("basePath", base_path)
        df = reader.parquet(*[f"{base_path}/{folder}" for folder in version.folders])
        return df.selectExpr(*map(quoted, version.schema.names))

    def read_run(self, run_date: date) -> DataFrame:
        """Read the table after checking that it was loaded for ``run_date``. An empty load counts.

        Without the check, a step given the wrong date would find no rows and overwrite its target with an empty result.
        """
        version = self.require()
        if run_date not in [*version.run_dates, *version.stored_dates()]:
            raise MissingTableError(f"table {self} has not been loaded for {run_date}")
        return self.read(version)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with the given schema if it does not exist yet."""
        return self.read() if self.exists() else create_empty_df(self.spark, schema)

    def replace(
        self,
        df: DataFrame,
        *,
        partition_by: str | None = RUN_DATE,
        run_dates: Sequence[date] = (),
        origin: str | None = None,
    ) -> None:
        """Create or fully overwrite the table, including its schema."""
        version = _next_version(
            self.current(), df.schema, partition_by, run_dates, origin
        )
        self.publish(
            dataclasses.replace(
                version, folders=self._write(df, partition_by, run_dates)
            )
        )

    def prepare(
        self,
        base: Version | None,
        *,
        add: DataFrame | UncommittedWrite | None = None,
        drop: Collection[date] = (),
        run_dates: Sequence[date] = (),
        origin: str | None = None,
        partition_by: str | None = RUN_DATE,
        bucket: Column | None = None,
    ) -> Version:
        """Write an uncommitted version that drops run date partitions from ``base`` and adds rows.

        ``base`` is None for a new table. Its remaining files are reused, and new columns are merged into the schema.
        Each ``bucket`` value is written to separate folders, so it can later be replaced independently.
        """
        if base and base.partition_by != partition_by:
            raise InvalidDefinitionError(
                f"table {self} is not partitioned by {partition_by}"
            )
        columns = base.schema.fields if base else []
        folders = sorted(set(base.folders) - set(base.folders_of(drop))) if base else []
        if add is not None:
            existing_names = {column.name.lower() for column in columns}
            columns += [
                column
                for column in add.schema
                if column.name.lower() not in existing_names
            ]
            dates = {*drop, *run_dates}
            folders += (
                add.folders
                if isinstance(add, UncommittedWrite)
                else self._write(add, partition_by, dates, bucket)
            )
        version = _next_version(
            base, StructType(columns), partition_by, run_dates, origin
        )
        return dataclasses.replace(version, folders=folders)

    def write_split(
        self, df: DataFrame, flag_column: str, other: Table, dates: Collection[date]
    ) -> tuple[UncommittedWrite, UncommittedWrite]:
        """Split rows between this table and ``other`` in one pass, returning a write for each to :meth:`prepare`.

        Rows where ``flag_column`` is true go to ``other``. Their folder is moved, so they should be the smaller set.
        """
        write_id = _new_write_id()
        other_write_id = _new_write_id()
        routed_df = _rebalance_by_run_date(df, dates).withColumn(
            WRITE_FOLDER, F.when(F.col(flag_column), other_write_id).otherwise(write_id)
        )
        self.warehouse.create_namespace(self.namespace)
        routed_df.drop(flag_column).write.parquet(
            str(self.data), "append", [WRITE_FOLDER, RUN_DATE]
        )
        folder = f"{WRITE_FOLDER}={write_id}"
        other_folder = f"{WRITE_FOLDER}={other_write_id}"
        if (self.data / other_folder).exists():
            other.data.make_folder()
            (self.data / other_folder).move_to(other.data / other_folder)
        schema = df.drop(flag_column).schema
        return UncommittedWrite(schema, self._partitions_of(folder)), UncommittedWrite(
            schema, other._partitions_of(other_folder)
        )

    def publish(self, version: Version) -> None:
        """Commit a prepared version. Raise ``ConcurrentWriteError`` if its base is no longer the latest version."""
        try:
            self._note(version.number).publish_text(version.to_json())
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another job wrote version {version.number} of {self}"
            ) from error

    def append(self, df: DataFrame, origin: str | None = None) -> None:
        """Append rows to the table, creating it if it does not exist."""
        self.publish(self.prepare(self.current(), add=df, origin=origin))

    def revise(self, base: Version, *, add: DataFrame, drop: Collection[date]) -> None:
        """Commit a maintenance change to rows or files, preserving the run dates and origin of ``base``."""
        self.publish(
            self.prepare(
                base, add=add, drop=drop, run_dates=base.run_dates, origin=base.origin
            )
        )

    def prepare_restore(self, base: Version, target: Version | None) -> Version:
        """Prepare a version after ``base`` that restores ``target``, or is empty if that is None. No data is copied."""
        target = target or Version(0, base.schema_json, base.partition_by, [])
        if not all((self.data / folder).exists() for folder in target.folders):
            raise MissingTableError(
                f"the files of version {target.number} of {self} have been expired"
            )
        return dataclasses.replace(target, number=base.number + 1)

    def written_folders(self, write_id: str = "*") -> list[str]:
        """List the folders matching ``write_id``, relative to ``data``, whether or not a version references them."""
        writes = self.data.names(f"{WRITE_FOLDER}={write_id}")
        return [
            folder
            for write in writes
            for folder in self._partitions_of(write) or [write]
        ]

    def _note(self, number: int) -> Location:
        return self._notes / f"{number}.json"

    def _write(
        self,
        df: DataFrame,
        partition_by: str | None,
        dates: Collection[date],
        bucket: Column | None = None,
    ) -> list[str]:
        self.warehouse.create_namespace(self.namespace)
        write_id = _new_write_id()
        if bucket is not None:
            partition_columns = (
                [WRITE_FOLDER, partition_by] if partition_by else [WRITE_FOLDER]
            )
            bucketed_df = df.withColumn(
                WRITE_FOLDER, F.concat_ws("-", F.lit(write_id), bucket)
            )
            bucketed_df.hint("rebalance", *partition_columns).write.parquet(
                str(self.data), "append", partition_columns
            )
            return self.written_folders(f"{write_id}-*")
        if partition_by == RUN_DATE:
            df = _rebalance_by_run_date(df, dates)
        write_folder = f"{WRITE_FOLDER}={write_id}"
        df.write.parquet(str(self.data / write_folder), partitionBy=partition_by)
        return self._partitions_of(write_folder) if partition_by else [write_folder]

    def _partitions_of(self, write_folder: str) -> list[str]:
        return [
            f"{write_folder}/{partition}"
            for partition in (self.data / write_folder).names("*=*")
        ]


def extract_data_folder(file_name: Column) -> Column:
    """Extract a data file's folder from its path, in the relative form used by ``Version.folders``."""
    return F.regexp_extract(file_name, f".*/({WRITE_FOLDER}=.*)/", 1)


def _new_write_id() -> str:
    return f"w{uuid4().hex}"


def _rebalance_by_run_date(df: DataFrame, dates: Collection[date]) -> DataFrame:
    return df.hint("rebalance", RUN_DATE) if len(dates) > MAX_FILES_PER_TASK else df


def _next_version(
    base: Version | None,
    schema: StructType,
    partition_by: str | None,
    run_dates: Sequence[date],
    origin: str | None,
) -> Version:
    """Build the version that follows ``base``, with an empty folder list."""
    return Version(
        number=base.number + 1 if base else 1,
        schema_json=schema.toNullable().json(),
        partition_by=partition_by,
        folders=[],
        run_dates=list(run_dates),
        origin=origin,
        parent=base.number if base else None,
    )
