"""The landing folder, where each delivery arrives as ``<root>/<yyyymmdd>/<Name>.csv``."""

from collections.abc import Iterable, Mapping
from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from hooplake.errors import MissingExportError
from hooplake.operators.shapes import union_all
from hooplake.sources.files import Location

# Spark's CSV defaults: a line break always ends a row, so a file of any size can be split
# across tasks, and a backslash escapes a quote.
LENIENT_CSV: Mapping[str, str] = {}
# RFC 4180: quoted fields may contain line breaks and doubled quotes. Each part file is read by a single task.
STANDARD_CSV: Mapping[str, str] = {"multiLine": "true", "escape": '"'}

HEADER_FOLDER = "header"


class Landing:
    """Finds and reads the exports of a run date.

    An export is a CSV file, or a folder of part files that each start with the header. If the
    header changed during delivery, the export has a ``header=<id>`` subfolder for each header.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        csv_options: Mapping[str, str] = LENIENT_CSV,
    ):
        self.spark = spark
        self.root = Location.of(spark, root)
        self.csv_options = csv_options

    def folder(self, run_date: date) -> Location:
        return self.root / run_date.isoformat().replace("-", "")

    def export(self, run_date: date, name: str) -> Location:
        return self.folder(run_date) / f"{name}.csv"

    def run_dates(self) -> list[date]:
        """Return the run dates that have a folder, complete or not, oldest first."""
        dates = []
        for name in self.root.names("[0-9]" * 8):
            with suppress(ValueError):
                dates.append(date(int(name[:4]), int(name[4:6]), int(name[6:])))
        return dates

    def dates_with(self, name: str) -> list[date]:
        """Return the run dates for which the given export has landed, oldest first."""
        return [
            run_date
            for run_date in self.run_dates()
            if not self.missing(run_date, [name])
        ]

    def missing(self, run_date: date, names: Iterable[str]) -> list[str]:
        """Return the exports in ``names`` that are missing or zero bytes for the run date."""
        return [name for name in names if self.export(run_date, name).size() == 0]

    def require(self, run_date: date, names: Iterable[str]) -> None:
        """Raise :class:`MissingExportError` unless all the given exports have landed."""
        if missing_names := self.missing(run_date, names):
            raise MissingExportError(
                f"{self.folder(run_date)} lacks {', '.join(missing_names)}"
            )

    def read(self, run_date: date, name: str, *extra_columns: Column) -> DataFrame:
        """Read an export as string columns named by its header. ``extra_columns`` may use file metadata."""
        self.require(run_date, [name])
        export = self.export(run_date, name)
        header_folders = [
            export / folder_name for folder_name in export.names(f"{HEADER_FOLDER}=*")
        ]
        # If part files may have different headers, have Spark validate each one to avoid misaligned columns.
        has_uniform_header = bool(header_folders) or export.is_file()
        reader = self.spark.read.options(
            header=True,
            enforceSchema=has_uniform_header,
            recursiveFileLookup=True,
            **self.csv_options,
        )
        return union_all(
            reader.csv(str(path)).select("*", *extra_columns)
            for path in header_folders or [export]
        )
