"""The published CSV tables: the panel and the three reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, expr

from pinwatch import schemas
from pinwatch.errors import DataQualityError
from pinwatch.filesystem import is_complete, is_folder, require_path
from pinwatch.functions.columns import quoted
from pinwatch.functions.numbers import parse_whole_number
from pinwatch.schemas import PANEL_KEY, ColumnTypes
from pinwatch.sources.tables import write_table


@dataclass(frozen=True)
class CsvTable:
    """A table published as a folder of globally sorted CSV files with headers.

    Rows are sorted by `largest_first` descending, if set, and then by key.
    """

    name: str
    layout: ColumnTypes
    key: Sequence[str]
    largest_first: str | None = None

    def path_in(self, folder: str) -> str:
        """Return the table's default path in an output folder."""
        return f"{folder}/{self.name}"

    def write(self, df: DataFrame, path: str) -> None:
        """Overwrite the table at `path`."""
        primary_sort = [desc(self.largest_first)] if self.largest_first else []
        sorted_df = df.select(*self.layout).orderBy(*primary_sort, *self.key)
        write_table(sorted_df, path, file_format="csv", header=True, escape='"')

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table from a folder or a single CSV file, and cast it to its schema.

        Files saved by other tools are also accepted. Columns are resolved by case-insensitive name,
        and extra columns are ignored. Counts may be formatted as `2012.0` or `2.012E3`, and
        booleans as `True`. Missing columns, unparseable values and incomplete writes are errors.
        """
        require_path(spark, path, self.name)
        if is_folder(spark, path) and not is_complete(spark, path):
            raise FileNotFoundError(f"{self.name} was not written to its end: {path}")
        raw_df = spark.read.csv(
            path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
        )
        source_columns = {column.lower(): column for column in raw_df.columns}
        if missing := [name for name in self.layout if name not in source_columns]:
            raise DataQualityError(f"{path} lacks the columns {missing}")
        return raw_df.select(
            [self._typed(name, source_columns[name]) for name in self.layout]
        )

    def _typed(self, name: str, source_column: str) -> Column:
        data_type = self.layout[name]
        quoted_column = quoted(source_column)
        value = (
            parse_whole_number(source_column)
            if data_type == "bigint"
            else col(quoted_column).try_cast(data_type)
        )
        error_expr = (
            f"raise_error('{self.name} has an unreadable {name}: ' || {quoted_column})"
        )
        return coalesce(
            value, expr(f"nvl2({quoted_column}, {error_expr}, null)")
        ).alias(name)


PANEL = CsvTable("panel", schemas.PANEL, PANEL_KEY)
CRITICAL_MONTHS = CsvTable(
    "critical_months", schemas.ALERT_MONTHS, PANEL_KEY, "total_txn"
)
AUDIT_TARGETS = CsvTable(
    "audit_targets", schemas.AUDIT_TARGETS, ("pincode",), "ghost_months"
)
PIN_SUMMARY = CsvTable("pin_summary", schemas.PIN_SUMMARY, ("pincode",))
