"""Batch and streaming readers for the three raw feeds, stored as Parquet or CSV."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    greatest,
    left,
    lit,
    raise_error,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from pinwatch.errors import DataQualityError
from pinwatch.filesystem import require_path
from pinwatch.functions.columns import evaluate_once, quoted
from pinwatch.functions.numbers import parse_whole_number
from pinwatch.schemas import FEEDS, Feed, to_ddl
from pinwatch.sources.tables import table_path

_CORRUPT_RECORD_COLUMN = "_broken_line"


@dataclass(frozen=True)
class CsvExport:
    """A feed exported as a CSV file, or as a folder of CSV files with the same header.

    With `multi_line`, quoted fields may contain line breaks, but files are not splittable.
    """

    path: str
    multi_line: bool = False


# A data folder, or a mapping from feed name to location.
FeedLocations = str | Mapping[str, str | CsvExport]


def resolve_feed_sources(
    locations: FeedLocations, multi_line: bool = False
) -> dict[str, str | CsvExport]:
    """Resolve each feed to a Parquet path or CSV export. `.csv` and `.csv.gz` paths are CSV."""
    if not isinstance(locations, Mapping):
        return {name: table_path(locations, feed.table) for name, feed in FEEDS.items()}
    if set(locations) != set(FEEDS):
        raise ValueError(
            f"expected a path for each of {list(FEEDS)}, got {list(locations)}"
        )
    return {
        name: CsvExport(source, multi_line) if _is_csv(source) else source
        for name, source in locations.items()
    }


def resolve_feed_paths(locations: FeedLocations) -> dict[str, str]:
    """Return the path of each feed, keyed by feed name."""
    return {
        name: source.path if isinstance(source, CsvExport) else source
        for name, source in resolve_feed_sources(locations).items()
    }


def read_feeds(spark: SparkSession, locations: FeedLocations) -> dict[str, DataFrame]:
    """Read all feeds."""
    return {
        name: (
            read_csv_feed(spark, source.path, FEEDS[name], source.multi_line)
            if isinstance(source, CsvExport)
            else read_parquet_feed(spark, source, FEEDS[name])
        )
        for name, source in resolve_feed_sources(locations).items()
    }


def check_feeds(spark: SparkSession, locations: FeedLocations) -> None:
    """Fail on a missing feed or Parquet column, which would otherwise look like inactivity."""
    sources = resolve_feed_sources(locations)
    for name, path in resolve_feed_paths(locations).items():
        require_path(spark, path, f"{name} feed")
        if not isinstance(sources[name], CsvExport):
            required_columns = ("date_text", "pincode", *FEEDS[name].bands.values())
            _require_columns(spark.read.parquet(path).columns, required_columns, path)


def read_parquet_feed(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read one feed with its declared schema."""
    return spark.read.schema(to_ddl(feed.layout)).parquet(path)


def read_csv_feed(
    spark: SparkSession, path: str, feed: Feed, multi_line: bool = False
) -> DataFrame:
    """Read one feed from CSV exports of any size, skipping only headers and blank lines.

    Columns are resolved by name, so their order and any extra columns do not matter. An unclosed
    quote ends at the end of its line. An invalid line has its raw text in `remark`, null values,
    and a `line_problem`: `malformed` for the wrong number of fields, or `bad_number`.
    `received_at` is the file's modification time.

    With `multi_line`, an unclosed quote could merge subsequent lines into one field, so the job
    fails if a field appears to contain a record.
    """
    # Disable column pruning: Spark validates the field count only if all fields are parsed.
    options = {
        "header": True,
        "enforceSchema": False,
        "escape": '"',
        "columnPruning": False,
    }
    reader = spark.read.options(**options, multiLine=multi_line)
    header = reader.csv(path).columns
    trimmed_columns = {name: trim(name) for name in ("pincode", *feed.bands.values())}
    _require_columns(header, ("date", *trimmed_columns), path)
    schema = StructType(
        [StructField(name, StringType()) for name in (*header, _CORRUPT_RECORD_COLUMN)]
    )
    raw_df = reader.csv(path, schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN)

    fields = array(*map(quoted, header))
    numeric_columns = {name: parse_whole_number(name) for name in trimmed_columns}
    unparseable_flags = [
        (text != "") & numeric_columns[name].isNull()
        for name, text in trimmed_columns.items()
    ]
    negative_flags = [numeric_columns[name] < 0 for name in feed.bands.values()]
    error_reason = when(col(_CORRUPT_RECORD_COLUMN).isNotNull(), "malformed").when(
        greatest(*unparseable_flags, *negative_flags), "bad_number"
    )
    if multi_line:
        error_reason = coalesce(
            _assert_no_merged_records(fields, len(header)), error_reason
        )
    parsed_df = raw_df.select(
        evaluate_once(
            line_problem=error_reason,
            date_text=col("date"),
            **numeric_columns,
            remark=col("remark") if "remark" in header else lit(None).cast("string"),
            line=coalesce(_CORRUPT_RECORD_COLUMN, array_join(fields, ",", "")),
            received_at=col("_metadata.file_modification_time").cast("timestamp_ntz"),
        )
    )
    return parsed_df.selectExpr(
        *[
            f"if(line_problem is null, {name}, null) as {name}"
            for name in ("date_text", *numeric_columns)
        ],
        "if(line_problem is null, remark, line) as remark",
        "received_at",
        "line_problem",
    )


def stream_feed(
    spark: SparkSession, folder: str, feed: Feed, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed's new Parquet files from a folder, regardless of modification time."""
    reader = spark.readStream.schema(to_ddl(feed.layout)).options(
        **file_stream_options(files_per_batch)
    )
    return reader.parquet(folder)


def file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file stream options. By default, Spark skips files a week older than the newest."""
    rate_limit = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    return {"maxFileAge": "36500d", **rate_limit}


def _is_csv(source: str | CsvExport) -> bool:
    return isinstance(source, str) and source.rstrip("/").lower().endswith(
        (".csv", ".csv.gz")
    )


def _require_columns(
    actual_columns: Sequence[str], required_columns: Iterable[str], path: str
) -> None:
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise DataQualityError(f"{path} lacks the columns {missing}")


def _assert_no_merged_records(fields: Column, num_columns: int) -> Column:
    """Return an expression that raises if a field embeds a full CSV record, and is null if not."""
    has_embedded_record = exists(
        fields, lambda field: field.rlike(rf"\n(?:[^,\n]*+,){{{num_columns - 1}}}")
    )
    preview = left(array_join(fields, ","), lit(200))
    return when(
        has_embedded_record,
        raise_error(concat(lit("a quote is not closed in: "), preview)),
    )
