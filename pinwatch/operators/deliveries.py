"""Parse and validate delivered CSV files, each according to its own header.

`files` has one row per file, with `feed`, `csv_text` and any columns that identify the file. These
transformations never fail on bad content, and all except `validate_files` support streaming.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    get,
    least,
    lit,
    pmod,
    sha2,
    size,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from pinwatch.functions.columns import (
    evaluate_once,
    null_as_false,
    lookup,
    alias_columns,
)
from pinwatch.functions.csv_text import split_fields, split_lines, unquote
from pinwatch.functions.dates import parse_day
from pinwatch.functions.numbers import parse_count
from pinwatch.operators.feed_rows import row_total
from pinwatch.operators.panel import per_month
from pinwatch.schemas import AGE_BANDS, COUNT_COLUMNS, FEEDS
from pinwatch.workspace import checkpoint

LINE_VALUES = ("pincode", "activity_day", *COUNT_COLUMNS)
_NUMBERS = ("pincode", *COUNT_COLUMNS)

# Number of salt buckets that spread a file's duplicates when joining them to the original.
COPY_SALTS = 1024


def parse_files(files: DataFrame) -> DataFrame:
    """Parse files into one row per data line. A file with none yields one row with null `status`.

    `file_problem` is `unknown_feed`, `empty` or `missing_column` if the file cannot be read. A
    line's `status` is the first match among `malformed` (field count differs from the header),
    `bad_number`, `bad_date`, `no_pincode` and `ok`. Valid lines have their parsed values in the
    feed row columns; invalid lines keep their raw text in `line`.
    """
    passthrough_cols = [name for name in files.columns if name != "csv_text"]
    positions = _column_positions()
    lines = _explode_data_lines(files, passthrough_cols, positions).withColumn(
        "fields", split_fields(col("line"))
    )
    raw_values = lines.withColumns(
        {
            f"{name}_text": trim(unquote(expr(f"get(fields, {name}_at - 1)")))
            for name in positions
        }
    )
    parsed = raw_values.withColumns(
        {
            "activity_day": parse_day(col("date_text")),
            **{name: parse_count(col(f"{name}_text")) for name in _NUMBERS},
        }
    )
    bad_number_sql = " or ".join(
        f"({name}_text != '' and {name} is null)" for name in _NUMBERS
    )
    status = (
        when(col("line").isNull(), None)
        .when(size("fields") != col("width"), "malformed")
        .when(expr(bad_number_sql), "bad_number")
        .when(col("activity_day").isNull(), "bad_date")
        .when(col("pincode").isNull(), "no_pincode")
        .otherwise("ok")
    )
    return parsed.select(
        "*", evaluate_once(status=status, read=struct(*LINE_VALUES))
    ).selectExpr(
        *passthrough_cols,
        "file_problem",
        "status",
        "if(status = 'ok', null, line) as line",
        *[f"if(status = 'ok', read.{name}, null) as {name}" for name in LINE_VALUES],
    )


def _column_positions() -> dict[str, Column]:
    """Return each column's 1-based index in `header`: 0 if missing, null if not in the feed."""
    header_names = {"date": lit("date"), "pincode": lit("pincode")}
    for band, count_col in zip(AGE_BANDS, COUNT_COLUMNS):
        by_feed = {
            name: feed.bands[band] for name, feed in FEEDS.items() if band in feed.bands
        }
        header_names[count_col] = lookup(col("feed"), by_feed)
    return {
        name: array_position("header", label) for name, label in header_names.items()
    }


def _explode_data_lines(
    files: DataFrame, passthrough_cols: list[str], positions: dict[str, Column]
) -> DataFrame:
    """Parse each header once, then explode the data lines with the header metadata attached."""
    file_problem = (
        when(~null_as_false(col("feed").isin(*FEEDS)), "unknown_feed")
        .when(col("header").isNull(), "empty")
        .when(least(*positions.values()) == 0, "missing_column")
    )
    header_metadata = evaluate_once(
        file_problem=file_problem,
        width=size("header"),
        **{f"{name}_at": position for name, position in positions.items()},
    )
    with_metadata = (
        files.withColumn("lines", split_lines(col("csv_text")))
        .withColumn("header", transform(split_fields(get("lines", 0)), unquote))
        .select(*passthrough_cols, "lines", header_metadata)
    )
    data_lines = expr("if(file_problem is null, slice(lines, 2, size(lines)), null)")
    return with_metadata.withColumn("line", explode_outer(data_lines)).drop("lines")


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid lines, which can be used in place of usable feed rows."""
    return parsed.where("status = 'ok'").drop("file_problem", "line", "status")


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Return unreadable files (null `line`) and raw invalid lines, each with a `reason`."""
    with_reason = parsed.withColumn("reason", coalesce("file_problem", "status"))
    return with_reason.where("reason != 'ok'").drop(
        "file_problem", "status", *LINE_VALUES
    )


def monthly_line_totals(accepted: DataFrame) -> DataFrame:
    """Count valid lines and sum their count columns per feed, pincode and month."""
    aggs = alias_columns(ok_lines=count("*"), total_count=F.sum(row_total()))
    return per_month(accepted, aggs, by=["feed"])


def validate_files(files: DataFrame) -> DataFrame:
    """Return a verdict and line counts for each `file_id`, plus the file it duplicates, if any."""
    hashed = files.select(
        "file_id", "feed", sha2("csv_text", 256).alias("digest"), "csv_text"
    )
    line_counts = checkpoint(
        parse_files(hashed)
        .groupBy("file_id", "feed", "digest", "file_problem")
        .agg(
            *alias_columns(
                data_lines=count("status"),
                ok_lines=count_if(col("status") == "ok"),
                date_failures=count_if(col("status") == "bad_date"),
            )
        )
    )
    return _with_original_file_id(line_counts).selectExpr(
        "file_id",
        "feed",
        "coalesce(file_problem, if(ok_lines < data_lines, 'bad_lines', 'passed')) as verdict",
        "data_lines",
        "ok_lines",
        "date_failures",
        "nullif(original, file_id) as copy_of",
    )


def _with_original_file_id(files: DataFrame) -> DataFrame:
    """Add the minimum `file_id` per feed and digest. Salting avoids skew from mass redeliveries."""
    content_key = ["feed", "digest"]
    salted = files.withColumn("salt", pmod(xxhash64("file_id"), lit(COPY_SALTS)))
    originals = (
        salted.groupBy(*content_key, "salt")
        .agg(F.min("file_id").alias("original"))
        .withColumn(
            "original", F.min("original").over(Window.partitionBy(*content_key))
        )
    )
    return salted.join(originals, [*content_key, "salt"], "left")
