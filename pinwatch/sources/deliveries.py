"""Read and write manually delivered CSV files: many small files, each with its own schema.

Each feed's files are stored under `feed=<name>`. They are read whole, one row per file, because
a line cannot be parsed without its file's header. For large exports that share one header, see
`pinwatch.sources.feeds.read_csv_feed`, which splits files across tasks.
"""

import os
import re
import uuid
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode

from pinwatch.filesystem import (
    list_input_files,
    make_folder,
    mounted_path,
    require_path,
)
from pinwatch.schemas import FEEDS
from pinwatch.session import get_file_listing_settings, unless_set
from pinwatch.sources.feeds import file_stream_options

# Pack up to 512 files into a task. Spark's default is tuned for large files and allows only 32.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}

# File creation is serial within a folder, so each feed is bucketed into this many sub-folders.
_LOTS = 32
# Match Spark's encoding of partition values in folder names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The feed is parsed from each file's path, which also works while the folders are still empty.
_BINARY_FILE_OPTIONS = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length bigint, content binary",
    "recursiveFileLookup": True,
}


def feed_folder(folder: str, feed: str) -> str:
    """Return the path of a feed's partition folder."""
    return f"{folder}/feed={feed}"


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per delivered file: `file_path`, `file_id`, `feed`, `csv_text`.

    Every feed's folder must exist. `file_id` is null unless the file is named
    `part-file_id=<n>.csv` or is under a `file_id=<n>` folder.
    """
    for name in FEEDS:
        require_path(spark, feed_folder(folder, name), f"folder of the {name} feed")
    files = _list_files(spark, folder)
    return _as_deliveries(files).union(_as_deliveries(_find_empty_files(files)))


def read_empty_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return only the `read_deliveries` rows for zero-byte files."""
    return _as_deliveries(_find_empty_files(_list_files(spark, folder)))


def stream_deliveries(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream one row per new non-empty file, with the same schema as `read_deliveries`."""
    files = spark.readStream.load(
        folder, **_BINARY_FILE_OPTIONS, **file_stream_options(files_per_batch)
    )
    return _as_deliveries(files)


def unpack_deliveries(files: DataFrame, folder: str) -> None:
    """Write each archived delivery (`file_id`, `feed`, `csv_text`) to a path containing its ID.

    Existing deliveries are skipped, so reruns are idempotent and create no duplicates, even for a
    stream reading the folder. A delivery with no text is written as a blank line.
    """
    spark = files.sparkSession
    for name in FEEDS:
        make_folder(spark, feed_folder(folder, name))
    existing_ids = _as_deliveries(_list_files(spark, folder)).select("file_id")
    # Double a trailing CR so that it is preserved when the writer's final LF forms a CRLF.
    text = regexp_replace("csv_text", r"\r\z", "\r\r")
    new_files = files.join(existing_ids, "file_id", "anti").select(
        "feed", "file_id", text.alias("text")
    )
    # Per-file overhead dominates the write, so repartition across all cores first.
    repartitioned = new_files.repartition(
        spark.sparkContext.defaultParallelism, "file_id"
    )
    if mount := mounted_path(spark, folder):
        _write_to_mount(repartitioned, mount)
    else:
        repartitioned.write.partitionBy("feed", "file_id").mode("append").text(folder)


def _write_to_mount(files: DataFrame, folder: str) -> None:
    """Write files directly from the tasks, publishing each with an atomic rename.

    On a mounted file system, Spark's writer spawns several processes per file to set its
    permissions, and then renames all files sequentially.
    """

    def write_partition(rows: Iterable[Row]) -> None:
        temp_name = f".{uuid.uuid4().hex}"
        created_dirs = set()
        for (feed, file_id), file_rows in groupby(rows, lambda row: row[:2]):
            escaped_feed = _PARTITION_ESCAPE_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", feed or _HIVE_DEFAULT_PARTITION
            )
            bucket_dir = f"{folder}/feed={escaped_feed}/{(file_id or 0) % _LOTS}"
            if bucket_dir not in created_dirs:
                os.makedirs(bucket_dir, exist_ok=True)
                created_dirs.add(bucket_dir)
            with open(f"{bucket_dir}/{temp_name}", "wb") as file:
                file.writelines((row.text or b"") + b"\n" for row in file_rows)
            os.replace(
                f"{bucket_dir}/{temp_name}", f"{bucket_dir}/part-file_id={file_id}.csv"
            )

    encoded = files.selectExpr(
        "feed", "bigint(file_id) as file_id", "binary(text) as text"
    )
    encoded.sortWithinPartitions("file_id", "feed").foreachPartition(write_partition)


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    with unless_set(spark, get_file_listing_settings(spark)):
        return spark.read.load(folder, **_BINARY_FILE_OPTIONS)


def _find_empty_files(files: DataFrame) -> DataFrame:
    """Find zero-byte files, which Spark lists as inputs but produces no rows for."""
    path = url_decode(replace(col("address"), lit("+"), lit("%2B")))
    listed_files = list_input_files(files).select(
        regexp_replace(path, r"^(\w+):///", "$1:/").alias("path"),
        lit(b"").alias("content"),
    )
    return listed_files.join(files.select("path"), "path", "anti")


def _as_deliveries(files: DataFrame) -> DataFrame:
    id_from_filename, id_from_folder = (
        f"try_cast(regexp_extract(path, '{pattern}', 1) as bigint)"
        for pattern in ("/part-file_id=([^/]*)[.]csv$", "^.*/file_id=([^/]*)/")
    )
    return files.selectExpr(
        "path as file_path",
        f"coalesce({id_from_filename}, {id_from_folder}) as file_id",
        "regexp_extract(path, '.*/feed=([^/]*)/', 1) as feed",
        "string(content) as csv_text",
    )
