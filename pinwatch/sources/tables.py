"""Read input tables from a data folder and write file-based output tables."""

from collections.abc import Sequence
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession

from pinwatch.filesystem import entries
from pinwatch.schemas import INPUT_TABLES, to_ddl
from pinwatch.session import get_file_listing_settings, unless_set

# Always overwrite the whole table and write a success marker, regardless of cluster defaults.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a single file or a folder."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[table])).parquet(
        table_path(data_dir, table)
    )


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    **options: str | bool,
) -> None:
    """Write a table, overwriting any previous version.

    Raises `FileExistsError` if `path` contains unrelated files, so a typo cannot delete them.
    """
    allowed_patterns = [
        f"part-*.{file_format}*",
        "_*",
        ".*.crc",
        *(f"{name}=*" for name in partition_by),
    ]
    for entry in entries(df.sparkSession, path):
        if not any(fnmatchcase(entry, pattern) for pattern in allowed_patterns):
            raise FileExistsError(
                f"{path} is not a table that can be replaced: found {entry}"
            )
    df.write.save(
        path, file_format, "overwrite", list(partition_by), **_WRITE_OPTIONS, **options
    )


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    spark = df.sparkSession
    write_table(df, path, partition_by)
    with unless_set(spark, get_file_listing_settings(spark)):
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)
