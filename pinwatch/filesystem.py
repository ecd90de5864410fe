"""File operations missing from the DataFrame API, using the session's Hadoop client."""

import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jpath.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jpath,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, jpath = _resolve(spark, path)
    return fs.exists(jpath)


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Raise `FileNotFoundError` if the path is missing; `what` describes it in the message."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{what} not found: {path}")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a directory."""
    fs, jpath = _resolve(spark, path)
    return fs.isDirectory(jpath)


def address(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including its file system scheme."""
    fs, jpath = _resolve(spark, path)
    return fs.makeQualified(jpath).toUri().toASCIIString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path is not on a mounted file system."""
    fs, jpath = _resolve(spark, path)
    uri = fs.makeQualified(jpath).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def entries(spark: SparkSession, path: str) -> list[str]:
    """List the names in a directory. Return a file's own name, or [] for a missing path."""
    fs, jpath = _resolve(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, jpath = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(jpath) or []]


def list_input_files(df: DataFrame) -> DataFrame:
    """Return input file URIs in an `address` column. `inputFiles` would fetch them one by one."""
    spark = df.sparkSession
    scala = spark._jvm.scala
    num_partitions = spark.sparkContext.defaultParallelism
    uris = scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    uri_rdd = spark._jsc.sc().parallelize(
        uris, num_partitions, scala.reflect.ClassTag.AnyRef()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(spark._jsparkSession.createDataset(uri_rdd, encoder), spark).toDF(
        "address"
    )


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> list[int]:
    """Return the file count under `paths` and a combined hash of their paths, sizes and mtimes."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    digest_expr = "bit_xor(xxhash64(path, length, modificationTime))"
    return list(files_df.selectExpr("count(*)", digest_expr).first())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, jpath = _resolve(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, jpath = _resolve(spark, path)
    stream = fs.create(jpath, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, path, text.encode())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a table has the `_SUCCESS` marker of a completed write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, jpath = _resolve(spark, path)
    fs.mkdirs(jpath)


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Only use this on directories created by the current run."""
    fs, jpath = _resolve(spark, path)
    fs.delete(jpath, True)


def make_session_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique temporary directory that is deleted when the Spark application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, jpath = _resolve(spark, path)
    fs.mkdirs(jpath)
    fs.deleteOnExit(jpath)
    return path
