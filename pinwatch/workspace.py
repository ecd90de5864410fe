"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pinwatch.filesystem import make_session_folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="pinwatch-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder for output that is needed only while this application runs."""
    return make_session_folder(spark, get_shared_folder(spark), "pinwatch")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to reliable storage to avoid rescanning its inputs."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
