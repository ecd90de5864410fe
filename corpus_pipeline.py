"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT

DATA contains the `documents`, `labels` and `benchmark` tables. Each stage writes its output to a
subdirectory of OUT, which is the input of the next stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from pinwatch.llm.decontamination import drop_contaminated
from pinwatch.llm.jaccard import drop_near_duplicates
from pinwatch.llm.quality import drop_low_quality
from pinwatch.llm.queries import build_packed_pieces, train_quality_model, read
from pinwatch.llm.substring_dedup import remove_duplicate_substrings
from pinwatch.session import build_session
from pinwatch.sources.tables import save_table
from pinwatch.workspace import new_scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop low-quality documents."""
    return drop_low_quality(docs, train_quality_model(docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the first document in each group."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of long substrings and drop documents left blank as a result."""
    metadata = struct("*").dropFields("text").alias("row")
    deduped_df = remove_duplicate_substrings(docs.select("doc_id", "text", metadata))
    filtered_df = deduped_df.where(
        (col("removed_bytes") == 0) | col("text").rlike(r"\S")
    )
    updates = {"text": col("text"), "n_chars": length("text").cast("long")}
    return filtered_df.select(
        [updates.get(name, col("row")[name]).alias(name) for name in docs.columns]
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split tokenized documents into pieces that pack into 4096-token sequences."""
    return build_packed_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the packed pieces.

    Without `output_dir`, stage outputs are deleted when the Spark application exits.
    """
    base_dir = output_dir or new_scratch_folder(spark)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
