"""Run each corpus operator on the full tables in a data directory, with standard settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from pinwatch.functions.columns import null_as_false
from pinwatch.llm.additive_model import AdditiveModel
from pinwatch.llm.decontamination import flag_contamination
from pinwatch.llm.jaccard import similarity_components
from pinwatch.llm.language_id import fit_language_identifier, identify_languages
from pinwatch.llm.language_model import score_documents
from pinwatch.llm.neighbours import quantize, top_k_join
from pinwatch.llm.packing import pack_documents
from pinwatch.llm.quality import fit_quality_model, score_quality
from pinwatch.llm.sharding import shard
from pinwatch.llm.substring_dedup import remove_duplicate_substrings
from pinwatch.llm.token_files import read_token_files, write_token_files
from pinwatch.llm.tokenization import Vocabulary, tokenizer_path
from pinwatch.sources.tables import table_path
from pinwatch.workspace import new_scratch_folder

SHARDS = 24
END_ID = 2


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `embeddings` table."""
    return spark.read.parquet(table_path(data_dir, table))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return null_as_false(crc32(col("doc_id").cast("string")) % n_folds == fold)


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 byte-balanced shards, and checksum its text."""
    checksum = crc32(coalesce("text", lit("")))
    docs = read(spark, data_dir, "documents").withColumn("text_crc32", checksum)
    return shard(docs, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "int(null) grown_shard",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings that occur earlier in the corpus, and report what was removed."""
    return remove_duplicate_substrings(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 matches among all embeddings for each one whose id is divisible by 100."""
    vectors = quantize(read(spark, data_dir, "embeddings"))
    return top_k_join(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 4096-token sequences; return the pieces with token ids and checksums."""
    vocabulary = Vocabulary.load(
        docs.sparkSession, tokenizer_path("word_bpe_49k.json"), END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(docs, vocabulary, length=4096).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return build_packed_pieces(read(spark, data_dir, "documents")).drop("ids")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the item with the best coverage."""
    docs = read(spark, data_dir, "documents")
    benchmark_items = read(spark, data_dir, "benchmark")
    return flag_contamination(docs, benchmark_items)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read them back and return one row per document."""
    output_dir = new_scratch_folder(spark)
    vocabulary = Vocabulary.load(spark, tokenizer_path("byte_bpe_50k.json"), END_ID)
    write_token_files(read(spark, data_dir, "documents"), output_dir, vocabulary)
    tokenized_docs = read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the corpus."""
    return score_documents(read(spark, data_dir, "documents"), held_out=in_fold(2, 7))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predictions = identify_languages(
        docs, fit_language_identifier(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Train a quality model on four fifths of the labels in `data_dir`."""
    labels = read(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.where(~in_fold(0, 5)))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    docs = read(spark, data_dir, "documents")
    scored = score_quality(docs, train_quality_model(docs, data_dir))
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity (>= 0.85) of 4-word shingles."""
    docs = read(spark, data_dir, "documents")
    return similarity_components(docs, shingle_words=4, threshold=0.85)
