"""Queries that run each corpus operator on full source tables with production settings."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import (
    chosen_path,
    licenses,
    packing,
    ppm,
    quality,
    sharding,
    spherical_filters,
    token_files,
    toxicity,
    unigram,
    winnowing,
)
from tillworks.llm.runtime import estimate_partition_count
from tillworks.llm.tokens import Vocabulary
from tillworks.sources.storage import new_checkpoint_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

# Documents are split into five folds by id. Each model holds out one fold for evaluation.
NUM_FOLDS = 5
CLASSIFIER_FOLD = 0
LANGUAGE_MODEL_FOLD = 1


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from the source directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def load_vocabulary() -> Vocabulary:
    """Load the tokenizer for training data from ``TOKENIZER_DIR``."""
    return Vocabulary.from_file(TOKENIZER_FILE, EOS_TOKEN_ID)


def reference_sql(name: str) -> str:
    """Return the brute-force DuckDB SQL used to validate the named query."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def in_fold(fold: int) -> Column:
    """Return whether a row's ``doc_id`` belongs to the given fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under a PPM model and a unigram baseline."""
    docs = table(spark, source, "documents")
    held_out = in_fold(LANGUAGE_MODEL_FOLD)
    train_docs = docs.filter(~held_out)
    baseline = unigram.unigram_scores(docs, unigram.count_tokens(train_docs))
    scores = baseline.join(ppm.ppm_scores(docs, ppm.fit_ppm(train_docs)), "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum."""
    docs = table(spark, source, "documents")
    pieces = packing.tokenize_and_split(docs, load_vocabulary()).selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return packing.pack_pieces(
        pieces, estimate_partition_count(docs, packing.POOL_BYTES)
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return the licences declared in each document and their positions."""
    return licenses.scan_licenses(table(spark, source, "documents"))


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group."""
    return spherical_filters.cosine_groups(table(spark, source, "embeddings"))


def text_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate count and group, by word-shingle Jaccard similarity."""
    return chosen_path.jaccard_groups(table(spark, source, "documents")).drop("digest")


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Write the documents to size-limited shards and read back each one's shard assignment."""
    output_dir = str(new_checkpoint_path(spark, "shards"))
    return sharding.write_shards(
        table(spark, source, "documents"), output_dir
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "shard_id",
        "substring(bin(shard_id), 2) AS shard_prefix",
        "shard_depth",
        "shard_bytes",
        "oversized",
    )


def token_file_contents(spark: SparkSession, source: str) -> DataFrame:
    """Write the documents to token files and read back a summary of each document."""
    output_dir = str(new_checkpoint_path(spark, "tokens"))
    token_files.write_token_files(
        table(spark, source, "documents"), load_vocabulary(), output_dir
    )
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    docs = table(spark, source, "documents")
    benchmark = table(spark, source, "benchmark")
    return winnowing.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return the probability that each document is prose rather than junk."""
    docs = table(spark, source, "documents")
    model = quality.fit_quality(
        *get_training_split(docs, table(spark, source, "labels"))
    )
    return _with_predictions(
        docs, model.score(F.col("text")), quality.MIN_QUALITY_SCORE
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs = table(spark, source, "documents")
    model = toxicity.fit_toxicity(
        *get_training_split(docs, table(spark, source, "labels"))
    )
    return _with_predictions(
        docs, model.score(F.col("text")), toxicity.TOXICITY_THRESHOLD
    )


def get_training_split(
    docs: DataFrame, labels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the documents and labels outside the classifier's held-out fold."""
    return docs.filter(~in_fold(CLASSIFIER_FOLD)), labels.filter(
        ~in_fold(CLASSIFIER_FOLD)
    )


def _with_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(CLASSIFIER_FOLD).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
