"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source directory containing the
``labels`` and ``benchmark`` tables. The first four stages only filter rows, preserving the schema
and column values. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm import chosen_path, packing, quality, toxicity, winnowing
from tillworks.llm.queries import table, get_training_split, load_vocabulary
from tillworks.sources.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a weakly supervised classifier. Null texts are kept."""
    model = toxicity.fit_toxicity(
        *get_training_split(docs, table(spark, sf_dir, "labels"))
    )
    return toxicity.remove_toxic(docs, model)


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are unlikely to be prose, including null and blank texts.

    If either class is missing from the training labels, all documents are kept.
    """
    model = quality.fit_quality(
        *get_training_split(docs, table(spark, sf_dir, "labels"))
    )
    return quality.filter_by_quality(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ID in each group."""
    return chosen_path.remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with benchmark items."""
    return winnowing.remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    return packing.pack_documents(docs, load_vocabulary()).selectExpr(
        "*", "crc32(ids) AS ids_crc32"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_junk),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
