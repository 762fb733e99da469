"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the table directory. Every stage except the last
preserves its input columns, so its output can be used as a corpus.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wardflow.llm.language_id import keep_known_languages, train_language_filters
from wardflow.llm.mixing import cyclic_weights, mix_sources
from wardflow.llm.queries import (
    SOURCE_WEIGHTS,
    build_packing_manifest,
    read_corpus_table,
)
from wardflow.llm.repeated_passages import remove_repeated_passages
from wardflow.llm.weighted_minhash import drop_near_duplicates
from wardflow.session import new_scratch_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language filters on the labelled rows, then drop documents in unknown languages or with no letters."""
    return keep_known_languages(docs, train_language_filters(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen passages of at least 100 bytes, drop documents left empty, and recompute `n_chars`."""
    return remove_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows to match cyclic source weights of 5, 2, 1, preserving document IDs."""
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row, including duplicates, a position in a 2048-token sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", filter_languages),
    ("minhash_near_dedup", drop_copies),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", balance_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents. Each one's output is kept as Parquet under `spark.checkpoint.dir`."""
    scratch_dir = new_scratch_path(spark, "pipeline")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{scratch_dir}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
