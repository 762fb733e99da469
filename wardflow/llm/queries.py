"""Named queries over a directory containing the `documents`, `embeddings` and `labels` Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2, size

from wardflow.llm.language_id import identify_languages, train_language_filters
from wardflow.llm.language_model import score_documents, train_language_model
from wardflow.llm.lattice import PieceModel
from wardflow.llm.licenses import scan_licenses, train_license_model
from wardflow.llm.mixing import cyclic_weights, plan_mix
from wardflow.llm.packing import pack_pieces
from wardflow.llm.projection_forest import embedding_components
from wardflow.llm.quality import (
    extract_text_features,
    score_quality,
    train_quality_model,
)
from wardflow.llm.repeated_passages import find_repeated_passages
from wardflow.llm.tokenization import tokenize_into_chunks, resolve_tokenizer_path
from wardflow.llm.weighted_minhash import find_near_duplicate_clusters
from wardflow.session import checkpointed
from wardflow.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "word_bpe_49k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, sf_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from `sf_dir`."""
    return spark.read.parquet(table_path(sf_dir, name))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, flagging the one to keep in each cluster."""
    return find_near_duplicate_clusters(read_corpus_table(spark, sf_dir))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the corpus."""
    docs = read_corpus_table(spark, sf_dir)
    held_out = _in_fold(2, of=4)
    predicted = identify_languages(docs, train_language_filters(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's link count and connected component, linking same-label pairs at cosine similarity >= 0.93."""
    return embedding_components(read_corpus_table(spark, sf_dir, "embeddings"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's subword- and word-level log10 probability, training on six sevenths of the corpus."""
    docs = read_corpus_table(spark, sf_dir)
    held_out = _in_fold(2, of=7)
    vocabulary = PieceModel.from_sentencepiece(
        resolve_tokenizer_path(SCORING_VOCABULARY)
    )
    model = train_language_model(docs.filter(~held_out), vocabulary)
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on two thirds of the labels."""
    doc_features = checkpointed(extract_text_features(read_corpus_table(spark, sf_dir)))
    held_out = _in_fold(1, of=3)
    model = train_quality_model(
        doc_features, read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return score_quality(doc_features, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the license families detected in each document, with the matching paragraphs."""
    docs = read_corpus_table(spark, sf_dir)
    return scan_licenses(docs, train_license_model(docs))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count for a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    docs = read_corpus_table(spark, sf_dir)
    n_sampled_words = (col("copies") * col("size")).alias("taken")
    plan = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "rate", "copies"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document removal counts for repeated passages of 100+ bytes, with a digest of the remaining bytes."""
    return find_repeated_passages(read_corpus_table(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the placement of each document chunk in 2048-token sequences."""
    return build_packing_manifest(read_corpus_table(spark, sf_dir))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack `docs`, replacing each chunk's token ids with their checksum."""
    chunks = tokenize_into_chunks(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), max_tokens=SEQUENCE_TOKENS
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
