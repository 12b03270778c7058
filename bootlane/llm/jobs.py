"""The operators applied to whole tables: each job takes the session and the folder of Parquet tables."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bootlane.llm import (
    bpe, embeddings, language, lines, mixing, overlap, pseudonyms, quality, resampling, search, secrets, sharding,
)
from bootlane.sources.tables import read_table as table

#: Key of the pseudonyms in this job. Whoever has data to protect passes one of their own to the operator.
PSEUDONYM_KEY = "example key"


def near_embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links and groups of vectors with equal labels and a cosine of 0.93 or more."""
    return embeddings.near_embeddings(table(spark, sf_dir, "embeddings"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a training mix takes from each document, and from which position in training."""
    return mixing.training_mix(table(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """16 shards with even row counts that keep equal texts together."""
    return sharding.even_shards(table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of all documents' ids and of the texts that these decode to."""
    coded = bpe.round_trip(spark, bpe.ranks_path())
    coded = table(spark, sf_dir, "documents").select("doc_id", coded("text").alias("coded")).select("doc_id", "coded.*")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), bpe.ids_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, PSEUDONYM_KEY).select("doc_id", "n_replaced", "text")


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines of each document repeat earlier documents, and a digest of what remains."""
    return lines.drop_repeated_lines(table(spark, sf_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document by a model of its lines, fitted on labelled documents."""
    docs = table(spark, sf_dir, "documents")
    score = quality.scorer(quality.quality_model(docs, table(spark, sf_dir, "labels")))
    return docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= quality.GOOD).cast("int")
    )


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets have a Jaccard similarity of 0.9 or more."""
    return overlap.similar_groups(table(spark, sf_dir, "documents"), words=3, least=Fraction(9, 10))


def secrets_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all documents: counts, digests and spans."""
    return secrets.secret_report(table(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 vectors with the highest inner product for every hundredth vector."""
    vectors = table(spark, sf_dir, "embeddings")
    return search.top_k(vectors, vectors.where("vec_id % 100 = 0"), 10)


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A weighted draw of 5% of the documents that favours those whose word n-grams resemble the benchmark's."""
    return resampling.resample(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, by a model of the marked ones; one id in four, by its CRC-32, is kept from training."""
    docs = table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    language_of = language.language_of(language.language_model(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), language_of("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
