"""Turn raw documents into training tokens: filter, deduplicate, redact, mix and encode.

Every stage takes the documents that the one before it kept, and its decisions
take effect: what it drops or changes is dropped or changed for all later ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import mixing, personal_data, pieces, quality
from tillroll.llm.similarity import similar_documents
from tillroll.llm.storage import stored

WORD_BEGINS = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects; it learns from the folder's labels."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.with_quality(docs, model).where(F.col("score") >= quality.GOOD_FROM).drop("score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose five-word shingles are 80 % alike.

    Rows that share an id stay or go together; rows without an id stay.
    """
    groups = similar_documents(docs, shingle=5, percent=80)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in the place of every email, IP address, card and phone number."""
    clean = personal_data.with_personal_data(docs, personal_data.fit_tagger(docs), redact=True)
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, cut and leave out documents so that each source brings its target number of words."""
    taken = mixing.mix_sources(docs, mixing.word_count(F.col("text")), mixing.prose_weight(F.col("text"))).where("taken > 0")
    copies = taken.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("taken") - 1) / F.col("size")))))
    words = (F.col("taken") - F.col("copy") * F.col("size")).cast("int") + F.col("text").rlike(r"^[\x20\x09-\x0D]").cast("int")
    leading = F.array_join(F.slice(F.split("text", WORD_BEGINS), F.lit(1), words), "")
    cut = F.when((F.col("copy") + 1) * F.col("size") > F.col("taken"), leading).otherwise(F.col("text"))
    return copies.withColumn("text", cut).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, by the SentencePiece model in the folder that TOKENIZER_DIR names."""
    encoder = pieces.corpus_encoder(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoder.with_tokens(docs).select("doc_id", "lang", "source", F.size("tokens").alias("n_tokens"), "tokens")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_copies),
    ("PII", redact),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
