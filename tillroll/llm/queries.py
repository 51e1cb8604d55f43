"""The operators over whole tables of a folder, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import fingerprints, licenses, mixing, nearest, personal_data, pieces, quality, repeats, sharding, warc
from tillroll.llm.similarity import similar_documents
from tillroll.llm.storage import stored
from tillroll.sources.workspace import new_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by cosine of every fiftieth vector id."""
    return nearest.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take of every document so that the sources meet their target weights."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size"), mixing.prose_weight(F.col("text")).alias("quality"))
    mix = mixing.mix_sources(docs, F.col("size"), F.col("quality"))
    return mix.select("doc_id", "source", "size", "source_size", "target", "taken")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the pattern spans, and all spans.

    Spans are written ``kind:start:end``, by kind and start, in code points.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(docs, personal_data.fit_tagger(docs)).drop("text")
    sure = F.filter("spans", lambda s: s.by_pattern)
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter(sure, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(text(sure), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out to judge the scores by."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.with_quality(docs, quality.fit_quality(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", quality.is_held_out().alias("held_out"), "score",
                         (F.col("score") >= quality.GOOD_FROM).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Winnowed fingerprints of every document and of an edited form of it."""
    found = fingerprints.fingerprint_documents(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        fingerprints.as_text(F.col("fingerprint")).alias("fingerprint"),
                        fingerprints.as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
                        "near_edited", "near_next")


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and report each capture's payload and record type."""
    archives = new_folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    records = warc.read_archives(spark, archives)
    fields = F.decode(F.when(F.col("record_type") == "metadata", F.col("payload")), "UTF-8")
    number = lambda name: F.regexp_extract(fields, rf"(?m)^{name}: (-?\d+)", 1).try_cast("long")
    has_body = F.col("record_type") == "response"
    records = records.withColumns({
        "page_id": number("page-id"), "repeats": number("repeats-page-id"),
        "payload_bytes": F.when(has_body, F.octet_length("payload")).otherwise(F.col("http_length")).cast("long"),
        "digest": F.when(has_body, F.sha2("payload", 256)).otherwise(F.regexp_replace("payload_digest", "^sha256:", ""))})
    # Assembly reads the records several times: parse the archives once and keep what it needs.
    captures = warc.assemble_captures(stored(records.drop("payload"), "records"))
    about = F.get("metadata", F.lit(0))
    return captures.select(
        about.page_id.alias("page_id"), F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"), F.col("response.record_type").alias("record_type"),
        about.repeats.alias("refers_to"))


def piece_tokens(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to exactly its text.

    ``model_path`` names a SentencePiece model; by default the one in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoder = pieces.corpus_encoder(docs, model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tokens = encoder.with_tokens(docs, decoded=True)
    return tokens.select("doc_id", F.size("tokens").alias("n_tokens"), "tokens",
                         (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("lossless"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of near-equal bytes for all documents, equal texts together."""
    utf8 = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(utf8) + 1).cast("long").alias("size"), F.crc32(utf8).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"))
    packed = sharding.pack_shards(docs, F.col("text_hash"), F.col("size"), shards=16)
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of at least 50 words that stand in more than one document."""
    return repeats.repeated_passages(_table(spark, folder, "documents"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose four-word shingles are at least 85 % alike, by connected group."""
    return similar_documents(_table(spark, folder, "documents"), shingle=4, percent=85)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document: where licences are named, and the labels of all notices found."""
    notices = licenses.NAMES + licenses.NOTICES
    found = licenses.find_notices(_table(spark, folder, "documents"), notices)
    names = F.filter("places", lambda p: p.notice < len(licenses.NAMES))
    starts = names.start.cast("array<long>")
    return found.select(
        "doc_id", "n_words", F.size(names).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), licenses.labels_of(names, notices).alias("base_labels"),
        licenses.labels_of(F.col("places"), notices).alias("labels"),
        F.coalesce(F.array_max(F.col("places").share), F.lit(0.0)).alias("score"))
