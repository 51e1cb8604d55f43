"""Operators that add columns leave all others as they are, also those named like their working columns."""

from pyspark.sql import functions as F

from tillroll.llm import mixing, sharding, warc
from tillroll.sources.workspace import new_folder

CLASHING = ["_range", "_key", "_weight", "_source", "_before", "_cell", "_group", "_size", "_item", "_cells", "_start", "_n", "_parcel",
            "row", "rows", "cap", "a.b"]


def _docs(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.concat(F.lit("some words "), F.col("id") % 7).alias("text"),
                                  F.when(F.col("id") % 3 > 0, F.col("id") % 3).cast("string").alias("source"))
    return docs.select("*", *[(F.col("doc_id") * 100 + i).alias(name) for i, name in enumerate(CLASHING)])


def _kept(df):
    return sorted((r["doc_id"], r["text"], *[r[name] for name in CLASHING]) for r in df.collect())


def test_mixing_keeps_clashing_columns(spark):
    docs = _docs(spark)
    mixed = mixing.mix_sources(docs.withColumn("Size", F.lit("old")), mixing.word_count(F.col("text")), F.lit(1.0))
    assert _kept(mixed) == _kept(docs)
    assert {r["size"] for r in mixed.select("size").collect()} == {3}


def test_sharding_keeps_clashing_columns(spark):
    docs = _docs(spark)
    packed = sharding.pack_shards(docs.withColumn("SHARD", F.lit("old")), F.xxhash64("text"), F.lit(1).cast("long"), shards=3)
    assert _kept(packed) == _kept(docs)
    assert {r["shard"] for r in packed.select("shard").collect()} == {0, 1, 2}


def test_revisits_name_their_profile(spark):
    page = "<p>" + "x" * 200
    folder = new_folder(spark, "test-profile")
    warc.write_archives(spark.createDataFrame([(1, "u", page), (2, "v", page)], "page_id long, url string, html string"), folder)
    text = "\n".join(r[0] for r in spark.read.text(folder).collect())
    assert text.count(f"WARC-Profile: {warc.SAME_PAYLOAD}") == text.count("WARC-Type: revisit") == 1
