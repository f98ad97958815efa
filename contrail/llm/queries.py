"""Corpus jobs over a folder of tables: each applies one operator of this
subpackage to a whole table and returns a row per document, page or text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import toxicity
from contrail.llm.byte_pairs import decode_byte_pairs, encode_byte_pairs
from contrail.llm.exact_duplicates import exact_duplicates
from contrail.llm.fill_in_middle import fill_in_middle, restored_text
from contrail.llm.mixing import mix_sources, token_count
from contrail.llm.near_duplicates import near_duplicates
from contrail.llm.pages import extract_pages
from contrail.llm.quality import quality_rules
from contrail.llm.repeated_passages import remove_repeated_passages
from contrail.llm.secrets import find_secrets
from contrail.llm.sentencepieces import decode_tokens, encode_texts
from contrail.llm.source_divergence import source_divergence


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of every document, and a digest of the text that they decode to."""
    decoded = decode_tokens(encode_texts(documents(spark, tables)))
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens", F.sha2("text", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that share most of their three-word sequences."""
    return near_duplicates(documents(spark, tables), shingle_words=3, percent=85)


def repeated_passage_digests(spark: SparkSession, tables: str) -> DataFrame:
    """What each document keeps without passages that stand earlier in the corpus."""
    kept = remove_repeated_passages(documents(spark, tables))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and verdicts of every document."""
    return quality_rules(documents(spark, tables))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(spark.read.parquet(f"{tables}/pages.parquet"))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents a pass over the mix reads, and how often."""
    mix = mix_sources(documents(spark, tables).select("doc_id", "source", "text"))
    return mix.select("doc_id", "source", "mix_pass", token_count(F.col("text")).alias("n_tokens"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(documents(spark, tables))
    of = lambda kind: F.filter("secrets", lambda x: x["kind"] == kind)
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")
    count = lambda kind: F.size(of(kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("secrets", lambda x: x["kind"] != "random")
    return found.select(
        "doc_id", *map(count, ("assign", "access", "hex")), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def held_out(doc_id: Column) -> Column:
    """One document in five, whose label is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, tables: str) -> toxicity.Model:
    """The model of the labelled documents that aren't held out."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out(F.col("doc_id")))
    labels = labels.select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    return toxicity.train(documents(spark, tables).select("doc_id", "text").join(labels, "doc_id").select("text", "toxic"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document."""
    scores = toxicity.score_toxicity(documents(spark, tables), toxicity_model(spark, tables))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def exact_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents with the same text, white space aside."""
    return exact_duplicates(documents(spark, tables))


def fill_in_middle_digests(spark: SparkSession, tables: str) -> DataFrame:
    """How each document is rearranged for filling in a middle, with digests of the
    result and of the text restored from it."""
    formed = fill_in_middle(documents(spark, tables))
    restored = restored_text(F.col("output"), F.col("form"))
    return formed.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def source_divergence_report(spark: SparkSession, tables: str) -> DataFrame:
    """What sets the sources of each language apart."""
    return source_divergence(documents(spark, tables))


def byte_pair_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of the bytes that they decode to."""
    decoded = decode_byte_pairs(encode_byte_pairs(documents(spark, tables)))
    listed = F.array_join(F.transform("tokens", lambda x: x.cast("string")), " ")
    return decoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256")
    )
