"""From raw documents to token ids for training, in five stages.

Each stage is a function of (spark, docs, tables folder).  It works on all
documents that the stages before it kept, and its result is written as Parquet
before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import queries, toxicity
from contrail.llm.exact_duplicates import exact_duplicates
from contrail.llm.mixing import mix_sources
from contrail.llm.near_duplicates import near_duplicates
from contrail.llm.sentencepieces import encode_texts
from contrail.llm.storage import stored


#: Tells rows apart within a stage, also those whose id is null or repeated.
ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``ROW``: the document's id where ids tell all rows apart.
    Otherwise the rows are numbered, and written so that every read sees the same
    numbers."""
    size = docs.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("doc_id").alias("ids")).first()
    if size["rows"] == size["ids"]:
        return docs.withColumn(ROW, F.col("doc_id"))
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def _first_of_each(rows: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """The row with the smallest id of each group; a null id comes last."""
    order = F.struct(F.col("doc_id").isNull().alias("lost"), "doc_id", ROW)
    first = groups.select(ROW, group).join(rows.select(ROW, "doc_id"), ROW).groupBy(group).agg(F.min(order).alias("first"))
    return rows.join(first.select(f"first.{ROW}"), ROW, "leftsemi").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose toxicity score is under one half; null and empty texts stay."""
    rows = _numbered(docs)
    scores = toxicity.score_toxicity(rows, queries.toxicity_model(spark, tables), id_col=ROW)
    return rows.join(scores.where("score >= 0.5"), ROW, "leftanti").drop(ROW)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each text stays, the one with the smallest id; null and
    empty texts are equal."""
    rows = _numbered(docs)
    return _first_of_each(rows, exact_duplicates(rows, id_col=ROW), "keep_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group stays, the one with the smallest id."""
    rows = _numbered(docs)
    return _first_of_each(rows, near_duplicates(rows, id_col=ROW), "component_id")


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents of small sources come up to four times, those of large ones
    may be left out; the number of tokens stays the same."""
    return mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The id and token ids of every document; a null or empty text has none."""
    return encode_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs = queries.documents(spark, tables)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
