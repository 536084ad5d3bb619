"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and returns those that go
on, in the columns of the input; the last returns packed pieces with their
token ids. Between stages the documents are stored, so a lost executor never
costs more than a part of one stage.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import exact_dedup, mixing, packing, quality, simhash
from postpulse.llm.jobs import tokenizer_json
from postpulse.sources.store import stored
from postpulse.sources.tables import read_table


def _by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of ``docs`` with the doc_ids in ``ids``, null being an id like others."""
    named = ids.select(F.col("doc_id").alias("_id"))
    return docs.join(named, docs["doc_id"].eqNullSafe(named["_id"]), how)


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold, as learned from the ``labels`` table."""
    weights = quality.train_quality(docs, read_table(spark, tables_dir, "labels"))
    return docs.filter(quality.quality_score(F.col("text"), weights) >= quality.THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of all with the same text.

    Rows that share a doc_id go only if none of them stays; of those left,
    one is kept for each text. So no text is lost to a doc_id used twice.
    """
    by_id = exact_dedup.exact_duplicates(docs).groupBy("doc_id").agg(
        F.bool_or("kept").alias("stays"), (F.count(F.lit(1)) > 1).alias("repeated")
    )
    settled = stored(by_id.filter(~F.col("stays") | F.col("repeated")), "settled_ids")
    # Stored by themselves, since there are few or none and Spark then knows it.
    repeated = stored(settled.filter("stays"), "repeated_ids")
    text = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    again = _by_id(docs, repeated, "left_semi").withColumn("_text", text).dropDuplicates(["doc_id", "_text"]).drop("_text")
    return _by_id(docs, settled, "left_anti").unionByName(again)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; rows that share a doc_id go only if none of them stays."""
    groups = simhash.near_duplicate_groups(docs)
    stays = F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return _by_id(docs, groups.groupBy("doc_id").agg(stays.alias("stays")).filter(~F.col("stays")), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its target asks for, in random order."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents into pieces that fill sequences of equal length."""
    return packing.pack_documents(docs, tokenizer_json())


STAGES = [
    ("quality", keep_quality),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stages one after another, from the ``documents`` table on."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
