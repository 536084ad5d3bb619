"""Jobs over stored tables: ``job(spark, tables_dir)`` reads ``documents``, ``pages``, ``labels`` or ``embeddings`` and applies one operator."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import (
    exact_dedup, html_text, language, licenses, mixing, packing, pivot_search, quality, simhash, warc, whitening,
)
from postpulse.sources.store import run_path
from postpulse.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_json(folder: str = "") -> str:
    """Content of the tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def _fold(parts: int) -> Column:
    """Fold of a document, from 0: fixed by its id, so a document is held out in every run or in none."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint (hex) and the smallest doc_id of its group of near-duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", simhash.fingerprint_hex(F.col("fingerprint")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, with its length in code points."""
    return html_text.main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC files under the shared folder, and index what the archives hold.

    Payload size and digest of responses are taken from the payloads as read
    back, those of revisits from their records.
    """
    warc.register(spark)
    path = run_path(spark, "page_archive")
    warc.page_records(read_table(spark, tables_dir, "pages")).write.format("warc").mode("append").option(
        "compression", "gzip"
    ).save(path)
    records = spark.read.format("warc").load(path)
    return records.select(
        warc.page_number(F.col("record_id")).alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), F.col("payload_length")).alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        warc.page_number(F.col("refers_to")).alias("refers_to"),
        "target_uri",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model that has not seen the labels of one fold in five."""
    docs = read_table(spark, tables_dir, "documents")
    weights = quality.train_quality(docs, read_table(spark, tables_dir, "labels").filter(_fold(5) != 0))
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), quality.quality_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are a licence text, and the licences that single lines of a document name."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mixture takes of every document, with the shards they go to."""
    plan = mixing.mixture_plan(read_table(spark, tables_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target",
        F.aggregate("placements", F.lit(0).cast("long"), lambda total, p: total + p["words"]).alias("taken"),
        F.transform("placements", lambda p: p["shard"]).alias("shards"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model that has not seen one fold in four."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.train_languages(docs.filter(_fold(4) != 2))
    found = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), language.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed token sequences."""
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_json(), with_ids=False)
    return packed.drop("ids")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first components of every embedding after whitening, one row each.

    ``deviation`` is null where it exceeds a long; ``exact_deviation`` has it up to 38 digits.
    """
    vectors = read_table(spark, tables_dir, "embeddings")
    fitted = whitening.fit_whitening(vectors)
    n, explained, error = (fitted.n, fitted.explained.tolist(), fitted.identity_error) if fitted else (0, [], 0.0)
    rows = whitening.whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"), F.col("deviation").alias("exact_deviation"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For one embedding in fifty the five others with the largest inner product."""
    return pivot_search.top_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
