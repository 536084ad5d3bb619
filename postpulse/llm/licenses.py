"""Licence texts in documents, found by looking up digests of their canonical form.

Before it is hashed, a text loses what differs between copies of one licence:
case, punctuation and line breaks, copyright lines, and spellings that mean
the same. What is left must agree as a whole, so a changed clause is never
taken for the licence. Whole documents are looked up, and each of their lines,
which finds one-line notices at the foot of an article.
"""

from typing import Optional

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.license_texts import FULL_TEXTS, LONG_TEXTS, NAMES, OPENINGS, TITLES, long_text_forms

# After "(c)" comes a year or only names, since licences also number their clauses so.
HOLDER = r"(?:[ \t]+(?:(?-i:[^\s\p{Ll}]\S*+)|(?:and|by|de|for|of|the|van|von)\b))++[ \t\r]*$"
COPYRIGHT_LINE = (
    r"(?im)^[ \t#*/;-]*(?:copyright\b(?=[^\n]*(?:\d{4}|\byyyy\b|\(c\)|©))"
    rf"|\(c\)(?=[^\n]*\d{{4}}|{HOLDER})|©|all rights reserved)[^\n]*$"
)
FSF_ADDRESS = "51 franklin street fifth floor boston ma 02110 1301 usa"
# Spellings that a licence text may have in place of others.
EQUIVALENT = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "sub license": "sublicense",
    "non infringement": "noninfringement", "non commercial": "noncommercial", "acknowledgement": "acknowledgment",
    "merchantibility": "merchantability", "favour": "favor", "copyright owner": "copyright holder",
    "copyright owners": "copyright holders", "https": "http",
    "59 temple place suite 330 boston ma 02111 1307 usa": FSF_ADDRESS, "675 mass ave cambridge ma 02139 usa": FSF_ADDRESS,
    "http fsf org": FSF_ADDRESS, f"write to the free software foundation inc {FSF_ADDRESS}": "see http www gnu org licenses",
}


def canonical_lines(text: Column) -> Column:
    """Array of a text's lines in canonical form; empty for null.

    Copyright lines and lines of punctuation are empty strings.
    """
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT_LINE, "")
    plain = F.regexp_replace(F.lower(plain), r"[^\p{L}\p{N}\n]+", " ")
    return F.transform(F.split(plain, "\n"), lambda line: F.trim(line))


def _respelled(text: Column) -> Column:
    one_of = "|".join(sorted(EQUIVALENT, key=len, reverse=True))
    out = text
    for old, new in EQUIVALENT.items():
        out = F.regexp_replace(out, rf"\b{old}\b", new)
    # Most texts have none of the spellings, and one search tells.
    return F.when(text.rlike(rf"\b(?:{one_of})\b"), out).otherwise(text)


def digest(lines: Column) -> Column:
    """SHA-256 of canonical lines taken together."""
    return F.sha2(_respelled(F.array_join(F.filter(lines, lambda line: line != ""), " ")), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license_id, text): the licences and notices that come with the library."""
    texts = [(i, text) for i, text in FULL_TEXTS.items()]
    texts += [(i, f"{title}\n\n{FULL_TEXTS[i]}") for i, titles in TITLES.items() for title in titles]
    texts += [(i, text) for i in LONG_TEXTS for text in long_text_forms(i)]
    texts += [(i, f"{opening} {name}") for i, names in NAMES.items() for name in names for opening in OPENINGS]
    texts += [(i, f"SPDX-License-Identifier: {i}") for i in NAMES]
    return spark.createDataFrame(texts, "license_id string, text string")


def scan_licenses(docs: DataFrame, known: Optional[DataFrame] = None) -> DataFrame:
    """(doc_id, text_digest, license_id, notices) for every doc_id of ``docs`` (doc_id, text).

    ``license_id`` is the licence whose text the whole document is, or null;
    ``notices`` the sorted licences that single lines of it name in full.
    ``known`` (license_id, text) replaces the built-in licences; a text given
    twice counts for the smaller identifier. Null texts count as empty, which
    is no licence. Rows repeated under one doc_id, null included, are reported
    together. Other columns are ignored.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    lookup = (
        known.select("license_id", canonical_lines(F.col("text")).alias("lines"))
        .filter(F.exists("lines", lambda line: line != ""))
        .groupBy(digest(F.col("lines")).alias("digest")).agg(F.min("license_id").alias("license_id"))
    )
    lines = docs.select(F.col("doc_id"), canonical_lines(F.col("text").cast("string")).alias("lines"))
    parts = lines.select("doc_id", F.posexplode(F.concat(F.array("lines"), F.transform("lines", lambda line: F.array(line)))).alias("part", "own"))
    parts = parts.filter((F.col("part") == 0) | (F.col("own")[0] != "")).select("doc_id", "part", digest(F.col("own")).alias("digest"))
    whole = F.col("part") == 0
    return (
        parts.join(lookup, "digest", "left").groupBy("doc_id").agg(
            F.max(F.when(whole, F.col("digest"))).alias("text_digest"),
            F.max(F.when(whole, F.col("license_id"))).alias("license_id"),
            F.array_sort(F.collect_set(F.when(~whole, F.col("license_id")))).alias("notices"),
        )
    )
