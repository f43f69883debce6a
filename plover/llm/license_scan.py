"""Recognising licences by the digest of their canonical text.

Licence texts differ in case, punctuation, line breaks, spelling and copyright
lines. With all that made equal, a licence has one text and so one digest, and
a table of known digests is all that is needed to recognise it: documents are
digested whole and joined to that table. Every line is looked up as well,
since a document often states its licence in a single one.
"""

from __future__ import annotations

from collections.abc import Iterable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.joins import broadcast_lookup

# Statements that name a licence, by its SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
}
# Words that mean the same in a licence, and the spelling that is kept.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense",
    "acknowledgement": "acknowledgment", "organisation": "organization", "authorised": "authorized",
    "non infringement": "noninfringement", "copyright owner": "copyright holder", "copyright owners": "copyright holders",
    "merchantibility": "merchantability", "per cent": "percent",
}
# Where BSD texts name their holder, and what is kept in its place.
HOLDERS = {
    r"\bneither the name of .{1,200}? nor the names of (?:its|their|his|her|the) contributors\b":
        "neither the name of the copyright holder nor the names of its contributors",
    r"\bsoftware is provided by .{1,200}? as is\b": "software is provided by the copyright holders and contributors as is",
    r"\bin no event shall .{1,200}? be liable for any direct\b":
        "in no event shall the copyright holder or contributors be liable for any direct",
}
# What ends the terms; instructions for using the licence may follow.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
# Texts without any of these hold none of the variants above.
_VARIANT_STEM = r"(?i)licen|acknowl|organis|authoris|infring|owner|merchant|per[^\p{L}]+cent"
_COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*(?:copyright[^\p{L}\p{N}\n]*(?:c\b|©|\d{4}|yyyy|<)|\(c\)(?! +(?:you must|the licenses|representations|under patent))|©|all rights reserved).*$"
_TITLE = r"\A(?:the )?[a-z0-9 ]{1,30} license (?=permission |redistribution |this software )"


def canonical(text: Column) -> Column:
    """``text`` with everything made equal that may differ between copies of a licence.

    Lower case, no copyright lines, words parted by single spaces, one spelling,
    no title, no names of holders. Null gives an empty text.
    """
    bare = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _COPYRIGHT_LINE, "")
    spaced = F.trim(F.regexp_replace(bare, r"[^\p{L}\p{N}]+", " "))
    respelled = spaced
    for variant, kept in SPELLINGS.items():
        respelled = F.regexp_replace(respelled, rf"\b{variant}\b", kept)
    for named, kept in HOLDERS.items():  # such texts have the word merchantability
        respelled = F.regexp_replace(respelled, named, kept)
    respelled = F.regexp_replace(respelled, _TITLE, "")  # a title has the word license
    return F.when(text.rlike(_VARIANT_STEM), respelled).otherwise(spaced)


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """``(license, digest)`` of the licence texts and notices that come with the package.

    Texts are known with and without what follows the end of their terms.
    """
    texts = [(file.name.removesuffix(".txt"), file.read_text("utf-8"))
             for file in resources.files(__package__).joinpath("license_texts").iterdir()]
    texts += [(name, text[:text.index(_END_OF_TERMS) + len(_END_OF_TERMS)]) for name, text in texts if _END_OF_TERMS in text]
    notices = [(name, text) for name, several in NOTICES.items() for text in several]
    return known_digests(spark, texts + notices)


def known_digests(spark: SparkSession, texts: Iterable[tuple[str, str]]) -> DataFrame:
    """Digests of ``(license, text)`` pairs; of equal texts the first name in order is kept."""
    return (spark.createDataFrame(list(texts), "license string, text string")
            .groupBy(digest(F.col("text")).alias("digest")).agg(F.min("license").alias("license")))


def find_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences of every document: ``(id, license, stated, digest)``.

    ``license`` is set when the whole text is a known one, ``stated`` lists the
    licences whose text or notice is a line of it, sorted, and ``digest`` is the
    whole text's canonical digest. One row per input row, whatever its id; null
    and empty texts match nothing.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text.alias("whole"))
             .select("row", "id", F.posexplode(F.concat(F.array("whole"), F.split("whole", r"\n"))).alias("line", "text"))
             .where("line = 0 or text <> ''")
             .select("row", "id", "line", digest(F.col("text")).alias("digest")))
    found = broadcast_lookup(parts, known, "digest", "left").where("line = 0 or license is not null")
    whole = F.col("line") == 0
    return (found.groupBy("row", "id").agg(
        F.max(F.when(whole, F.col("license"))).alias("license"),
        F.sort_array(F.collect_set(F.when(~whole, F.col("license")))).alias("stated"),
        F.max(F.when(whole, F.col("digest"))).alias("digest"))
        .select(F.col("id").alias(id_col), "license", "stated", "digest"))
