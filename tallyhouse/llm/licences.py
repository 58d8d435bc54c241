"""Detect licences by matching digests of canonicalized text.

Each text is canonicalized, loosely following the SPDX matching guidelines, and its digest is
hash-joined to the digests of known licences. Matching is exact: changing one word of the terms, or
adding "not" before a notice, produces a different digest. Texts are never shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.licence_texts import ALL_RIGHTS_RESERVED, iter_known_texts
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import create_local_df

# Maps spelling variants, with spaces removed, to their canonical form.
_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# Matches a copyright statement or list number at the start of a line, after any comment markers.
# A year or symbol is required, because wrapped licence terms can also start with "copyright".
_LINE_PREFIX_PATTERN = (
    r"(?m)^[^\p{L}\p{N}\n©(]*+(?:"
    r"(?:©|\(c\)\h*+(?:\d|copyright)|copyright[\h:]*+(?:\(c\)|[©\d<\[{]))"
    r".*?(?=all rights reserved|(?:licen[cs]ed|released|distributed) under|$)"
    r"|\(?\d{1,2}[.)]\h)"
)
_RIGHTS_RESERVED_TEXT = "allrightsreserved"
# Identifier patterns for each licence category, most restrictive first.
_TERMS_PATTERNS = {
    "non-commercial": r"^CC-BY-NC",
    "no-derivatives": r"^CC-BY-ND",
    "copyleft": r"^([AL]?GPL|GFDL|MPL|EPL|EUPL|CC-BY-SA)",
    "permissive": r"^(MIT|ISC|0BSD|BSD|Apache|Zlib|Unlicense|CC0|CC-BY-\d)",
    "other": f"^(?!{ALL_RIGHTS_RESERVED})",
    "reserved": f"^{ALL_RIGHTS_RESERVED}",
}


def canonicalize_text(text: Column) -> Column:
    """Strip copyright lines, reduce ``text`` to lowercase alphanumerics and normalize spelling."""
    stripped = F.regexp_replace(F.lower(text), _LINE_PREFIX_PATTERN, "")
    normalized = F.regexp_replace(
        F.replace(stripped, F.lit(" ")), r"[^a-z\p{L}\p{N}&]+", ""
    )
    for variant, canonical in _SPELLINGS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))
    # "All rights reserved" is a notice on its own; otherwise it is part of a copyright statement.
    return F.regexp_replace(
        normalized,
        f"{_RIGHTS_RESERVED_TEXT}(?:(?=.)|(?<=.{_RIGHTS_RESERVED_TEXT}))",
        "",
    )


def load_builtin_licences(spark: SparkSession) -> DataFrame:
    """Return the ``licence`` and ``text`` of common licences, file headers and notices."""
    return create_local_df(spark, iter_known_texts(), "licence string, text string")


def read_licence_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read extra licences from a folder with one text file per identifier, as in the SPDX list."""
    files = spark.read.text(path, wholetext=True)
    licence_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(licence_id.alias("licence"), F.col("value").alias("text"))


def scan_licences(documents: DataFrame, known_licences: DataFrame) -> DataFrame:
    """Match each ``text``, and each of its paragraphs and lines, against ``known_licences``.

    Return one row per ``doc_id`` and text with the canonical ``digest``, ``whole_text`` (whether
    that digest matched), the sorted ``licences`` and their most restrictive category as ``terms``.
    A full-text match takes precedence; otherwise paragraph and line matches are reported.

    Null and empty texts match nothing, so they get an empty list and null terms. Long texts are not
    truncated. Duplicate rows are deduplicated, and null ids are treated like any other id. Licences
    that share a digest are all listed. Other columns are ignored, and empty input returns no rows.
    """
    digests = (
        known_licences.select("licence", _digest(F.col("text")).alias("digest"))
        .dropna()
        .distinct()
    )
    digests = digests.filter(F.col("digest") != _digest(F.lit("")))
    digests = broadcast_if_small(materialize(digests, "licence-digests"))

    text = F.coalesce("text", F.lit(""))
    paragraphs = F.split(text, r"\n[^\p{L}\p{N}\n]*+\n")
    # The full text is at position 0; segments equal to it are dropped to avoid a repeat lookup.
    segments = F.array_distinct(
        F.concat(F.array(text), paragraphs, F.split(text, "\n"))
    )
    segment_matches = (
        documents.select(
            "doc_id", F.xxhash64(text).alias("version"), segments.alias("units")
        )
        .select("doc_id", "version", F.posexplode_outer("units").alias("place", "unit"))
        .select("doc_id", "version", "place", _digest(F.col("unit")).alias("digest"))
        .join(digests, "digest", "left")
        .filter("place = 0 OR licence IS NOT NULL")
    )
    is_full_text = F.col("place") == 0
    document_matches = segment_matches.groupBy("doc_id", "version").agg(
        F.max(F.when(is_full_text, F.col("digest"))).alias("digest"),
        F.collect_set(F.when(is_full_text, F.col("licence"))).alias("of_whole"),
        F.collect_set("licence").alias("of_any"),
    )
    has_full_match = F.size("of_whole") > 0
    licences = F.sort_array(
        F.when(has_full_match, F.col("of_whole")).otherwise(F.col("of_any"))
    )
    return document_matches.select(
        "doc_id",
        "digest",
        has_full_match.alias("whole_text"),
        licences.alias("licences"),
    ).withColumn("terms", F.coalesce(*map(_label_matching_terms, _TERMS_PATTERNS)))


def _digest(text: Column) -> Column:
    return F.sha2(canonicalize_text(text), 256)


def _label_matching_terms(terms: str) -> Column:
    return F.when(
        F.exists("licences", lambda licence: licence.rlike(_TERMS_PATTERNS[terms])),
        terms,
    )
