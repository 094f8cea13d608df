"""Licence detection by hashing canonicalised text. Uses no Python UDFs.

Texts that differ only in case, whitespace, punctuation, copyright lines or equivalent spellings
share a canonical form, similar to the SPDX matching guidelines. Its digest is the join key against
the known licences. A match therefore requires the entire licence text: inserting a clause or a
"not" prevents it.
"""

from collections.abc import Callable
from itertools import product
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.corpus import filter_by_ids, assign_doc_ids, text_or_empty
from lakemart.llm.steps import interim_steps, stored
from lakemart.operators.rows import union_all
from lakemart.sources.scratch import create_literal_df

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# In ascending precedence: a document gets the highest-precedence terms among its matches. A bare
# "all rights reserved" ranks lowest because any licence grant overrides it.
TERMS = (
    "reserved",
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "unreviewed",
)
MAX_BROADCAST_LICENSES = 1_000_000

# Maps each SPDX identifier to its terms, followed by the aliases used in notices.
_LICENSES = {
    "0BSD": ("permissive", "Zero-Clause BSD"),
    "AGPL-3.0": ("copyleft", "GNU AGPL 3", "GNU Affero General Public License 3"),
    "Apache-2.0": ("permissive", "Apache License 2.0"),
    "BSD-2-Clause": ("permissive", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD", "New BSD"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0 International"),
    "CC-BY-NC-4.0": (
        "non_commercial",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-NC-ND-4.0": (
        "non_commercial",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": (
        "non_commercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "CC0-1.0": ("public_domain", "CC0", "CC0 1.0 Universal"),
    "GPL-2.0": ("copyleft", "GNU GPL 2", "GNU General Public License 2"),
    "GPL-3.0": ("copyleft", "GNU GPL 3", "GNU General Public License 3"),
    "ISC": ("permissive",),
    "LGPL-2.1": ("copyleft", "GNU LGPL 2.1", "GNU Lesser General Public License 2.1"),
    "LGPL-3.0": ("copyleft", "GNU LGPL 3", "GNU Lesser General Public License 3"),
    "MIT": ("permissive",),
    "MPL-2.0": ("copyleft", "Mozilla Public License 2.0"),
    "Unlicense": ("public_domain",),
}
# One-line notice templates are the Cartesian product of these parts; {} is the licence name.
_NOTICE_PARTS = (
    ("", "This work is", "This project is", "This software is", "This file is"),
    ("licensed", "released", "distributed"),
    ("under", "under a", "under the", "under the terms of the"),
    ("{}", "{} License"),
)
# Equivalent spellings, applied after lower-casing and stripping punctuation.
_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "gplv": "gpl v",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "sub licens": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
}
# Matches a copyright line up to any "all rights reserved". A bare "copyright" or "(c)" needs a year
# or a second marker, since wrapped lines in the licence body can also start with either.
_COPYRIGHT_LINE = (
    r"[^\p{L}\p{N}©(\n]*+(?:copyright:? *(?:\(c\)|©|[\[<]|\d{4})|(?:\(c\)|©) *\d{4}|©)"
    r".*?(?=all rights reserved|$)"
)
_CLAUSE_NUMBER = r"[^\p{L}\p{N}\n]*+(?:\d{1,2}|[a-z])[.)] "
# Ignored when matching: a leading "all rights reserved", "version" before a number, ".0" after it.
_RIGHTS_RESERVED_PREFIX = r"^all\srights\sreserved\s"
_VERSION_MARKS = r"v(?:ersion)?\s?(?=\d)|\s0(?<=\d\s0)(?!\d)"
# Line spans up to this length, plus any leading "all rights reserved", are looked up directly.
# Longer licence texts are located by matching their prefix at the start of each line.
_MAX_NOTICE_LENGTH = 160
_SHORT_SPAN_PATTERN = (
    rf"(?ms)^(?=(.{{1,{len('all rights reserved ') + _MAX_NOTICE_LENGTH}}})$)"
)
_PREFIX_PATTERN = r"(?ms)^(?=(.{0,48}))"


def _canonicalise_lines(text: Column) -> Column:
    """Convert text to lines of lower-case, single-spaced words with normalised spelling."""
    text = F.regexp_replace(
        F.lower(text), f"(?m)^(?:{_COPYRIGHT_LINE}|{_CLAUSE_NUMBER})", ""
    )
    text = F.regexp_replace(text, r"[^\p{L}\p{N}&\n]+", " ")
    for variant, replacement in ((" \n", "\n"), ("\n ", "\n"), *_SPELLINGS.items()):
        text = F.replace(text, F.lit(variant), F.lit(replacement))
    return text


def _condense_lines(lines: Column) -> Column:
    """Drop blank lines from canonical text and reduce versions to bare numbers."""
    non_blank = F.array_join(F.array_remove(F.split(F.trim(lines), "\n"), ""), "\n")
    return F.regexp_replace(non_blank, _VERSION_MARKS, "")


def _strip_rights_reserved(lines: Column) -> Column:
    return F.regexp_replace(lines, _RIGHTS_RESERVED_PREFIX, "")


def _normalise_wording(lines: Column) -> Column:
    """Drop blank lines and optional words from canonical text."""
    return _strip_rights_reserved(_condense_lines(lines))


def _unwrap_lines(wording: Column) -> Column:
    return F.replace(wording, F.lit("\n"), F.lit(" "))


def _hash_wording(wording: Column) -> Column:
    return F.sha2(_unwrap_lines(wording), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return `license`, `terms` and `text` for the built-in licence texts, headers and notices."""
    rows = [
        {
            "license": ALL_RIGHTS_RESERVED,
            "terms": "reserved",
            "text": "All rights reserved.",
        }
    ]
    for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt")):
        name, terms, text = (
            path.stem,
            _LICENSES[path.stem][0],
            path.read_text(encoding="utf-8"),
        )
        for title in (
            "",
            f"{name} License",
            f"The {name} License",
            f"The {name} License ({name})",
        ):
            rows.append({"license": name, "terms": terms, "text": f"{title}\n{text}"})

    name_rows = (
        {"license": spdx_id, "terms": terms, "text": name}
        for spdx_id, (terms, *aliases) in _LICENSES.items()
        for name in (spdx_id, f"{spdx_id}-only", f"{spdx_id}-or-later", *aliases)
    )
    templates = [
        "SPDX-License-Identifier: {}",
        "License: {}",
        *map(" ".join, product(*_NOTICE_PARTS)),
    ]
    schema = "license string, terms string, text string"
    notices = create_literal_df(spark, name_rows, schema).withColumn(
        "form", F.explode(F.lit(templates))
    )
    notices = notices.withColumn("text", F.replace("form", F.lit("{}"), "text")).drop(
        "form"
    )
    return create_literal_df(spark, rows, schema).unionByName(notices)


def read_licenses(
    spark: SparkSession, directory: str, terms: str = "unreviewed"
) -> DataFrame:
    """Read additional licences from `directory`, one per file, named `<identifier>[.txt]`."""
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "").alias("license")
    files = spark.read.text(directory, wholetext=True)
    return files.select(
        license_id, F.lit(terms).alias("terms"), F.col("value").alias("text")
    )


def _build_lookup_table(license_texts: DataFrame) -> DataFrame:
    """Map each digest `key` to `license` and `strictness`, and each prefix `key` to `length`."""
    wording = F.col("wording")
    strictness = F.nullifzero(F.array_position(F.lit(list(TERMS)), F.col("terms")))
    digests = license_texts.where(wording != "").select(
        _hash_wording(wording).alias("key"),
        "license",
        F.coalesce(strictness, F.lit(len(TERMS))).alias("strictness"),
    )
    prefixes = license_texts.where(F.length(wording) > _MAX_NOTICE_LENGTH).select(
        _unwrap_lines(F.regexp_extract(wording, _PREFIX_PATTERN, 1)).alias("key"),
        F.length(wording).alias("length"),
    )
    return union_all([digests, prefixes]).distinct()


def _build_prefix_filter(license_texts: DataFrame) -> Callable[[Column], Column]:
    """Build a predicate that rejects canonical text whose three-letter prefix matches no licence.

    Prefixes that could include part of an optional word always pass. Fewer than 25**3 prefixes
    are possible, which bounds the result collected to the driver.
    """

    def extract_prefix(text: Column) -> Column:
        return F.regexp_extract(F.substring(text, 1, 3), "(?!all)[a-uw-z]{3}", 0)

    prefixes = (
        license_texts.select(extract_prefix(F.col("wording")))
        .dropna()
        .distinct()
        .collect()
    )
    return lambda segment: extract_prefix(segment).isin(
        "", *(row[0] for row in prefixes)
    )


def _extract_short_spans(
    lines: Column, is_candidate: Callable[[Column], Column]
) -> Column:
    """Extract spans of two or more complete lines that could be a line-wrapped notice."""

    def get_leading_spans(span: Column) -> Column:
        sizes = F.sequence(F.lit(2), F.size(F.split(span, "\n")))
        return F.transform(
            sizes, lambda n: F.call_function("substring_index", span, F.lit("\n"), n)
        )

    longest_spans = F.regexp_extract_all(lines, F.lit(_SHORT_SPAN_PATTERN))
    candidates = F.filter(
        longest_spans, lambda span: span.contains("\n") & is_candidate(span)
    )
    return F.flatten(F.transform(candidates, get_leading_spans))


def _build_lookup_keys(documents: DataFrame, license_texts: DataFrame) -> DataFrame:
    """Build each document's join keys, indexed by `place`: the full-text digest at 0, the prefixes
    at their line numbers, then the digests of its paragraphs, lines and short spans. Segments
    rejected by the prefix filter get an empty key."""
    canonical = F.col("canonical")
    condensed = F.col("condensed")
    segment = F.col("unit")
    is_candidate = _build_prefix_filter(license_texts)
    parts = F.concat(F.split(canonical, "\n\n"), F.split(canonical, "\n"))
    spans = _extract_short_spans(condensed, is_candidate)
    segments = F.concat(
        F.array("wording"), "openings", F.array_remove(parts, canonical), spans
    )
    key = (
        F.when(F.col("place") == 0, _hash_wording(segment))
        .when(F.col("place") <= F.col("n_lines"), _unwrap_lines(segment))
        .when(is_candidate(segment), _hash_wording(_normalise_wording(segment)))
    )
    return (
        documents.select(
            "doc_id", _canonicalise_lines(text_or_empty()).alias("canonical")
        )
        .withColumn("condensed", _condense_lines(canonical))
        .withColumn("wording", _strip_rights_reserved(condensed))
        .withColumn("openings", F.regexp_extract_all("wording", F.lit(_PREFIX_PATTERN)))
        .withColumn("n_lines", F.size("openings"))
        .select(
            "doc_id", "n_lines", F.posexplode_outer(segments).alias("place", "unit")
        )
        # A nullable key would be evaluated twice: for the inferred null filter and for the join.
        .select("doc_id", "place", F.coalesce(key, F.lit("")).alias("key"))
    )


def _build_passage_keys(documents: DataFrame, prefix_hits: DataFrame) -> DataFrame:
    """Hash each span of complete lines that starts at line `place` and has `length` characters."""

    def hash_passage(hit: Column) -> Column:
        start_line, length = hit["place"], hit["length"]
        remainder = F.array_join(F.slice("lines", start_line, length), "\n")
        ends_at_line_boundary = F.substring(remainder, length + 1, 1).isin("", "\n")
        return F.when(ends_at_line_boundary, _hash_wording(F.left(remainder, length)))

    starts = F.collect_list(F.struct("place", "length")).alias("starts")
    lines = F.split(
        _normalise_wording(_canonicalise_lines(text_or_empty())), "\n"
    ).alias("lines")
    return (
        filter_by_ids(documents, prefix_hits)
        .select("doc_id", lines)
        .join(prefix_hits.groupBy("doc_id").agg(starts), "doc_id")
        .select(
            "doc_id", F.explode_outer(F.transform("starts", hash_passage)).alias("key")
        )
    )


def scan_licenses(documents: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Return each document's sorted `licenses`, effective `terms` and `is_license_text` flag.

    The full text is looked up, and `is_license_text` is true if it matches. Each paragraph, line
    and candidate span of lines is also looked up, which detects line-wrapped notices and licence
    headers in source files. Unmatched documents, including null or empty texts, have no licences
    and null terms. Rows that share a `doc_id` count once.
    """
    spark = documents.sparkSession
    documents = assign_doc_ids(documents)
    known = known_licenses(spark) if known is None else known
    wording = _normalise_wording(_canonicalise_lines(F.col("text"))).alias("wording")
    with interim_steps(spark) as materialise:
        license_texts = materialise(known.select("license", "terms", wording))
        lookup = materialise(_build_lookup_table(license_texts))
        if lookup.count() <= MAX_BROADCAST_LICENSES:
            lookup = F.broadcast(lookup)
        hits = materialise(
            _build_lookup_keys(documents, license_texts).join(lookup, "key").drop("key")
        )
        passages = _build_passage_keys(
            documents, hits.where("length IS NOT NULL")
        ).join(lookup, "key")
        grouped = (
            union_all([hits, passages]).where("license IS NOT NULL").groupBy("doc_id")
        )
        matches = grouped.agg(
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.max("strictness").cast("int").alias("strictness"),
            F.min("place").alias("place"),
        )
        scanned = documents.select("doc_id").join(
            stored(matches, "licenses"), "doc_id", "left"
        )
    return scanned.select(
        "doc_id",
        F.coalesce("licenses", F.array()).alias("licenses"),
        F.get(F.lit(list(TERMS)), F.col("strictness") - 1).alias("terms"),
        F.col("place").eqNullSafe(0).alias("is_license_text"),
    )
