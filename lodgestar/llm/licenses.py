"""License detection for a file tree, using only built-in DataFrame functions.

A file's candidate headers are the sentences, paragraphs and paragraph runs that contain legal keywords,
anywhere in the file; the full text of a license file is also a candidate. Each distinct header is compared
with the templates by cosine similarity of sparse TF-IDF vectors. A file that declares no license inherits
one from the nearest ancestor folder whose license file does.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.llm.corpus import doc_id, text_or_empty
from lodgestar.llm.jobs import scratch_space
from lodgestar.llm.license_templates import ALL_RIGHTS_RESERVED, load_builtin_templates
from lodgestar.operators.joins import salted_join
from lodgestar.operators.sizes import broadcast_catalog
from lodgestar.session import spool

MIN_COSINE = 0.75
LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights\W+reserved|warrant|public\W+domain|cc\W+by\b|cc0"
)
LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying|copyright)([-_][\w.-]*|\.(txt|md|rst|lesser))?$"
)
# Delimiters for paragraphs, multi-line sentences and single-line sentences.
PASSAGE_DELIMITERS = (r"\n[ \t\r]*\n", r"\.\s", r"\n|\. ")
# Not every clause has a legal keyword, so runs allow gaps of zero, one or any number of other paragraphs.
RUN_GAPS = (0, 1, math.inf)
# A word or a version number; a trailing ".0" is dropped so that "2.0" equals "2".
TERM_PATTERN = r"(\p{L}[\p{L}\d]*+|\d++(?:\.[1-9]\d*+)?)(?:\.0\b)?"
COSINE_DIGITS = 9


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Detect the license of each file, given its ``doc_id``, ``path`` and ``text``.

    Returns ``doc_id``, ``path``, ``own_license``, ``license``, ``score`` and ``stated_in`` for each row.
    ``license`` is the file's own license, falling back to the inherited one, ``score`` is its cosine
    similarity, and ``stated_in`` is the path of the declaring file; all are null if no license is found.
    ``templates`` may have any number of ``text`` rows per ``license``. The highest similarity wins, with
    ties broken by license name and then path. A bare "all rights reserved" notice, which many open licenses
    include, ranks below any license declared in the same file or folder.

    A null or empty text declares no license, and a null path is excluded from inheritance in both
    directions. Empty and "." path segments are ignored. Null and duplicate ids or paths pass through.
    """
    spark = files.sparkSession
    with scratch_space(spark) as materialize:
        file_headers = spool(_with_headers(files))
        headers = file_headers.select("statement", F.explode("headers").alias("text"))
        headers = headers.withColumn("header", _digest(F.col("text")))
        distinct_headers = headers.groupBy("header").agg(F.first("text").alias("text"))
        license_templates = (
            load_builtin_templates(spark) if templates is None else templates
        )
        matches = spool(
            _match_templates(distinct_headers, license_templates, min_cosine)
        )
        statement_headers = spool(headers.select("statement", "header").distinct())
        statement_matches = salted_join(
            statement_headers, matches, "header", spread_by="statement"
        )
        statement_matches = spool(
            statement_matches.groupBy("statement").agg(F.min("match").alias("match"))
        )

        own_match = F.when(
            F.col("match").isNotNull(), F.col("match").withField("path", F.col("path"))
        )
        scanned = salted_join(
            file_headers.drop("headers"),
            statement_matches,
            "statement",
            "left",
            spread_by=F.struct("doc_id", "path"),
        )
        scanned = materialize(
            scanned.select(
                "doc_id", "path", "folder", "is_license_file", own_match.alias("own")
            )
        )
        inherited = materialize(_resolve_inherited_licenses(scanned))

    effective_match = F.coalesce("own", "inherited")
    return salted_join(
        scanned, inherited, "folder", "left", spread_by=F.struct("doc_id", "path")
    ).select(
        "doc_id",
        "path",
        F.col("own.license").alias("own_license"),
        effective_match["license"].alias("license"),
        (-effective_match["negative_cosine"]).alias("score"),
        effective_match["path"].alias("stated_in"),
    )


def _with_headers(files: DataFrame) -> DataFrame:
    """Extract each file's ``folder`` and ``headers``; files with identical headers share a ``statement`` hash."""
    path = F.col("path").cast("string")
    text = F.col("text")
    segments = F.col("segments")
    split_path = F.array_remove(F.array_remove(F.split(path, "/"), ""), ".")
    df = files.select(
        doc_id(), path.alias("path"), split_path.alias("segments"), text_or_empty()
    )
    paragraphs = F.col("paragraphs")
    df = df.withColumn(
        "paragraphs",
        F.when(text.rlike(LEGAL_KEYWORD_PATTERN), F.split(text, PASSAGE_DELIMITERS[0])),
    )
    positions = F.transform(
        paragraphs,
        lambda paragraph, index: F.when(
            paragraph.rlike(LEGAL_KEYWORD_PATTERN), index + 1
        ),
    )
    df = df.withColumn("places", F.array_compact(positions))
    folder = F.array_join(
        F.slice(segments, 1, F.greatest(F.array_size(segments) - 1, F.lit(0))), "/"
    )
    is_license_file = F.coalesce(
        F.try_element_at(segments, F.lit(-1)).rlike(LICENSE_FILE_PATTERN), F.lit(False)
    )
    passages = F.concat(*(F.split(text, delimiter) for delimiter in PASSAGE_DELIMITERS))
    runs = (_legal_paragraph_runs(paragraphs, F.col("places"), gap) for gap in RUN_GAPS)
    legal_passages = F.when(
        paragraphs.isNotNull(),
        F.concat(
            F.filter(passages, lambda passage: passage.rlike(LEGAL_KEYWORD_PATTERN)),
            *runs,
        ),
    )
    full_text = F.when(is_license_file, F.array(text))
    headers = F.array_distinct(
        F.concat(legal_passages.otherwise(F.array()), full_text.otherwise(F.array()))
    )
    new_columns = {
        "folder": folder,
        "is_license_file": is_license_file,
        "headers": headers,
    }
    df = df.withColumns(new_columns).drop("segments", "text", "paragraphs", "places")
    return df.withColumn("statement", _digest(F.to_json("headers")))


def _legal_paragraph_runs(
    paragraphs: Column, positions: Column, max_gap: float
) -> Column:
    """Return the text of each run of two or more legal paragraphs separated by at most ``max_gap`` others.

    ``positions`` holds the 1-based indices of the legal paragraphs. Each run is returned both with and
    without its preceding paragraph, which may be the license preamble.
    """

    def find_boundaries(step: int) -> Column:
        def is_boundary(position: Column, index: Column) -> Column:
            neighbor = F.get(positions, index + step)
            return neighbor.isNull() | (F.abs(neighbor - position) > max_gap + 1)

        return F.filter(positions, is_boundary)

    def extract_run_texts(first: Column, last: Column) -> Column:
        starts = (first, F.greatest(first - 1, F.lit(1)))
        run_texts = (
            F.array_join(F.slice(paragraphs, start, last - start + 1), "\n\n")
            for start in starts
        )
        return F.when(first < last, F.array(*run_texts)).otherwise(F.array())

    return F.flatten(
        F.zip_with(find_boundaries(-1), find_boundaries(1), extract_run_texts)
    )


def _match_templates(
    headers: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best template ``match`` for each ``header`` that reaches ``min_cosine``.

    Better matches sort first. A term's weight is 1 + ln(count) times its IDF across licenses. Terms that
    appear in no template get the maximum IDF and contribute only to the norm of the header vector.
    """
    templates = templates.select("license", "text").dropna().distinct()
    keyed_templates = templates.select(
        F.struct("license", _digest(F.col("text")).alias("wording")).alias("template"),
        "text",
    )
    template_terms = spool(_compute_term_weights(keyed_templates, "template"))
    max_idf = 1 + math.log1p(
        template_terms.select("template.license").distinct().count()
    )
    idf = (max_idf - F.log1p(F.count_distinct("template.license"))).alias("rarity")
    term_idfs = broadcast_catalog(spool(template_terms.groupBy("term").agg(idf)))

    def build_unit_vectors(terms: DataFrame, key: str, output_col: str) -> DataFrame:
        weight = F.col("weight") * F.coalesce("rarity", F.lit(max_idf))
        weighted = terms.join(term_idfs, "term", "left").withColumn("weight", weight)
        l2_norm = f"sqrt(sum(weight * weight) OVER (PARTITION BY {key}))"
        return weighted.selectExpr(key, "term", f"weight / {l2_norm} AS {output_col}")

    template_vectors = broadcast_catalog(
        spool(build_unit_vectors(template_terms, "template", "expected"))
    )
    header_vectors = build_unit_vectors(
        _compute_term_weights(headers, "header"), "header", "observed"
    )
    cosine = F.round(F.sum(F.col("observed") * F.col("expected")), COSINE_DIGITS).alias(
        "cosine"
    )
    candidates = (
        header_vectors.join(template_vectors, "term")
        .groupBy("header", "template")
        .agg(cosine)
        .filter(F.col("cosine") >= min_cosine)
    )
    license_name = F.col("template.license")
    match = F.struct(
        (license_name == ALL_RIGHTS_RESERVED).alias("grants_nothing"),
        F.expr("-cosine AS negative_cosine"),
        license_name,
    )
    return candidates.groupBy("header").agg(F.min(match).alias("match"))


def _compute_term_weights(texts: DataFrame, key: str) -> DataFrame:
    normalized_text = F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens"))
    terms = texts.select(
        key,
        F.explode(F.regexp_extract_all(normalized_text, F.lit(TERM_PATTERN))).alias(
            "term"
        ),
    )
    return terms.groupBy(key, "term").agg((1 + F.log(F.count("*"))).alias("weight"))


def _resolve_inherited_licenses(scanned: DataFrame) -> DataFrame:
    """Return the ``inherited`` license per ``folder``. Only distinct folders are expanded into their ancestors."""
    license_files = scanned.filter("is_license_file AND own IS NOT NULL")
    folder_licenses = license_files.groupBy(F.col("folder").alias("ancestor")).agg(
        F.min("own").alias("bequest")
    )
    segments = F.array_remove(F.split("folder", "/"), "")
    folders = scanned.select("folder").dropna().distinct()
    depths = folders.select(
        "folder", F.explode(F.sequence(F.lit(0), F.array_size(segments))).alias("depth")
    )
    ancestors = spool(
        depths.withColumn(
            "ancestor", F.array_join(F.slice(segments, 1, F.col("depth")), "/")
        )
    )
    ancestor_licenses = salted_join(
        ancestors, spool(folder_licenses), "ancestor", spread_by="folder"
    )
    return ancestor_licenses.groupBy("folder").agg(
        F.max_by("bequest", "depth").alias("inherited")
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))
