"""Detect each file's licence from its own notices, falling back to the nearest licence file up the directory tree.

Notices are matched to templates by cosine similarity of sparse TF-IDF vectors of word unigrams and bigrams. Only Spark
built-in functions and joins are used, so no Python runs on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    flatten,
    greatest,
    lit,
    log,
    lower,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from emberline.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES, UNKNOWN
from emberline.operators.joins import join_lookup, salted_join
from emberline.operators.rows import dedup_by_key
from emberline.plans.lineage import materialise_as_parquet
from emberline.sources.constants import create_dataframe

MIN_SIMILARITY = 0.6
_LICENCE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.\d+)?)?(\.(txt|md|rst|lesser|lib))?$"
_LEGAL_WORDS = r"(?i)licen[cs]|copyright|rights reserved|public domain|permission|redistribut|\bcc(0| by|-by)"
_HEADER_COMMENT = r"(?s)\A(?:\s*+(?:/\*.*?\*/|<!--.*?-->|(?:#|//|--|;|%)[^\n]*+))++"
_SENTENCE_END = r"\.\s|\n"
_BLANK_LINE = r"\n[ \t\r]*+\n"


def _extract_notices(text: Column, is_licence_file: Column) -> Column:
    """Extract the header comment and sentences that have a legal keyword, plus a licence file's full text and title."""
    parts = array_append(
        split(text, _SENTENCE_END), regexp_extract(text, _HEADER_COMMENT, 0)
    )
    keyword_matches = when(
        text.rlike(_LEGAL_WORDS), F.filter(parts, lambda part: part.rlike(_LEGAL_WORDS))
    )
    text_and_title = when(is_licence_file, array(text, split(text, _BLANK_LINE, 2)[0]))
    return array_distinct(
        flatten(array_compact(array(keyword_matches, text_and_title)))
    )


def _term_frequencies(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the log-scaled term frequency ``tf`` of each unigram and bigram.

    Versions such as "3.0" are normalized to "3", and "licence" to "license".
    """
    normalized = regexp_replace(
        replace(lower("text"), lit("licenc"), lit("licens")), r"(?<=\d)\.0\b", ""
    )
    words = texts.select(
        *keys,
        regexp_extract_all(normalized, lit(r"\p{L}+|\d+(?:\.\d+)?"), 0).alias("words")
    )
    next_words = F.slice("words", 2, greatest(size("words"), lit(1)))
    bigrams = zip_with(
        "words", next_words, lambda word, next_word: concat(word, lit(" "), next_word)
    )
    terms = words.select(
        *keys, explode(concat("words", array_compact(bigrams))).alias("term")
    )
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _match_templates(
    notices: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best-matching template's ``licence`` and ``similarity`` for each distinct (``notice``, ``text``)."""
    template_rows = [
        (template_id, *template) for template_id, template in enumerate(templates)
    ]
    # The templates are an in-memory list. Use a single partition to compute their weights without a shuffle.
    templates_df = create_dataframe(
        template_rows, "template int, licence string, text string"
    ).coalesce(1)
    template_terms = _term_frequencies(templates_df, ["template", "licence"])
    doc_freq = template_terms.groupBy("term").agg(
        count_distinct("licence").alias("licences")
    )
    # Out-of-vocabulary terms get the same IDF as terms used by a single licence.
    num_licences = len({licence for licence, _ in templates})
    tfidf = col("tf") * (
        1 + log((1 + num_licences) / (1 + coalesce("licences", lit(1))))
    )
    normalized_tfidf = tfidf / sqrt(
        F.sum(tfidf * tfidf).over(Window.partitionBy("template"))
    )
    vectors = template_terms.join(doc_freq, "term").select(
        "term", "licences", "template", "licence", normalized_tfidf.alias("unit")
    )
    vectors = materialise_as_parquet(vectors, "licence-templates")

    # All aggregations below reuse one shuffle by notice. Only the templates, already in driver memory, are broadcast.
    terms = _term_frequencies(notices.dropDuplicates(["notice"]), ["notice"])
    terms = terms.join(
        broadcast(vectors.select("term", "licences").distinct()), "term", "left"
    )
    norm = sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy("notice")))
    terms = terms.select("notice", "term", (tfidf / norm).alias("own"))
    grouped = terms.join(broadcast(vectors), "term").groupBy(
        "notice", "template", "licence"
    )
    similarities = grouped.agg(
        F.round(F.sum(col("own") * col("unit")), 9).alias("similarity")
    )
    matches = similarities.filter(col("similarity") >= min_similarity)
    return dedup_by_key(matches, ["notice"], _licence_sort_order()).select(
        "notice", "licence", "similarity"
    )


def _detect_declared_licences(
    scanned: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best match among the ``notices`` of each ``row``. Notices repeated across files are scored once."""
    notices = scanned.select("row", explode("notices").alias("text"))
    notices = notices.withColumn("notice", unhex(sha2("text", 256)))
    matches = materialise_as_parquet(
        _match_templates(notices.drop("row"), templates, min_similarity),
        "notice-matches",
    )
    row_matches = join_lookup(
        notices.drop("text"), matches, "notice", spread_by=["row"]
    ).dropna(subset="licence")
    return dedup_by_key(row_matches.drop("notice"), ["row"], _licence_sort_order())


def _licence_sort_order() -> list[Column]:
    """Sort named licences before "All rights reserved", which often accompanies one, then by descending similarity."""
    return [
        col("licence") == UNKNOWN,
        col("licence") == ALL_RIGHTS_RESERVED,
        desc("similarity"),
        col("licence"),
    ]


def _resolve_inherited_licences(files: DataFrame) -> DataFrame:
    """Map each folder (``heir``) to the nearest licence file (``grant``) in it or an ancestor, if there is one."""
    folder_licences = dedup_by_key(
        files.filter("is_licence_file"), ["folder"], [*_licence_sort_order(), "path"]
    )
    folder_licences = folder_licences.select(
        col("folder").alias("granting"),
        struct("licence", "similarity", "path").alias("grant"),
    )
    folders = (
        files.select(col("folder").alias("heir"))
        .dropna()
        .distinct()
        .withColumn("steps", split("heir", "/"))
    )
    ancestors = transform(
        "steps", lambda _, depth: array_join(F.slice("steps", 1, depth + 1), "/")
    )
    folder_ancestors = folders.select(
        "heir", posexplode(ancestors).alias("depth", "ancestor")
    )
    ancestor_licences = salted_join(
        folder_ancestors, folder_licences, "ancestor", "granting", spread_by=["heir"]
    )
    return ancestor_licences.groupBy("heir").agg(
        max_by("grant", "depth").alias("grant")
    )


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
    id_column: str = "doc_id",
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``path``, ``licence``, ``similarity``, ``basis`` and ``licence_path`` (the declaring file).

    ``templates`` are (licence, text) pairs. The full text of each file is searched for notices. ``basis`` is
    ``licence_file`` for a file named like LICENSE or COPYING, ``notice`` for any other file with its own match,
    ``inherited``, or ``none``, in which case the other result columns are null. An unmatched licence file propagates
    NOASSERTION, so unknown terms are not mistaken for an ancestor's licence. Ties are broken by licence, then path, in
    ascending order.

    Null or empty text has no notices. A null path neither inherits nor propagates a licence. Duplicate rows and rows
    with null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    path = col(path_column)
    is_licence_file = coalesce(path.rlike(_LICENCE_FILE), lit(False))
    normalized_path = regexp_replace(concat(lit("/"), path), r"/(?:\.?/)++", "/")
    scanned = files.select(
        monotonically_increasing_id().alias("row"),
        col(id_column).alias("id"),
        path.alias("path"),
        regexp_replace(normalized_path, r"/[^/]*+\z", "").alias("folder"),
        is_licence_file.alias("is_licence_file"),
        _extract_notices(coalesce(text_column, lit("")), is_licence_file).alias(
            "notices"
        ),
    )
    scanned = materialise_as_parquet(scanned, "notices")
    matched = scanned.drop("notices").join(
        _detect_declared_licences(scanned, templates, min_similarity), "row", "left"
    )
    fallback_licence = when(col("is_licence_file"), lit(UNKNOWN))
    matched = materialise_as_parquet(
        matched.withColumn("licence", coalesce("licence", fallback_licence)), "licences"
    )

    joined = salted_join(
        matched,
        _resolve_inherited_licences(matched),
        "folder",
        "heir",
        "left",
        spread_by=["row"],
    )
    has_own_licence = col("licence").isNotNull()
    source = when(has_own_licence, struct("licence", "similarity", "path")).otherwise(
        col("grant")
    )
    basis = when(col("is_licence_file"), "licence_file").when(has_own_licence, "notice")
    return joined.select(
        col("id").alias(id_column),
        "path",
        source["licence"].alias("licence"),
        source["similarity"].alias("similarity"),
        basis.when(col("grant").isNotNull(), "inherited")
        .otherwise("none")
        .alias("basis"),
        source["path"].alias("licence_path"),
    )
