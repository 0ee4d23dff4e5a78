"""Detect the licence of every file in a directory tree, using only DataFrame operations.

Headers and licence files are matched to templates by the cosine similarity of sparse TF-IDF vectors, computed with a
join on terms. A file that declares no licence inherits from the licence file in its nearest ancestor folder.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duecast.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from duecast.operators.joins import join_dimension
from duecast.sources.metadata import create_small_df
from duecast.sources.scratch import checkpoint_df, staging

UNRECOGNISED = "NOASSERTION"

# Keywords that mark a passage as licence-related, and common licence file names.
LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]e|copyright|rights reserved|permission|redistribut|public domain|creative commons"
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying|copyright)(-[\w.-]+)?(\.(txt|md|rst|lesser))?$"
)
# Phrases that indicate a file declares its own licence terms, whether or not they match a template.
NOTICE_PATTERN = (
    r"(?i)spdx-license-identifier:|all rights reserved|proprietary and confidential"
    r"| under\b(?:(?<=licen[cs]ed under)|(?<=(?:released|distributed) under)[^\n]{0,80}licen[cs]e)"
)

_SPDX_TAG_PATTERN = r"(?i)spdx-license-identifier:([^\n]*)"
_VERSION_PATTERN = (
    r"(?i)(?:version\s+|v\.?\s?|[a-z]-|\s(?=\d\.\d))(\d(?:\.\d)?)(?!\.?\d)"
)
_PARAGRAPH_END_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"
_SENTENCE_END_PATTERN = r"\n|(?<=[.!?])\s(?=\D)"
_TERM_PATTERN = r"\p{L}+|\d+(\.\d+)?"
_MAX_LISTED_TERMS = 100_000
# Similarities are rounded to six decimal places.
_ROUNDING_TOLERANCE = 1e-6

Test = Callable[[Column], Column]


def load_standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates, plus an SPDX tag for each licence, as `license` and `text` columns."""
    rows = [
        (name, text)
        for name, texts in TEMPLATES.items()
        for text in (*texts, f"SPDX-License-Identifier: {name}")
    ]
    return create_small_df(spark, rows, "license string, text string")


def _tokenize(text: Column) -> Column:
    """Split a text into lowercase words and version numbers."""
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(_TERM_PATTERN), 0)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _select_prefilter_terms(index: DataFrame, min_similarity: float) -> list[str]:
    """Select terms such that a passage must contain at least one of them to match a template.

    Without these terms, too little of a template's norm remains to reach `min_similarity`, so any such selection has
    no false negatives. Long terms are selected first because they are the rarest in other text.
    """
    longest_first = Window.partitionBy("template").orderBy(
        F.length("term").desc(), "term"
    )
    remaining_squared_norm = F.sum(F.col("weight") ** 2).over(
        longest_first.rowsBetween(0, Window.unboundedFollowing)
    )
    postings = index.select("term", F.inline("postings")).withColumn(
        "rest", remaining_squared_norm
    )
    selected_terms = (
        postings.filter(F.sqrt("rest") >= min_similarity - _ROUNDING_TOLERANCE)
        .select("term")
        .distinct()
    )
    return sorted(term for (term,) in selected_terms.collect())


def _build_prefilters(
    index: DataFrame, n_licenses: int, min_similarity: float
) -> tuple[Test, Test]:
    """Build two prefilters with no false negatives at `min_similarity`: a cheap one for texts, and one for passages.

    The first checks for a term from `_select_prefilter_terms`. The second also checks an upper bound on the cosine
    similarity: the fraction of the passage's norm that lies on template terms. That fraction is largest when those
    terms all have the maximum IDF and equal frequency, and every other term occurs once. If the vocabulary exceeds
    `_MAX_LISTED_TERMS`, both prefilters accept everything.
    """
    term_rows = index.select("term").take(_MAX_LISTED_TERMS + 1)
    if len(term_rows) > _MAX_LISTED_TERMS:
        return lambda _: F.lit(True), lambda _: F.lit(True)
    vocabulary = [term for (term,) in term_rows]
    prefilter_terms = _select_prefilter_terms(index, min_similarity)

    def has_prefilter_term(terms: Column) -> Column:
        return F.exists(terms, lambda term: term.isin(prefilter_terms))

    def max_norm_fraction(terms: Column, known_terms: Column) -> Column:
        n_known = F.size(F.array_distinct(known_terms))
        weight = (1 + F.log(F.try_divide(F.size(known_terms), n_known))) * _idf(
            F.lit(1), n_licenses
        )
        unknown_squared_norm = (F.size(F.array_distinct(terms)) - n_known) * _idf(
            F.lit(0), n_licenses
        ) ** 2
        return (1 + F.try_divide(unknown_squared_norm, n_known * weight**2)) ** -0.5

    def similarity_upper_bound(terms: Column) -> Column:
        return _bind_once(
            F.filter(terms, lambda term: term.isin(vocabulary)),
            lambda known: max_norm_fraction(terms, known),
        )

    def is_candidate(terms: Column) -> Column:
        return has_prefilter_term(terms) & (
            similarity_upper_bound(terms) >= min_similarity - _ROUNDING_TOLERANCE
        )

    return lambda text: has_prefilter_term(_tokenize(text)), lambda passage: _bind_once(
        _tokenize(passage), is_candidate
    )


def _extract_candidate_passages(
    text: Column, is_license_file: Column, passage_filter: Test
) -> Column:
    """Extract the passages that may declare a licence, from anywhere in a text.

    Candidates are the sentences and paragraphs that pass `passage_filter`. Because a notice may span several
    paragraphs, two combined passages are added: the passing paragraphs joined together, and the paragraphs with a
    licence keyword joined together (or the full text, for a licence file).
    """
    paragraphs = F.split(text, _PARAGRAPH_END_PATTERN)
    keyword_text = F.array_join(
        F.filter(paragraphs, lambda part: part.rlike(LICENSE_KEYWORD_PATTERN)), "\n"
    )
    license_text = F.when(is_license_file, text).otherwise(keyword_text)
    candidates = _bind_once(
        F.filter(paragraphs, passage_filter),
        lambda parts: F.array_append(parts, F.array_join(parts, "\n")),
    )
    passages = F.concat(
        F.filter(F.split(text, _SENTENCE_END_PATTERN), passage_filter),
        candidates,
        F.array(license_text),
    )
    return F.array_remove(F.array_distinct(passages), "")


def _compute_term_frequencies(df: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency, 1 + log(count), of each term in `text`, grouped by `keys`."""
    term_counts = (
        df.select(*keys, F.explode(_tokenize(F.col("text"))).alias("term"))
        .groupBy(*keys, "term")
        .count()
    )
    return term_counts.select(*keys, "term", (1 + F.log("count")).alias("frequency"))


def _deterministic_sum(values: Column) -> Column:
    """Sum in fixed-point arithmetic, so that the result doesn't depend on row order."""
    return F.sum(F.round(values * 1e9).cast("bigint")) / 1e9


def _idf(doc_frequency: Column, n_licenses: int) -> Column:
    """Compute a term's smoothed inverse document frequency, treating each licence as one document."""
    return 1 + F.log((1 + n_licenses) / (1 + doc_frequency))


def _build_inverted_index(templates: DataFrame, n_licenses: int) -> DataFrame:
    """Build one row per term, with its IDF (`rarity`) and its weights in the templates' unit vectors (`postings`)."""
    doc_frequency = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    norm = F.sqrt(_deterministic_sum(F.col("weight") ** 2))
    weights = (
        _compute_term_frequencies(
            templates.withColumn("wording", F.xxhash64("text")), "license", "wording"
        )
        .withColumn("rarity", _idf(doc_frequency, n_licenses))
        .withColumn("weight", F.expr("frequency * rarity"))
    )
    posting = F.expr(
        "struct(struct(license, wording, norm, n_terms) AS template, weight / norm AS weight)"
    )
    return checkpoint_df(
        weights.groupBy("license", "wording")
        .agg(
            norm.alias("norm"),
            F.collect_list(F.struct("term", "rarity", "weight")).alias("terms"),
        )
        .select(
            "license",
            "wording",
            "norm",
            F.size("terms").alias("n_terms"),
            F.inline("terms"),
        )
        .groupBy("term", "rarity")
        .agg(F.collect_list(posting).alias("postings"))
    )


def _index_templates(templates: DataFrame) -> tuple[DataFrame, int]:
    """Return the inverted index of the deduplicated templates and the number of distinct licences."""
    templates = templates.select("license", "text").dropna().distinct()
    n_licenses = templates.select("license").distinct().count()
    return _build_inverted_index(templates, n_licenses), n_licenses


def _extract_declarations(text: Column) -> Column:
    """Extract the licence `versions` that a passage names and the identifiers in its SPDX `tag`."""
    versions = F.regexp_extract_all(text, F.lit(_VERSION_PATTERN), 1).cast(
        "array<double>"
    )
    tag = F.regexp_replace(
        F.lower(F.regexp_extract(text, _SPDX_TAG_PATTERN, 1)), "-only|-or-later", ""
    )
    identifiers = F.regexp_extract_all(tag, F.lit(r"[\w-]+(?:\.\w[\w-]*)*+"), 0)
    return F.struct(
        F.array_distinct(versions).alias("versions"), identifiers.alias("tag")
    )


def _matches_declarations(declared: Column, license: Column) -> Column:
    """Check that a licence is consistent with a passage's declared versions and SPDX tag.

    Versions of a licence may differ in a single term, which barely affects the cosine similarity.
    """
    version = F.regexp_extract(license, r"-(\d\.\d)$", 1).try_cast("double")
    version_matches = (
        version.isNull()
        | (F.size(declared["versions"]) == 0)
        | F.array_contains(declared["versions"], version)
    )
    return version_matches & (
        (F.size(declared["tag"]) == 0)
        | F.array_contains(declared["tag"], F.lower(license))
    )


def match_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Find the nearest template for each distinct `digest` and `text`.

    Returns `digest`, `license`, `similarity`, `evidence` and `slight`. `similarity` is the cosine similarity, and
    `evidence` is that times the norm of the template's vector. Terms used by fewer licences weigh more, and
    out-of-vocabulary terms weigh most, so unrelated words lower a passage's similarity to every template.
    `slight` flags a match based on a single term of a multi-term template. A passage that names versions or has an
    SPDX tag never matches a licence with a different version or identifier.
    """
    return _find_nearest_templates(passages, *_index_templates(templates))


def _find_nearest_templates(
    passages: DataFrame, index: DataFrame, n_licenses: int
) -> DataFrame:
    terms = join_dimension(_compute_term_frequencies(passages, "digest"), index, "term")
    weight = F.col("frequency") * F.coalesce("rarity", _idf(F.lit(0), n_licenses))
    # A null posting pairs a term with itself, so one aggregation gives both the dot products and the passage's norm.
    dot_product = _deterministic_sum(F.expr("own * coalesce(posting.weight, own)"))
    dot_products = (
        terms.select(
            "digest",
            weight.alias("own"),
            F.explode_outer(F.array_append("postings", None)).alias("posting"),
        )
        .groupBy("digest", "posting.template")
        .agg(dot_product.alias("product"), F.count("*").alias("n_shared"))
    )
    candidates = dot_products.join(
        passages.select("digest", _extract_declarations(F.col("text")).alias("claims")),
        "digest",
    )
    is_eligible = (
        _matches_declarations(F.col("claims"), F.col("template.license"))
        & F.col("template").isNotNull()
    )
    nearest = candidates.groupBy("digest").agg(
        F.max(F.when(is_eligible, F.struct("product", "template", "n_shared"))).alias(
            "best"
        ),
        F.expr("sqrt(max(product) FILTER (WHERE template IS NULL)) AS norm"),
    )
    similarity = F.round(F.expr("least(best.product / norm, 1)"), 6)
    return nearest.filter("best IS NOT NULL").select(
        "digest",
        "best.template.license",
        similarity.alias("similarity"),
        (similarity * F.col("best.template.norm")).alias("evidence"),
        F.expr("best.n_shared = 1 AND best.template.n_terms > 1 AS slight"),
    )


def _license_match_struct(
    license: Column, similarity: Column, evidence: Column
) -> Column:
    """Build a match struct whose fields are ordered so that `max` selects the best match."""
    grants_rights = ~license.isin(ALL_RIGHTS_RESERVED, UNRECOGNISED)
    fields = {
        "grants": grants_rights,
        "evidence": evidence,
        "similarity": similarity,
        "license": license,
    }
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _unrecognised_match() -> Column:
    return _license_match_struct(F.lit(UNRECOGNISED), F.lit(0.0), F.lit(0.0))


def _detect_declared_licenses(
    files: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return one row per `id` and `path`, with the licence that the file itself declares in `own` (null if none)."""
    index, n_licenses = _index_templates(templates)
    (text_filter, passage_filter), text = _build_prefilters(
        index, n_licenses, min_similarity
    ), F.col("text")
    candidates = F.when(
        text_filter(text),
        _extract_candidate_passages(text, F.col("governs"), passage_filter),
    )
    scanned = files.select(
        "id",
        "path",
        "governs",
        text.rlike(NOTICE_PATTERN).alias("notice"),
        candidates.alias("passages"),
    )
    passages = scanned.select(
        "id", "path", "governs", "notice", F.explode_outer("passages").alias("text")
    )
    with staging(
        passages.withColumn(
            "digest", F.when(F.col("text").isNotNull(), F.xxhash64("text"))
        )
    ) as passages:
        unique_passages = (
            passages.select("digest", "text").dropna().dropDuplicates(["digest"])
        )
        matches = _find_nearest_templates(unique_passages, index, n_licenses).filter(
            F.col("similarity") >= min_similarity
        )
        license_match = _license_match_struct(
            F.col("license"), F.col("similarity"), F.col("evidence")
        )
        matches = checkpoint_df(
            matches.select("digest", "slight", license_match.alias("own"))
        )
        is_license_related = F.col("governs") | F.col("text").rlike(
            LICENSE_KEYWORD_PATTERN
        )
        matched = join_dimension(
            passages.withColumn("on_topic", is_license_related).drop("text"),
            matches,
            "digest",
        )
        best_match = F.expr("max(own) FILTER (WHERE on_topic OR NOT slight)")
        license_match = F.coalesce(
            best_match, F.when(F.bool_or("notice"), _unrecognised_match())
        )
        return checkpoint_df(
            matched.groupBy("id", "path", "governs").agg(license_match.alias("own"))
        )


def _resolve_inherited_licenses(declared: DataFrame) -> DataFrame:
    """For each `folder` with a licence file in or above it, return the nearest one's match and path in `above`."""
    folder_licenses = checkpoint_df(
        declared.filter("governs")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(
            F.max(
                F.struct(F.coalesce("own", _unrecognised_match()).alias("own"), "path")
            ).alias("above")
        )
    )
    segments = F.split("folder", "/")
    ancestors = F.transform(
        segments,
        lambda _, depth: F.array_join(
            F.array_append(F.slice(segments, 1, depth), ""), "/"
        ),
    )
    folder_ancestors = (
        declared.select("folder")
        .distinct()
        .select("folder", F.explode(ancestors).alias("ancestor"))
    )
    licensed_ancestors = join_dimension(
        folder_ancestors, folder_licenses, "ancestor"
    ).filter("above IS NOT NULL")
    return checkpoint_df(
        licensed_ancestors.groupBy("folder").agg(
            F.max_by("above", F.length("ancestor")).alias("above")
        )
    )


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    *,
    min_similarity: float = 0.7,
    key: str = "doc_id",
    path: str = "path",
    text: str = "text",
) -> DataFrame:
    """Return one row per file: `key`, `path`, `license`, `similarity`, `origin` and `stated_in` (the declaring path).

    `origin` is `header` or `license_file` if the file declares its own licence, `inherited` if a licence file above it
    does, and otherwise `none`, with null results. `templates` has `license` and `text` columns. When several passages
    match, any licence takes precedence over "All rights reserved", then the highest evidence wins, and ties go to the
    name that sorts last. An unmatched licence file gives `NOASSERTION` and overrides licence files further up. Any
    other unmatched file that contains `NOTICE_PATTERN` gives `NOASSERTION` for itself only. A match on one word of a
    longer template, such as the German "mit", counts only in a licence file or in a passage with a licence keyword.

    A null or empty text declares no licence, and a null path inherits none. Rows with the same key and path, including
    nulls, are treated as one file. Other columns are ignored, and empty input returns no rows.
    """
    templates = (
        load_standard_templates(files.sparkSession) if templates is None else templates
    )
    files = files.select(
        F.col(key), F.col(path).cast("string"), F.col(text).cast("string")
    ).toDF("id", "path", "text")
    files = files.withColumn(
        "governs", F.coalesce(F.col("path").rlike(LICENSE_FILE_PATTERN), F.lit(False))
    )
    declared = _detect_declared_licenses(files, templates, min_similarity).withColumn(
        "folder", F.regexp_extract("path", "(?s)^.*/", 0)
    )
    origin_sql = """CASE WHEN own IS NOT NULL THEN if(governs, 'license_file', 'header')
        WHEN above.path = path THEN 'license_file' WHEN above IS NOT NULL THEN 'inherited' ELSE 'none' END"""
    return join_dimension(
        declared, _resolve_inherited_licenses(declared), "folder"
    ).select(
        F.col("id").alias(key),
        "path",
        F.expr("coalesce(own, above.own).license AS license"),
        F.expr("coalesce(own, above.own).similarity AS similarity"),
        F.expr(origin_sql).alias("origin"),
        F.expr("if(own IS NULL, above.path, path) AS stated_in"),
    )
