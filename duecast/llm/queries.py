"""Predefined queries that run the corpus operators over the full tables of a data lake directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.llm.chat import rotate_perspectives
from duecast.llm.decontamination import find_contamination
from duecast.llm.filter_audit import audit_filters, flag_duplicates, compute_text_stats
from duecast.llm.language import fit_profiles, identify_language
from duecast.llm.licenses import scan_licenses
from duecast.llm.mixing import plan_mix, word_count
from duecast.llm.quality import fit_quality_model, score_quality
from duecast.llm.resampling import importance_resample, fit_importance_model
from duecast.llm.search import quantize, top_k
from duecast.llm.simhash import near_duplicate_groups
from duecast.llm.texts import repartition_small_input
from duecast.llm.tokens import count_tokens
from duecast.llm.toxicity import fit_severity_model, grade_toxicity
from duecast.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    extract_host,
    compute_host_reputations,
    classify_urls,
    extract_path,
)
from duecast.operators.joins import join_dimension, join_group_summary
from duecast.sources.lake import Lake
from duecast.sources.scratch import checkpoint_df

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"

# Failure condition of each audited filter: too short, repetitive, too much uppercase, contains symbols, or duplicate.
AUDITED_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "has_symbol",
    "E": "is_copy",
}

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in `fold`, assigning each to one of `n_folds` folds by the CRC-32 of its id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _read_texts(lake: Lake) -> DataFrame:
    return repartition_small_input(lake["documents"].select("doc_id", "text"))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity from 0 (clean) to 3, using a model fit on binary toxicity labels."""
    lake = Lake(spark, data_dir)
    return grade_toxicity(
        _read_texts(lake),
        fit_severity_model(lake["documents"], lake["labels"], flag_grades=3),
    ).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and count its low-quality lines. One of five folds is held out for evaluation."""
    lake = Lake(spark, data_dir)
    is_held_out = in_fold(0, 5)
    return score_quality(
        _read_texts(lake),
        fit_quality_model(lake["documents"], lake["labels"].filter(~is_held_out)),
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        "predicted",
        F.size("line_scores").alias("n_lines"),
        F.size(F.filter("line_scores", lambda score: score < 0.5)).alias("n_bad_lines"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors by inner product for every 50th embedding, after quantizing to steps of 1/256."""
    embeddings = Lake(spark, data_dir)["embeddings"]
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("embedding")
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words each document contributes to a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    doc_sizes = Lake(spark, data_dir)["documents"].select(
        "doc_id", "source", word_count("text").alias("size")
    )
    mix_plan = plan_mix(checkpoint_df(doc_sizes), SOURCE_WEIGHTS, size=F.col("size"))
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its cluster, linking at Hamming distance 2 or less."""
    return near_duplicate_groups(
        _read_texts(Lake(spark, data_dir)), shingle_words=3, radius=2
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of four folds is held out for evaluation."""
    lake = Lake(spark, data_dir)
    is_held_out = in_fold(2, 4)
    predictions = identify_language(
        _read_texts(lake), fit_profiles(lake["documents"].filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as a training sample for each speaker, with its loss mask."""
    return rotate_perspectives(Lake(spark, data_dir)["conversations"])


def page_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each web page's license from its text, falling back to the nearest license page on the same site."""
    path = F.concat(extract_host("url"), extract_path("url"))
    text = F.regexp_replace("html", "<[^<>]*+>", "\n")
    pages = repartition_small_input(
        Lake(spark, data_dir)["pages"].select("page_id", "url", "html"), "page_id"
    )
    return scan_licenses(pages.withColumns({"path": path, "text": text}), key="page_id")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and how much of it fits within a 2,048-token limit."""
    n_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    )
    counts_df = count_tokens(_read_texts(Lake(spark, data_dir)), TOKENIZER, limit=2048)
    return counts_df.select(
        "doc_id", n_bytes, "n_tokens", "over_limit", "fit_chars", "fit_tokens"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark passages, and list the matching items and spans."""
    lake = Lake(spark, data_dir)
    sorted_matches = F.sort_array(
        F.collect_list(
            F.struct("start", "end", "item_id", "n_windows", "edits", "item_chars")
        )
    )
    leaks = (
        find_contamination(_read_texts(lake), lake["benchmark"])
        .groupBy("doc_id")
        .agg(sorted_matches.alias("leaks"))
    )
    return join_group_summary(
        lake["documents"].select("doc_id"), leaks, ["doc_id"]
    ).selectExpr(
        "doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks, array()) AS leaks",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, good and toxic documents each of five filters removes, per language, in all 120 orderings."""
    lake = Lake(spark, data_dir)
    docs = repartition_small_input(lake["documents"].select("doc_id", "lang", "text"))
    labels = lake["labels"].filter("quality = 1 OR toxic = 1").groupBy("doc_id")
    labels = labels.agg(
        F.expr("bool_or(quality = 1) AS good"), F.expr("bool_or(toxic = 1) AS toxic")
    )
    fail_conditions = {
        name: F.expr(condition) for name, condition in AUDITED_FILTERS.items()
    }
    text_stats = compute_text_stats(docs, "doc_id", "lang").persist()
    try:
        labeled_df = join_dimension(
            flag_duplicates(text_stats), checkpoint_df(labels), "doc_id"
        )
        return checkpoint_df(
            audit_filters(
                labeled_df,
                fail_conditions,
                "lang",
                {"good": F.col("good"), "toxic": F.col("toxic")},
            )
        )
    finally:
        text_stats.unpersist()


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to the benchmark, and rank a 25% sample of those with at least 20 words."""
    lake = Lake(spark, data_dir)
    return importance_resample(
        _read_texts(lake),
        fit_importance_model(_read_texts(lake), lake["benchmark"]),
        percent=25,
        min_words=20,
        seed=7,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the longest matching rule, falling back to host reputation."""
    pages = Lake(spark, data_dir)["pages"]
    return classify_urls(
        pages.select("page_id", "url"),
        URL_RULES,
        compute_host_reputations(pages, URL_RULES),
    ).drop("url")
