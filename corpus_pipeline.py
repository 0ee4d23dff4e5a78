"""Pipeline that builds a training data mix from raw documents.

The stages filter by language, filter by quality, remove near duplicates and remove benchmark-contaminated documents.
The remaining documents are sampled according to the source weights. Each stage is fitted on its own input, and its
output is written as Parquet to the shared checkpoint directory, so losing an executor only recomputes part of one
stage. That output is deleted once the next stage completes, so a run stores at most two copies of the corpus.

The four filters preserve their input schema, including extra columns, and every stage returns an empty DataFrame for
empty input. No stage truncates text, regardless of its length.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from duecast.llm.decontamination import drop_contaminated
from duecast.llm.language import fit_thresholds, fit_profiles, filter_by_language
from duecast.llm.mixing import plan_mix, explode_copies
from duecast.llm.quality import fit_quality_model, filter_by_quality
from duecast.llm.queries import SOURCE_WEIGHTS
from duecast.llm.simhash import drop_near_duplicates
from duecast.session import build_session
from duecast.sources.lake import Lake
from duecast.sources.scratch import staged, staging

# Ignore benchmark items below this size, such as "yes": they match clean text by chance and cause false positives.
MIN_ITEM_BYTES = 16


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in `lang`.

    A null `lang` alone does not drop a document. Duplicate texts count once during fitting and are kept or dropped
    together. Texts are weighted equally regardless of length, and ties between languages are broken by name.
    """
    profiles = fit_profiles(docs)
    return filter_by_language(docs, profiles, cutoffs=fit_thresholds(docs, profiles))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.3, including null and blank texts. A score of exactly 0.3 is kept.

    If no document is labelled, only null and blank texts are dropped. Duplicate texts count once during fitting, with
    their best label, and are kept or dropped together. A very long labelled text has limited weight in the fit.
    """
    return filter_by_quality(
        docs, fit_quality_model(docs, Lake(spark, sf_dir)["labels"])
    )


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each group of exact or near duplicates.

    Only one row is kept on ties. Null and blank texts form one group, and even a very long text has one fingerprint.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts never match.

    Duplicate texts are kept or dropped together, and a single match drops the entire document, regardless of length.
    """
    return drop_contaminated(
        docs, Lake(spark, sf_dir)["benchmark"], min_item_bytes=MIN_ITEM_BYTES
    )


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, returning one row per sampled copy.

    Added columns overwrite existing columns of the same name, and null is treated as its own source. Duplicate rows
    all count and are sampled together, as are rows with the same rank. Long texts are never split.
    """
    return explode_copies(plan_mix(docs, SOURCE_WEIGHTS)).drop(
        "inclusion", "copies", "taken"
    )


STAGES = [
    ("language_id", known_languages),
    ("quality_classifier", good_quality),
    ("simhash_near_dedup", one_of_each),
    ("benchmark_decontamination", without_leaks),
    ("source_mixing", weighted_mix),
]


def write_training_mix(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages and write the result to the new directory `output`, or to the checkpoint directory by default."""
    docs = Lake(spark, sf_dir)["documents"]
    *filter_stages, final_stage = [stage for _, stage in STAGES]
    with ExitStack() as cleanup_stack:
        for stage in filter_stages:
            # Exiting this block deletes the previous stage's staged output, which is this stage's input.
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(staging(stage(spark, docs, sf_dir)))
        return staged(final_stage(spark, docs, sf_dir), output)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table of a lake directory and return the training mix."""
    return write_training_mix(spark, sf_dir)


def main() -> None:
    """Write the training mix for a lake's documents. Run with `spark-submit`."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "lake", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    write_training_mix(build_session(), args.lake, args.output)


if __name__ == "__main__":
    main()
