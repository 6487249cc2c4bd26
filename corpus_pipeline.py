"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the Spark session, the previous stage's output, and the corpus directory containing
the ``labels`` and ``benchmark`` tables. Every stage accepts null and empty values in any column,
duplicate rows, extra columns and empty input; see its operator for how these are handled.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditforge.llm.credentials import redact_secrets
from creditforge.llm.decontamination import drop_contaminated
from creditforge.llm.minhash import MinHashSettings, drop_near_duplicates
from creditforge.llm.mixing import mix_sources
from creditforge.llm.quality import drop_low_quality
from creditforge.llm.queries import MIXTURE, read_table
from creditforge.session import build_session
from creditforge.sources.workspace import materialize_with_cleanup, temporary_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects or that contain no words."""
    labels = read_table(spark, sf_dir, "labels")
    return drop_low_quality(docs, labels, host=col("source"), path=col("lang"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near duplicates."""
    return drop_near_duplicates(docs, MinHashSettings(threshold=0.8, shingle_words=5))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` without dropping any documents."""
    return redact_secrets(docs, length_column="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight and add an ``epoch`` column."""
    return mix_sources(docs, MIXTURE)


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory.

    Once a stage is written, its intermediate tables and the previous stage's output are deleted, so
    the directory never holds more than two versions of the corpus.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream, (name, stage) = stages
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(upstream), sf_dir), name
        )

    return run_stages(STAGES)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline on a corpus folder and write the training mix as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("--source", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="new folder for the mix")
    options = parser.parse_args(arguments)
    spark = build_session()
    with temporary_scratch(spark):
        run(spark, options.source).write.parquet(options.output)


if __name__ == "__main__":
    main()
