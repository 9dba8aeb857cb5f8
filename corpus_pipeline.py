"""Convert raw documents to token IDs for training: filter, deduplicate, redact, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the input directory. All but the last preserve
their input columns. The first stage drops null texts, a null source is sampled like any other source,
duplicate rows are reduced to one, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimtally.llm import pii
from claimtally.llm.cli import add_directory_arguments
from claimtally.llm.jaccard_join import JaccardJoin
from claimtally.llm.jobs import TRAINING_MIX, load_byte_pair_codec
from claimtally.llm.quality_rules import QualityRules
from claimtally.llm.stages import run_stages, checkpoint_stages
from claimtally.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return QualityRules().keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return JaccardJoin(shingle_words=5, threshold=0.8).deduplicate(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII, such as addresses and phone numbers, with placeholder tags."""
    return pii.default_model(spark).redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its word budget. Upsampled documents keep their original IDs."""
    return TRAINING_MIX.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids``."""
    return load_byte_pair_codec(spark).tokenize(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized in the checkpoint directory for the next stage. Only the final output is kept.
    """
    return run_stages(spark, STAGES, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Checkpoint each stage in the output directory, resuming any earlier run, and print its row count and paths."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    add_directory_arguments(parser)
    args = parser.parse_args(argv)
    for name, table in checkpoint_stages(
        build_session(), STAGES, args.input, args.output
    ):
        print(f"{name:20} {table.read().count():12} rows in", *table.paths())


if __name__ == "__main__":
    main()
