"""Run a pipeline of stages over a corpus. Each stage's output is written as Parquet and read by the next stage."""

from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from claimtally.llm.documents import read_documents
from claimtally.sources.stored_table import StoredTable
from claimtally.sources.workspace import materialize, scratch_space

# A stage name and a function taking the Spark session, the previous stage's output and the input directory.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str
) -> DataFrame:
    """Run the stages in the shared workspace, retaining only the final stage's output."""
    docs = read_documents(spark, data_dir)
    *intermediate_stages, (_, final_stage) = stages
    with scratch_space(spark) as save:
        for _, stage in intermediate_stages:
            docs = save(stage(spark, docs, data_dir))
        return materialize(final_stage(spark, docs, data_dir))


def checkpoint_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> list[tuple[str, StoredTable]]:
    """Checkpoint each stage under ``output_dir`` so an interrupted run resumes after its last completed stage.

    A checkpoint is reused as long as the input files and the stage names up to that point are unchanged. After
    changing a stage's logic, rename the stage or use a different output directory.
    """
    docs = read_documents(spark, data_dir)
    lineage_hash = sha256(_files_digest(docs).encode())
    checkpoints = []
    for name, stage in stages:
        lineage_hash.update(f"/{name}".encode())
        table = StoredTable(
            spark, f"{output_dir}/{name}/{lineage_hash.hexdigest()[:16]}"
        )
        if not table.exists:
            table.overwrite(stage(spark, docs, data_dir))
        docs = table.read()
        checkpoints.append((name, table))
    return checkpoints


def _files_digest(df: DataFrame) -> str:
    """Return a digest that changes when a non-empty file is added, removed or rewritten. Reads no data columns."""
    file_hashes = df.selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) as file"
    )
    return str(file_hashes.distinct().selectExpr("bit_xor(file)").first()[0])
