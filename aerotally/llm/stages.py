"""Run corpus pipeline stages with checkpoints so an interrupted run can be resumed."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from aerotally.filesystem import FileSystem
from aerotally.llm.corpus import read_corpus
from aerotally.workspace import unique_name

# A stage name and its transform: (session, documents, corpus directory) -> documents.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_log = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> DataFrame:
    """Run the corpus through ``stages`` and return the final output.

    Each stage writes Parquet to ``output_dir/<number>_<name>``, which the next stage reads. Output
    is moved to that path only once complete, so a rerun resumes after the latest existing output
    and does not need the earlier ones. A directory initialized for a different corpus path or
    different stages is rejected. Also use a new directory if the corpus contents have changed.
    """
    fs = FileSystem(spark, output_dir)
    names = [f"{number}_{name}" for number, (name, _) in enumerate(stages, 1)]
    _claim_output_folder(
        fs,
        output_dir,
        " ".join([FileSystem(spark, data_dir).absolute(data_dir), *names]),
    )
    output_paths = [f"{output_dir}/{name}" for name in names]
    completed = max(
        (number for number, path in enumerate(output_paths, 1) if fs.exists(path)),
        default=0,
    )

    docs = (
        spark.read.parquet(output_paths[completed - 1])
        if completed
        else read_corpus(spark, data_dir)
    )
    for (name, transform), output_path in zip(
        stages[completed:], output_paths[completed:], strict=True
    ):
        staging_path = f"{output_dir}/{unique_name('draft')}"
        transform(spark, docs, data_dir).write.parquet(staging_path)
        fs.publish(staging_path, output_path)
        docs = spark.read.parquet(output_path)
        _log.info("stage %s wrote %d rows to %s", name, docs.count(), output_path)
    return docs


def _claim_output_folder(fs: FileSystem, output_dir: str, run_signature: str) -> None:
    marker_path = f"{output_dir}/run.txt"
    if not fs.exists(marker_path):
        fs.publish_text(
            marker_path, run_signature, f"{output_dir}/{unique_name('draft')}"
        )
    elif (existing_signature := fs.read_text(marker_path)) != run_signature:
        raise ValueError(
            f"{output_dir} holds the results of another run: {existing_signature}"
        )
