import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error, upper

from aerotally.llm.stages import run_stages
from tests.llm.support import write_corpus
from tests.support import rows


def without_first(spark, docs, data_dir):
    return docs.filter("doc_id > 0")


def shouted(spark, docs, data_dir):
    return docs.withColumn("text", upper("text"))


def failing(spark, docs, data_dir):
    return docs.withColumn("text", raise_error(lit("disk full")).cast("string"))


@pytest.fixture
def corpus(tmp_path):
    return write_corpus(tmp_path, documents=enumerate("abc"))


def test_run_resumes_after_last_completed_stage(spark, corpus, tmp_path, caplog):
    caplog.set_level("INFO", "aerotally")
    run_dir = str(tmp_path / "run")
    with pytest.raises(PySparkException, match="disk full"):
        run_stages(
            spark, [("filter", without_first), ("edit", failing)], corpus, run_dir
        )
    result_df = run_stages(
        spark, [("filter", failing), ("edit", shouted)], corpus, run_dir
    )
    assert rows(result_df.select("doc_id", "text")) == [(1, "B"), (2, "C")]
    assert "stage edit wrote 2 rows" in caplog.text


def test_rejects_checkpoints_from_different_run(spark, corpus, tmp_path):
    run_dir = str(tmp_path / "run")
    stages = [("edit", shouted)]
    run_stages(spark, stages, corpus, run_dir)
    for mismatched_args in (
        (stages, f"{corpus}/other"),
        ([("filter", without_first)], corpus),
    ):
        with pytest.raises(ValueError, match="another run"):
            run_stages(spark, *mismatched_args, run_dir)
