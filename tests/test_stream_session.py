from aerotally.streaming.runner import stream_session
from aerotally.workspace import CHECKPOINT_SETTING, shared_folder


def test_stream_session_accepts_parent_session_with_custom_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    conf = spark.conf.getAll | {CHECKPOINT_SETTING: str(tmp_path)}
    monkeypatch.setattr(type(spark.conf), "getAll", conf)
    session = stream_session(spark, state_partitions=3)
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert shared_folder(session) == spark.sparkContext.getConf().get(
        CHECKPOINT_SETTING
    )
