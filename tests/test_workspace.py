from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from aerotally.workspace import CHECKPOINT_SETTING, shared_folder


def make_stub_session(master, settings):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_the_configured_folder_is_used():
    session = make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs://shared/work"})
    assert shared_folder(session) == "hdfs://shared/work"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs://shared/work")


def test_a_cluster_never_falls_back_to_a_local_folder():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(make_stub_session("yarn", {}))


def test_a_single_machine_gets_a_temporary_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert shared_folder(make_stub_session("local[8]", {})).startswith(str(tmp_path))
