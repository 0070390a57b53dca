"""Tests that jobs stage intermediate data in the shared folder and clean up only their own."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from spokeflow.sources import folders
from tests.builders import at, list_data_files


@pytest.fixture
def shared(spark, home, monkeypatch):
    monkeypatch.setattr(folders, "shared_folder", lambda _: folders.Folder(spark, home))
    return home


def make_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_is_read_from_session_config():
    session = make_session("yarn", "hdfs://cluster/shared/")
    assert folders.new_workspace_path(session, "job").startswith(
        "hdfs://cluster/shared/spokeflow/job-"
    )
    session.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.shared_folder(make_session(master, None))


def test_local_session_does_not_require_checkpoint_dir():
    session = make_session("local[8]", None)
    first_path, second_path = (folders.shared_folder(session).path for _ in range(2))
    assert first_path == second_path and first_path.startswith("file:///")
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_staged_data_is_cleaned_up_on_error(spark, shared):
    Path(shared, "other").write_text("kept")
    with pytest.raises(ZeroDivisionError), folders.staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
        raise ZeroDivisionError
    assert list_data_files(shared) == {"other"}


def test_runs_with_same_timestamp_get_unique_paths():
    first_path, second_path = (
        folders.new_run_path("audit", at("18:00")) for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.startswith("audit/run/20250924T180000Z_")
