from functools import partial
from unittest.mock import Mock

import pytest

from emberline.session import run_in_parallel, temporary_settings
from emberline.sources.scratch import scratch_folder, scratch_scope, get_shared_folder


def test_scratch_folder_is_under_configured_shared_folder(spark):
    assert scratch_folder(spark, "test").path.startswith(
        get_shared_folder(spark).path + "/"
    )
    cluster_session = Mock(**{"conf.get.return_value": "hdfs://cluster/shared"})
    assert get_shared_folder(cluster_session).path == "hdfs://cluster/shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_does_not_fall_back_to_local_folder(master):
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outer_folder = scratch_folder(spark, "outside")
    with scratch_scope(spark):
        scoped_folders = run_in_parallel(
            spark, [partial(scratch_folder, spark, "inside")] * 2
        )
        assert all(folder.exists() for folder in scoped_folders)
    assert outer_folder.exists() and not any(
        folder.exists() for folder in scoped_folders
    )


def test_temporary_settings_are_reverted_on_exit(spark):
    config_keys = ["spark.sql.shuffle.partitions", "emberline.test"]
    with temporary_settings(spark, dict.fromkeys(config_keys, "1")):
        assert [spark.conf.get(key) for key in config_keys] == ["1", "1"]
    assert [spark.conf.get(key, None) for key in config_keys] == ["8", None]
