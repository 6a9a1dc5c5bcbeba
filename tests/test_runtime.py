from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from entrylens.runtime import (
    own_scratch,
    release_scratch,
    remove_from_scratch,
    scratch_folder,
    shared_folder,
    materialise,
    materialise_result,
)
from tests.checking import Stopped


def make_spark_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_folder_uses_configured_checkpoint_dir():
    spark = make_spark_session("yarn", "hdfs:///shared")
    assert shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_spark_session(master))


def test_shared_folder_sets_checkpoint_dir_in_local_mode():
    spark = make_spark_session("local[2]")
    shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()


def test_materialised_files_remain_in_shared_folder_until_released(spark):
    files = [
        Path(urlparse(uri).path)
        for uri in materialise(spark.range(3), "numbers").inputFiles()
    ]
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    assert files and all(
        path.is_relative_to(shared_dir) and path.exists() for path in files
    )
    release_scratch(spark)
    assert shared_dir.exists() and not any(path.exists() for path in files)


def test_materialise_result_keeps_output_and_removes_intermediate_files(spark):
    intermediate_files = []

    def build_doubled_df():
        numbers_df = materialise(spark.range(3), "numbers")
        intermediate_files.extend(
            Path(urlparse(uri).path) for uri in numbers_df.inputFiles()
        )
        return numbers_df.selectExpr("2 * id AS id")

    result_df = materialise_result(spark, build_doubled_df, "doubled")
    assert intermediate_files and not any(path.exists() for path in intermediate_files)
    assert sorted(row.id for row in result_df.collect()) == [0, 2, 4]


def test_scratch_cleanup_on_error_preserves_earlier_and_concurrent_dirs(spark):
    def create_scratch_dir(label):
        path = Path(urlparse(scratch_folder(spark, label)).path)
        path.mkdir(parents=True)
        return path

    earlier_dir = create_scratch_dir("earlier")
    with pytest.raises(Stopped), ThreadPoolExecutor(1) as pool, own_scratch(spark):
        scoped_dir = create_scratch_dir("own")
        concurrent_dir = pool.submit(create_scratch_dir, "concurrent").result()
        raise Stopped
    assert earlier_dir.exists() and concurrent_dir.exists() and not scoped_dir.exists()


def test_remove_from_scratch_rejects_paths_outside_current_run(spark, tmp_path):
    for path in (
        str(tmp_path),
        shared_folder(spark),
        f"{scratch_folder(spark, 'own')}/../other",
    ):
        with pytest.raises(ValueError, match="not inside"):
            remove_from_scratch(spark, path)
