from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from shoptrail.session import (
    MaterializedFrame,
    resolve_hadoop_path,
    materialize,
    materialized,
    run_concurrently,
    create_scratch_folder,
    session_settings,
    get_shared_folder,
)


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(spark.range(3))
    assert df.count() == 3
    assert all(
        urlparse(get_shared_folder(spark)).path in file for file in df.inputFiles()
    )


def test_materialized_context_deletes_files_on_exit(spark):
    with materialized(spark.range(3)) as df:
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert file.exists()
    assert not file.parent.exists()


def test_scratch_folder_is_marked_for_deletion_on_exit(spark):
    file_system, folder = resolve_hadoop_path(spark, create_scratch_folder(spark))
    assert file_system.cancelDeleteOnExit(folder)


def test_materialized_frame_deletes_previous_iteration(spark):
    initial = MaterializedFrame(spark.range(3))
    file = Path(urlparse(initial.rows.inputFiles()[0]).path)
    assert (
        initial.followed_by(initial.rows.filter("id > 0")).rows.count() == 2
        and not file.parent.exists()
    )


def test_bucketed_frame_avoids_shuffle_and_leaves_catalog_unchanged(spark):
    tables = spark.catalog.listTables()
    grouped = (
        MaterializedFrame(spark.range(9), bucket_by=(4, "id"))
        .rows.groupBy("id")
        .count()
    )
    assert (
        grouped.count() == 9
        and "Exchange" not in grouped._jdf.queryExecution().executedPlan().toString()
    )
    assert spark.catalog.listTables() == tables


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_spark)


def test_session_settings_are_restored_after_error(spark):
    with pytest.raises(ZeroDivisionError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "x.y": "z"}
    ):
        raise ZeroDivisionError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("x.y", None),
    ) == ("4", None)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
