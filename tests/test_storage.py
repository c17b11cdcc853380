"""Test scratch storage and session configuration."""

from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from costlake.session import overriding
from costlake.shipping import ship_package
from costlake.storage import (
    LOCAL_SCRATCH_VARIABLE,
    exists,
    write_and_read_back,
    materialize,
    release,
    create_scratch_folder,
    staged,
)


def make_stub_session(spark, master, conf):
    """Return a stub session with the given master and config, using the real file systems."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_materialized_result_is_read_from_files(spark):
    df = materialize(spark.range(3), "numbers")
    assert df.inputFiles() and df.count() == 3


def test_scratch_folder_is_created_under_checkpoint_dir(spark, tmp_path):
    cluster_session = make_stub_session(
        spark, "yarn", {"spark.checkpoint.dir": str(tmp_path)}
    )
    first_path, second_path = (
        create_scratch_folder(cluster_session, "numbers") for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith(
        f"file:{tmp_path}/numbers-"
    )


def test_checkpoint_dir_is_required_unless_session_is_local(
    spark, tmp_path, monkeypatch
):
    conf = {"spark.sql.warehouse.dir": f"{tmp_path}/warehouse"}
    local_session = make_stub_session(spark, "local[2]", conf)
    monkeypatch.delenv(LOCAL_SCRATCH_VARIABLE, raising=False)
    assert f"{tmp_path}/warehouse/" in create_scratch_folder(local_session, "numbers")
    monkeypatch.setenv(LOCAL_SCRATCH_VARIABLE, f"{tmp_path}/chosen")
    assert f"{tmp_path}/chosen/" in create_scratch_folder(local_session, "numbers")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(make_stub_session(spark, "yarn", conf), "numbers")


def test_staged_files_are_deleted_after_failure(spark):
    with pytest.raises(InterruptedError), staged(
        spark.range(3), "numbers"
    ) as staged_df:
        file = staged_df.inputFiles()[0]
        assert exists(spark, file)
        raise InterruptedError
    assert not exists(spark, file)


def test_release_does_not_delete_external_folders(spark, tmp_path):
    external_df = write_and_read_back(spark.range(3), f"{tmp_path}/numbers")
    release(external_df)
    assert external_df.count() == 3


def test_executors_can_import_shipped_package(spark):
    def get_package_path(_):
        import costlake

        return costlake.__file__

    ship_package(spark)
    ship_package(spark)
    assert (
        len([file for file in spark.sparkContext.listFiles if "/costlake-" in file])
        == 1
    )
    assert (
        "costlake"
        in spark.sparkContext.parallelize([0], 1).map(get_package_path).first()
    )


def test_config_is_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "1",
    }
    with pytest.raises(InterruptedError), overriding(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_overlapping_config_overrides_can_exit_in_any_order(spark):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    first, second = ExitStack(), ExitStack()
    first.enter_context(overriding(spark, {conf_key: "1"}))
    second.enter_context(overriding(spark, {conf_key: "2"}))
    first.close()
    assert spark.conf.get(conf_key) == "2"
    second.close()
    assert spark.conf.get(conf_key, None) is None
