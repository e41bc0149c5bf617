"""Tests for publishing staged output, the table store, and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from handover.storage.folder import Folder
from handover.storage.scratch import (
    CHECKPOINT_DIR_CONFIG,
    materialize_and_clean_up,
    materialize,
    new_scratch_uri,
)
from handover.storage.table_store import TableStore
from tests.builders import values


def mock_session_without_shared_dir(master):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG)
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_job_cleans_up_only_its_own_intermediate_results(spark):
    intermediate_dfs = [materialize(spark.range(3))]

    def job():
        intermediate_dfs.append(
            materialize(intermediate_dfs[0].selectExpr("id * 2 AS id"))
        )
        return intermediate_dfs[1]

    result_df = materialize_and_clean_up(spark, job)
    files = [Path(df.inputFiles()[0].removeprefix("file:")) for df in intermediate_dfs]
    assert [file.exists() for file in files] == [True, False]
    assert values(result_df) == [(0,), (2,), (4,)]


def test_scratch_falls_back_to_temp_dir_only_in_local_mode():
    assert new_scratch_uri(mock_session_without_shared_dir("local[2]"), "x").startswith(
        "file:///"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONFIG):
        new_scratch_uri(mock_session_without_shared_dir("yarn"), "x")


def test_install_backs_up_replaced_output(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for version in ("old", "new"):
        with folder.staging() as staging:
            folder.write_json(f"{staging}/note", version)
            folder.install({"notes/today": f"{staging}/note"})

    assert folder.read_json("notes/today") == "new"
    assert [path.read_text() for path in tmp_path.glob("_replaced/*/notes/today")] == [
        '"old"\n'
    ]
    assert list((tmp_path / "_staging").iterdir()) == []


def test_failed_install_rolls_back_to_previous_output(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_json("report", "old")
    folder.write_json("staged", "new")
    with pytest.raises(Exception, match="never-written"):
        folder.install({"report": "staged", "marker": "never-written"})
    assert folder.read_json("report") == "old"
    assert not folder.exists("marker")


def test_load_commits_all_tables_atomically(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))

    def apply_load(load_id, start, interrupt=False):
        with store.load(load_id) as load:
            load.append("log", spark.range(start, start + 1))
            load.replace("latest", spark.range(start, start + 1))
            if interrupt:
                raise KeyboardInterrupt

    apply_load("first", 1)
    with pytest.raises(KeyboardInterrupt):
        apply_load("second", 2, interrupt=True)
    assert (values(store.read("log")), values(store.read("latest"))) == ([(1,)], [(1,)])
    assert not store.has_applied("second")

    apply_load("second", 2)
    assert (values(store.read("log")), values(store.read("latest"))) == (
        [(1,), (2,)],
        [(2,)],
    )
    assert len(store.obsolete_folders()) == 3
    with pytest.raises(ValueError, match="already been applied"):
        apply_load("second", 3)


def test_compaction_preserves_rows_and_marks_appended_folders_obsolete(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for i in range(2):
        with store.load(str(i)) as load:
            load.append("log", spark.range(i, i + 1))
    store.compact("log")
    assert values(store.read("log")) == [(0,), (1,)]
    assert len(store.obsolete_folders()) == 2 and store.has_applied("0")


def test_later_commit_fails_for_concurrent_loads(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(FileExistsError), store.load("slow") as slow_load:
        slow_load.replace("table", spark.range(1))
        with store.load("quick") as quick_load:
            quick_load.replace("table", spark.range(2))
    assert store.read("table").count() == 2


def test_reading_missing_table_raises_lookup_error(spark, tmp_path):
    with pytest.raises(LookupError, match="hours"):
        TableStore(spark, str(tmp_path)).read("hours")
