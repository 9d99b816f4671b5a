"""Tests for versioned tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from mailroster.session import materialize, scratch_scope, get_shared_dir
from mailroster.sources import versioned
from tests.support import create_df, collect_sorted


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, "key int, value string", rows)


def test_failed_write_preserves_previous_snapshot_and_metadata(out, pairs):
    out.table("t").replace(pairs((1, "a")), step=1)
    with pytest.raises(Exception, match="half way"):
        out.table("t").replace(
            pairs((2, "b")).selectExpr(
                "key", "string(raise_error('half way')) AS value"
            ),
            step=2,
        )
    assert (collect_sorted(out.table("t").read()), out.table("t").note) == (
        [(1, "a")],
        {"step": 1},
    )
    out.table("t").replace(pairs((3, "c")))
    assert collect_sorted(out.table("t").read()) == [(3, "c")]


def test_reads_have_snapshot_isolation(out, pairs):
    table = out.table("t", initial=pairs((1, "a")))
    table.append(pairs((1, "b")))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("value = 'b'"))
    table.append(pairs((2, "c")))
    assert (collect_sorted(snapshot_df), collect_sorted(table.read())) == (
        [(1, "a"), (1, "b")],
        [(1, "b"), (2, "c")],
    )


def test_read_returns_latest_upsert_before_and_after_compaction(
    out, pairs, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 3)
    table = out.table("t", initial=pairs((0, "first"), (9, "kept")))
    expected = {0: "first", 9: "kept"}
    for step in range(5):
        table.upsert(pairs((step % 2, str(step)), (5, str(step))), ["key"], step=step)
        expected |= {step % 2: str(step), 5: str(step)}
        assert (collect_sorted(table.read()), table.note) == (
            sorted(expected.items()),
            {"step": step},
        )
    superseded = table.superseded_folders()
    assert len(superseded) == 3 and all(Path(folder).is_dir() for folder in superseded)
    assert not any(
        folder in file for folder in superseded for file in table.read().inputFiles()
    )


def test_small_upserts_are_compacted_without_rewriting_snapshot(
    out, pairs, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 2)
    expected = dict.fromkeys(range(100), "first")
    snapshot_files = set(out.table("t").replace(pairs(*expected.items())).inputFiles())
    for step in range(3):
        out.table("t").upsert(
            pairs((step, "new"), (200, str(step))), ["key"], step=step
        )
        expected |= {step: "new", 200: str(step)}
    table = out.table("t")
    assert (collect_sorted(table.read()), table.note) == (
        sorted(expected.items()),
        {"step": 2},
    )
    live_files = set(table.read().inputFiles())
    assert (
        snapshot_files < live_files
        and len({Path(file).parent for file in live_files}) == 2
    )
    assert len(table.superseded_folders()) == 4


def test_compacting_appends_preserves_rows_and_metadata(out, pairs, monkeypatch):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 2)
    table = out.table("t", initial=pairs(*[(0, "first")] * 10))
    for step in range(1, 4):
        table.append(pairs((1, "copy")), step=step)
        table.compact()
        assert (collect_sorted(table.read()), table.note) == (
            [(0, "first")] * 10 + [(1, "copy")] * step,
            {"step": step},
        )
        assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_expiring_old_commit_preserves_latest_version(out, pairs):
    for value in "abc":
        out.table("t").replace(pairs((1, value)))
    Path(out.path, "t", "_commits", "00000001.json").unlink()
    assert collect_sorted(out.table("t").read()) == [(1, "c")]


def test_read_filtered_by_key_returns_latest_rows(out, pairs):
    table = out.table("t", initial=pairs((1, "first"), (2, "first"), (3, "first")))
    table.upsert(pairs((2, "second"), (4, "second")), ["key"])
    table.upsert(pairs((2, "third"), (5, "third")), ["key"])
    keys_df = pairs((1, ""), (2, ""), (4, ""), (9, "")).select("key")
    assert collect_sorted(table.read(only=keys_df)) == [
        (1, "first"),
        (2, "third"),
        (4, "second"),
    ]


def test_rejects_concurrent_writer(out, pairs):
    first_writer = out.table("t")
    second_writer = out.table("t")
    first_writer.replace(pairs((1, "a")))
    with pytest.raises(FileExistsError):
        second_writer.replace(pairs((2, "b")))
    assert collect_sorted(out.table("t").read()) == [(1, "a")]


def test_read_raises_on_missing_table(out):
    with pytest.raises(FileNotFoundError):
        out.table("t").read()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables_on_error(spark, out):
    unscoped_df = materialize(spark.range(1))
    with pytest.raises(RuntimeError, match="stopped"), scratch_scope(spark):
        scoped_df = materialize(unscoped_df)
        with scratch_scope(spark):
            materialize(scoped_df)
        scratch_files = scoped_df.inputFiles()
        committed_df = out.table("t").replace(scoped_df)
        raise RuntimeError("stopped")
    assert scratch_files and not any(
        Path(urlparse(file).path).exists() for file in scratch_files
    )
    assert (
        collect_sorted(unscoped_df)
        == collect_sorted(committed_df)
        == collect_sorted(materialize(unscoped_df))
        == [(0,)]
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
