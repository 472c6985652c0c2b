"""Tests for stage file I/O, the sharded table store and scratch storage."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest

from stormkin import scratch
from stormkin.operators.matrix import get_latest_distances
from stormkin.schemas import (
    LONG,
    MATRIX_SCHEMA,
    SERIES_SCHEMA,
    TERMS_SCHEMA,
    TEXT,
    build_schema,
)
from stormkin.session import configured
from stormkin.sources import stage_files
from stormkin.sources.flight_files import read_flights, split_flight_lines
from stormkin.sources.store import Store, Table
from tests.awkward import CODES, make_edge_case_rows
from tests.examples import write_file
from tests.support import assert_rows_equal, collect_rows

NOTES_TABLE = Table("notes", build_schema(key=LONG, note=TEXT), "key")


@pytest.mark.parametrize(
    ("schema", "read", "row"),
    [
        (
            SERIES_SCHEMA,
            stage_files.read_series,
            lambda code: (24, 13, 0, -1, code, -1 / 3),
        ),
        (
            TERMS_SCHEMA,
            stage_files.read_terms,
            lambda code: (2008, 1, 1, 24, code, "", 1e7),
        ),
        (MATRIX_SCHEMA, stage_files.read_matrix, lambda code: (code, 'a,"b"', 1e-300)),
    ],
)
def test_records_round_trip(spark, table, tmp_path, schema, read, row):
    rows = [row(code) for code in CODES]
    stage_dir = str(tmp_path / "stage")
    stage_files.write_records(table(schema, rows), schema, stage_dir)
    assert_rows_equal(read(spark, stage_dir).drop("line_no"), rows)


def test_airport_codes_round_trip(spark, table, tmp_path):
    stage_files.write_lines(
        table("airport STRING", zip(CODES)), "airport", str(tmp_path / "codes")
    )
    assert_rows_equal(
        stage_files.read_airports(spark, str(tmp_path / "codes")), zip(CODES)
    )


def test_read_flights_matches_split_flight_lines(spark, table, tmp_path):
    lines = [text for _, _, text in make_edge_case_rows(seed=2)["flight_lines"]]
    parsed_df = split_flight_lines(table("line_text STRING", zip(lines))).drop(
        "line_text"
    )
    assert_rows_equal(
        read_flights(spark, write_file(tmp_path / "flights/a.csv", lines)),
        collect_rows(parsed_df),
    )


# These lines are intentionally malformed.
@pytest.mark.parametrize(
    "line",
    [
        "A,B",
        "A,B,1,2",
        "A,B,",
        "A,B,n/a",
        "A,B,NaN",
        "A,B,Inf",
        "A\tB\t1",
        "",
        "A,B,9d",
        "A,B,-9.0",
    ],
)
def test_malformed_line_fails_read_regardless_of_selected_columns(
    spark, tmp_path, line
):
    matrix_df = stage_files.read_matrix(
        spark, write_file(tmp_path / "matrix/m", ["A,C,1.0", line])
    )
    with pytest.raises(Exception, match="(?i)malformed"):
        matrix_df.select("airport_a").collect()


def test_latest_distances_use_last_line_across_files_and_splits(spark, tmp_path):
    write_file(
        tmp_path / "matrix/a", [f"A,B,{n}" for n in range(900)] + ["A,C,1", "C,A,2"]
    )
    matrix_dir = write_file(
        tmp_path / "matrix/b", [f"B,A,{n}" for n in range(300, 6, -1)]
    )
    for split_bytes in ("256", "128m"):
        with configured(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            matrix_df = get_latest_distances(stage_files.read_matrix(spark, matrix_dir))
            assert_rows_equal(matrix_df, [("A", "B", 7.0), ("A", "C", 2.0)])


def test_read_preserves_order_regardless_of_filename_or_compression(spark, tmp_path):
    for index, filename in enumerate(["1 first", "2 100%", "3 [Å]+#?"]):
        input_dir = write_file(
            tmp_path / "my lists" / filename, [f"{index}a", f"{index}b"]
        )
    Path(input_dir, "4.gz").write_bytes(gzip.compress(b"3a\n3b\n"))
    codes_df = (
        stage_files.read_medoids(spark, input_dir).orderBy("line_no").select("airport")
    )
    assert collect_rows(codes_df) == [
        (f"{index}{letter}",) for index in range(4) for letter in "ab"
    ]


@pytest.fixture
def folder(spark, table, tmp_path):
    store = Store(spark, str(tmp_path), shards=2)
    store.append(
        NOTES_TABLE, table(NOTES_TABLE.schema, [(0, "old"), (1, "old"), (2, "old")])
    )
    store.commit(batch=4)
    return str(tmp_path)


def test_upsert_rewrites_only_affected_shards(spark, table, folder):
    store = Store(spark, folder)
    unaffected_files = store.read(NOTES_TABLE, [1]).inputFiles()
    store.upsert(
        NOTES_TABLE, table(NOTES_TABLE.schema, [(2, "new"), (4, "new")]), ["key"]
    )
    store.commit()
    reopened_store = Store(spark, folder)
    assert_rows_equal(
        reopened_store.read(NOTES_TABLE),
        [(0, "old"), (1, "old"), (2, "new"), (4, "new")],
    )
    assert reopened_store.read(NOTES_TABLE, [1]).inputFiles() == unaffected_files
    assert reopened_store.last_batch == 4
    assert reopened_store.unused_folders() == [
        str(Path(unaffected_files[0].removeprefix("file:")).parents[1] / "shard=0")
    ]


def test_readers_have_snapshot_isolation(spark, table, folder):
    writer = Store(spark, folder)
    writer.replace(NOTES_TABLE, table(NOTES_TABLE.schema, [(7, "new")]))
    snapshot_df = Store(spark, folder).read(NOTES_TABLE)
    writer.commit()
    assert_rows_equal(snapshot_df, [(0, "old"), (1, "old"), (2, "old")])
    assert_rows_equal(Store(spark, folder).read(NOTES_TABLE), [(7, "new")])


def test_compaction_rewrites_only_fragmented_shards(spark, table, folder, monkeypatch):
    monkeypatch.setattr("stormkin.sources.store.MAX_FOLDERS_PER_SHARD", 1)
    store = Store(spark, folder)
    unaffected_files = store.read(NOTES_TABLE, [1]).inputFiles()
    store.append(NOTES_TABLE, table(NOTES_TABLE.schema, [(4, "new")]))
    store.compact(NOTES_TABLE)
    assert len(store.read(NOTES_TABLE, [0]).inputFiles()) == 1
    assert store.read(NOTES_TABLE, [1]).inputFiles() == unaffected_files
    assert_rows_equal(
        store.read(NOTES_TABLE), [(0, "old"), (1, "old"), (2, "old"), (4, "new")]
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_append_avoids_one_file_per_task_in_each_shard(spark, tmp_path, adaptive):
    store = Store(spark, str(tmp_path), shards=2)
    with configured(spark, {"spark.sql.adaptive.enabled": adaptive}):
        store.append(
            NOTES_TABLE,
            spark.range(40, numPartitions=4).selectExpr("id AS key", "'new' AS note"),
        )
    assert len(store.read(NOTES_TABLE).inputFiles()) == 2


def test_stale_writer_cannot_commit(spark, folder):
    first_writer = Store(spark, folder)
    stale_writer = Store(spark, folder)
    first_writer.commit()
    with pytest.raises(FileExistsError):
        stale_writer.commit()


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_uri,) = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        Path(checkpoint_dir.removeprefix("file:"))
        in Path(file_uri.removeprefix("file:")).parents
    )


def test_batch_scratch_deletes_only_its_own_tables(spark):
    existing_df = scratch.materialize(spark.range(3))
    with scratch.batch_scratch(spark):
        (file_uri,) = scratch.materialize(existing_df.coalesce(1)).inputFiles()
    assert not Path(file_uri.removeprefix("file:")).exists()
    assert existing_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "table"
        )
