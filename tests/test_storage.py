from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, collect_rows, collect_tuples
from zonelake.storage import versioned
from zonelake.storage.folders import Folder
from zonelake.storage.scratch import Workspace, materialize, create_scratch_folder
from zonelake.storage.tables import Table, TableSpec
from zonelake.storage.versioned import VersionedTable

KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}
KEYED_TABLE = TableSpec("trusted", "pairs", "parquet", KEY_VALUE_SCHEMA, keys=("key",))


def make_key_value_df(spark, **values):
    return make_df(
        spark,
        KEY_VALUE_SCHEMA,
        ({"key": key, "value": value} for key, value in values.items()),
    )


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "table"))


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_edge_case_values_round_trip(spark, folder, file_format):
    texts = [
        None,
        "",
        " padded ",
        'a,"b"',
        '"',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "end\r",
    ]
    texts += ["#hash", "null", "NULL", "NaN", "é\U0001f642", "\ufeffmark", "\t", '""']
    labels = ["a b", "x/y", "100% sure", "a%20b", "c+d", "k=v", "007", None]
    days = [None, date(2020, 3, 4), date(1500, 1, 1)]
    schema = {"text": "string", "number": "double", "day": "date", "label": "string"}
    rows = [
        {
            "text": text,
            "number": [None, 0.1 + 0.2, 1e-300][index % 3],
            "day": days[index % 3 if file_format == "csv" else 1],
            "label": labels[index % len(labels)],
        }
        for index, text in enumerate(texts)
    ]
    table = Table(
        folder, TableSpec("trusted", "t", file_format, schema, partition_by=("label",))
    )
    assert table.replace(make_df(spark, schema, rows)) == len(rows)
    assert_same_rows(collect_rows(table.read()), rows)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_long_string_is_not_truncated(spark, folder, file_format):
    table = Table(folder, TableSpec("trusted", "t", file_format, KEY_VALUE_SCHEMA))
    table.replace(
        spark.range(1).selectExpr("repeat(string(id), 21000000) AS key", "1 AS value")
    )
    assert collect_tuples(table.read().select(F.length("key"), "value")) == [
        (21_000_000, 1)
    ]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_corrupt_file_raises_instead_of_returning_nulls(spark, folder, file_format):
    table = Table(folder, TableSpec("trusted", "t", file_format, KEY_VALUE_SCHEMA))
    table.replace(make_key_value_df(spark, a=1))
    # Add a synthetic, deliberately malformed file.
    (Path(folder.uri) / "part-extra").write_text("key,value\nb,garbled\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()


def test_full_and_dynamic_partition_overwrite(spark, folder):
    table = Table(
        folder,
        TableSpec("trusted", "t", "json", KEY_VALUE_SCHEMA, partition_by=("key",)),
    )
    assert collect_tuples(table.read_or_empty()) == []
    table.replace(make_key_value_df(spark, a=1, b=2))
    table.replace_partitions(make_key_value_df(spark, b=3, c=4))
    assert collect_tuples(table.read()) == [("a", 1), ("b", 3), ("c", 4)]
    assert table.replace(make_key_value_df(spark)) == 0
    assert collect_tuples(table.read()) == []
    assert not list(Path(folder.uri).glob("key=*"))


def test_reading_missing_table_raises(folder):
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        Table(folder, KEYED_TABLE).read()


def test_upsert_replaces_by_key_across_full_rewrite(spark, folder, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_LIVE_VERSIONS", 3)
    table = VersionedTable(folder, KEYED_TABLE)
    expected = {}
    for step, keys in enumerate(["ab", "bc", "cd", "ae", "e"]):
        changes = dict.fromkeys(keys, step)
        assert collect_tuples(
            table.upsert(make_key_value_df(spark, **changes))
        ) == sorted(changes.items())
        expected |= changes
        assert collect_tuples(table.read()) == sorted(expected.items())


def test_failed_upsert_preserves_last_committed_version(spark, folder, monkeypatch):
    table = VersionedTable(folder, KEYED_TABLE)
    table.upsert(make_key_value_df(spark, a=1))
    with pytest.raises(Exception, match="stop"):
        table.upsert(
            make_key_value_df(spark, a=2).withColumn(
                "value", F.raise_error("stop").cast("int")
            )
        )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        # Fail after writing the new version's data files but before writing its commit marker.
        patch.setattr(Folder, "mark", None)
        table.upsert(make_key_value_df(spark, a=3, z=3))
    assert collect_tuples(table.read()) == [("a", 1)]
    table.upsert(make_key_value_df(spark, b=4))
    assert collect_tuples(table.read()) == [("a", 1), ("b", 4)]


def test_reads_have_snapshot_isolation(spark, folder):
    table = VersionedTable(folder, KEYED_TABLE)
    table.replace(make_key_value_df(spark, a=1))
    snapshot_df = table.read()
    table.replace(make_key_value_df(spark, b=2))
    assert (collect_tuples(snapshot_df), collect_tuples(table.read())) == (
        [("a", 1)],
        [("b", 2)],
    )


def test_upsert_matches_null_keys(spark, folder):
    table = VersionedTable(folder, KEYED_TABLE)
    for value in (1, 2):
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [{"key": None, "value": value}]))
    assert collect_tuples(table.read()) == [(None, 2)]


def test_writer_expires_only_its_own_old_versions(spark, folder, monkeypatch):
    monkeypatch.setattr(versioned, "GRACE_VERSIONS", 1)
    VersionedTable(folder, KEYED_TABLE).replace(make_key_value_df(spark, a=0))
    table = VersionedTable(folder, KEYED_TABLE)
    for value in range(1, 5):
        table.replace(make_key_value_df(spark, a=value))
    assert sorted(folder.names()) == ["_commits", "version=0", "version=3", "version=4"]
    assert table.expired_folders() == [(folder / "version=0").uri]
    assert collect_tuples(table.read()) == [("a", 4)]


def test_small_upserts_do_not_rewrite_large_table(spark, folder, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_LIVE_VERSIONS", 3)
    monkeypatch.setattr(versioned, "GRACE_VERSIONS", 0)
    table = VersionedTable(folder, KEYED_TABLE)
    table.replace(spark.range(5_000).selectExpr("md5(string(id)) AS key", "0 AS value"))
    for value, key in enumerate("abac", 1):
        table.upsert(make_key_value_df(spark, **{key: value}))
    assert sorted((folder / "_commits").names()) == ["0.full", "3.merged", "4.changes"]
    assert collect_tuples(table.read().filter("value > 0")) == [
        ("a", 3),
        ("b", 2),
        ("c", 4),
    ]
    assert table.read().count() == 5_003


def test_workspace_deletes_its_own_tables_unless_kept(spark):
    def exists(df) -> bool:
        return Folder(spark, df.inputFiles()[0]).exists()

    external_df = materialize(make_key_value_df(spark, a=0))
    with Workspace(spark) as workspace:
        first_df = workspace.replace(external_df, make_key_value_df(spark, a=1))
        second_df = workspace.replace(first_df, first_df)
        retained_df = workspace.keep(workspace.save(make_key_value_df(spark, a=3)))
        assert list(map(exists, [external_df, first_df, second_df, retained_df])) == [
            True,
            False,
            True,
            True,
        ]
    assert list(map(exists, [external_df, second_df, retained_df])) == [
        True,
        False,
        True,
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(make_key_value_df(spark, a=1))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert collect_tuples(materialized_df) == [("a", 1)]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")
