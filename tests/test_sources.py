from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfscore import StoredTable
from shelfscore.sources.folders import Folder
from shelfscore.sources.raw import RawTables, SchemaMismatchError
from shelfscore.sources.scratch import release_staged, create_scratch_folder, stage
from shelfscore.sources.tables import DuplicateKeyError
from tests.support import list_partition_files, make_df, collect_as_dict


def rows(spark, *records):
    return make_df(spark, "part string, id int", records)


def content(table, **read_options):
    return collect_as_dict(table.read(**read_options), "id", "part")


def test_schema_check_reports_missing_fields_and_type_mismatches(spark, tmp_path):
    columns = {
        "warehouse_id": [1],
        "global_entity_id": ["M"],
        "country_code": ["c"],
        "country_name": ["C"],
        "is_distribution_center": [True],
        "is_central_site": [True],
        "platform_vendors": [[{"platform_vendor_id": "v"}]],
        "an_extra_column": [0],
    }
    pq.write_table(pa.table(columns), tmp_path / "warehouses.parquet")
    with pytest.raises(SchemaMismatchError) as exc_info:
        RawTables(spark, tmp_path).check(["warehouses"])
    assert str(exc_info.value) == (
        "warehouses.warehouse_id is bigint, expected string; "
        "warehouses.platform_vendors.migrated_at_utc is missing"
    )


def test_market_pattern_is_a_case_sensitive_regex_search(spark, data_dir):
    warehouses_df = RawTables(spark, data_dir, r"\AKB_|XD|xe").read("warehouses")
    assert {row.global_entity_id for row in warehouses_df.collect()} == {
        "KB_XA",
        "KB_XB",
        "MV_XD",
    }


def test_stage_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    staged_df = stage(spark.range(3), "numbers")
    assert staged_df.count() == 3
    assert all(
        checkpoint_dir.removeprefix("file:") in file for file in staged_df.inputFiles()
    )


def test_only_staged_tables_are_released(spark, tmp_path):
    def input_files_exist(df):
        return [Path(file.removeprefix("file://")).exists() for file in df.inputFiles()]

    spark.range(0, 3, 1, 1).write.parquet(str(tmp_path / "own"))
    source_df = spark.read.parquet(str(tmp_path / "own"))
    first_df = stage(source_df, "numbers", supersedes=source_df)
    second_df = stage(first_df.filter("id > 0"), "numbers", supersedes=first_df)
    release_staged(first_df, second_df.filter("id > 1"))
    assert [input_files_exist(df) for df in (source_df, first_df, second_df)] == [
        [True],
        [False],
        [True],
    ]
    assert second_df.count() == 2


def test_scratch_folder_requires_checkpoint_dir_on_a_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(fake_spark, "anything")


def test_replace_partitions_does_not_modify_or_delete_existing_files(spark, tmp_path):
    table = StoredTable(spark, tmp_path, "t", "part")
    table.replace(rows(spark, ("a", 1), ("b", 2), ("c", 3)), {"first": "done"})
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")
    }
    table.replace_partitions(
        rows(spark, ("b", 4)), lambda part: part >= "b", {"second": "done"}
    )

    assert content(table) == {1: "a", 4: "b"}
    assert content(table, added_after=1) == {4: "b"}
    assert content(table, partitions=lambda part: False) == {}
    assert (table.mark("first"), table.mark("second"), table.version()) == (
        "done",
        "done",
        2,
    )
    assert {
        file: file.stat().st_mtime_ns for file in original_mtimes
    } == original_mtimes
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "part=b",
        "part=c",
    ]


def test_multi_column_partitions_are_replaced_individually(spark, tmp_path):
    def make_batch(*records):
        return make_df(spark, "part string, id int, value int", records)

    table = StoredTable(spark, tmp_path, "t", ["part", "id"])
    table.replace(make_batch(("a", 1, 0), ("a", 2, 0), ("", 1, 0)))
    old_revisions = table.revisions()
    untouched_files = list_partition_files(table, "a", "2") | list_partition_files(
        table, ""
    )
    table.replace_partitions(
        make_batch(("a", 1, 9)), lambda *values: values == ("a", "1")
    )

    assert sorted(table.read().collect()) == [("", 1, 0), ("a", 1, 9), ("a", 2, 0)]
    assert len(untouched_files) == 2 and untouched_files < list_partition_files(table)
    assert [folder.split("/")[-2:] for folder in table.unused_folders()] == [
        ["part=a", "id=1"]
    ]
    assert {
        part
        for part, revision in table.revisions().items()
        if revision != old_revisions[part]
    } == {"a"}
    with pytest.raises(SchemaMismatchError):
        StoredTable(spark, tmp_path, "t", "part").replace_partitions(
            make_batch(), "a".__eq__
        )


@pytest.mark.parametrize("size", [0, 50])
def test_write_collects_metrics_without_committing(spark, tmp_path, size):
    table = StoredTable(spark, tmp_path, "t", "part", sort_by=["id"])
    df = spark.range(size).selectExpr("string(id % 3) AS part", "id")
    write_result = table.write(df, {"all": "count(*)", "small": "count_if(id < 10)"})
    assert (
        write_result.figures == {"all": size, "small": min(size, 10)}
        and not table.version()
    )


def test_compaction_skips_large_folder_until_its_size_would_double(spark, tmp_path):
    def make_batch(start, stop):
        return spark.range(start, stop).selectExpr("'a' AS part", "xxhash64(id) AS id")

    table = StoredTable(spark, tmp_path, "t", "part", sort_by=["id"])
    table.append(make_batch(5, 20_000))
    large_batch_files = list_partition_files(table)
    for i in range(5):
        table.append(make_batch(i, i + 1))
        table.compact(max_folders=3)
    assert (
        large_batch_files < list_partition_files(table)
        and len(list_partition_files(table)) <= 3
    )
    assert table.read().distinct().count() == table.read().count() == 20_000


def test_failed_or_invalid_writes_are_not_visible_to_readers(spark, tmp_path):
    table = StoredTable(spark, tmp_path, "t", key=["id"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(spark, ("a", 1)))

    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "if(id = 3, raise_error('stop'), id) AS id"
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df)
    with pytest.raises(DuplicateKeyError):
        table.replace(rows(spark, ("a", None), ("b", None)))
    with pytest.raises(SchemaMismatchError):
        table.append(spark.range(1))
    assert content(table) == {1: "a"}


def test_hash_collisions_are_not_treated_as_duplicate_keys(spark, tmp_path):
    table = StoredTable(spark, tmp_path, "t", key=["a", "b"])
    table.replace(make_df(spark, "a string, b string", [("x", None), (None, "x")]))
    assert table.read().count() == 2


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    table = StoredTable(spark, tmp_path, "t", "part", key=["id"])
    table.replace(rows(spark))
    assert table.read().dtypes == [("part", "string"), ("id", "int")]
    table.append(rows(spark, ("a", 1)))
    assert content(table) == {1: "a"}


def test_direct_parquet_read_fails_instead_of_returning_duplicates(spark, tmp_path):
    table = StoredTable(spark, tmp_path, "t", "part")
    table.replace(rows(spark, ("a", 1)))
    table.replace(rows(spark, ("a", 2)))
    for reader in (spark.read, spark.read.schema("id int")):
        with pytest.raises(Exception, match="READ-WITH-StoredTable"):
            reader.parquet(table.path).collect()
    with pytest.raises(pa.ArrowInvalid, match="READ-WITH-StoredTable"):
        pq.read_table(table.path)
    table.export(tmp_path / "plain")
    assert pq.read_table(tmp_path / "plain").to_pylist() == [{"id": 2, "part": "a"}]


def test_arbitrary_strings_round_trip_as_partition_values(spark, tmp_path):
    values = dict(enumerate(["", "007", "a/b=c", "50%"]))
    table = StoredTable(spark, tmp_path, "t", "part")
    table.replace(rows(spark, *((value, row_id) for row_id, value in values.items())))
    assert content(table) == values and table.partitions() == set(values.values())


def test_latest_version_lookup_needs_few_existence_checks(spark, tmp_path, monkeypatch):
    writer = StoredTable(spark, tmp_path, "t", "part")
    writer.replace(rows(spark, ("a", 1)))
    for _ in range(99):
        writer.drop_partitions(lambda part: False)
    original_has, calls = Folder.has, []
    monkeypatch.setattr(
        Folder, "has", lambda *args: calls.append(args) or original_has(*args)
    )
    monkeypatch.delattr(Folder, "names")
    assert StoredTable(spark, tmp_path, "t").version() == 100
    assert len(calls) <= 14
