from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import make_arrow_table, configured, collect_rows, write_source
from tillworks.session import SKEW_SETTINGS
from tillworks.sources.storage import ScratchSpace, StoragePath, new_checkpoint_path
from tillworks.sources.warehouse import MissingTableError, Warehouse

SELLERS = "raw_market_sellers"


def ids(df):
    return sorted(row[0] for row in df.collect())


def test_read_returns_latest_overwrite_and_subsequent_appends(spark, warehouse):
    store = Warehouse(spark, warehouse)
    store.append("t", spark.range(0, 2))
    snapshot_df = store.read("t")
    store.overwrite("t", spark.range(5, 7))
    store.append("t", spark.range(6, 8))
    assert ids(Warehouse(spark, warehouse).read("t")) == [5, 6, 6, 7]
    assert ids(snapshot_df) == [0, 1]
    assert len(store.unused_folders("t")) == 1


def test_failed_or_unpublished_writes_are_not_visible(spark, warehouse):
    store = Warehouse(spark, warehouse)
    store.draft("t", spark.range(9))
    with pytest.raises(MissingTableError):
        store.read("t")
    store.overwrite("t", spark.range(2))
    with pytest.raises(PySparkException):
        store.overwrite(
            "t", spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id")
        )
    assert ids(store.read("t")) == [0, 1]


def test_tagged_append_is_idempotent_after_overwrite(spark, warehouse):
    store = Warehouse(spark, warehouse)
    store.append("t", spark.range(1), tag="batch-0")
    store.overwrite("t", store.read("t"))
    store.append("t", spark.range(1), tag="batch-0")
    assert ids(store.read("t")) == [0]


def test_compaction_limits_directories_and_commit_markers_read(
    spark, warehouse, monkeypatch
):
    store = Warehouse(spark, warehouse)
    for n in range(200):
        store.append("t", spark.range(n, n + 1, numPartitions=1), tag=f"batch-{n}")
    for n in (0, 100, 199):
        store.append("t", spark.range(1), tag=f"batch-{n}")

    listed_names = []
    original_names = StoragePath.names

    def spy_names(path, pattern):
        listed_names.extend(original_names(path, pattern))
        return original_names(path, pattern)

    monkeypatch.setattr(StoragePath, "names", spy_names)
    df = store.read("t")
    assert ids(df) == list(range(200))
    assert (
        len({Path(file).parent for file in df.inputFiles()}) == 10
        and len(listed_names) == 10
    )


def test_upsert_replaces_only_earlier_rows_with_matching_keys(spark, warehouse):
    store = Warehouse(spark, warehouse)
    writes = [
        ("append", "(1), (1), (2), (3), (NULL)"),
        ("upsert", "(1), (4), (4)"),
        ("append", "(1), (2)"),
        ("upsert", "(2), (4)"),
    ]
    for write_index, (mode, keys) in enumerate(writes):
        df = spark.sql(f"SELECT *, {write_index} AS n FROM VALUES {keys}")
        store.publish(store.draft("t", df), mode)
    assert collect_rows(store.read("t")) == dict.fromkeys(
        [(3, 0), (None, 0), (1, 1), (1, 2), (2, 3), (4, 3)], 1
    )


def test_warehouse_init_does_not_modify_spark_conf(spark, warehouse):
    with configured(spark, SKEW_SETTINGS):
        for key in SKEW_SETTINGS:
            spark.conf.unset(key)
        original_conf = spark.conf.getAll
        Warehouse(spark, warehouse)
        assert spark.conf.getAll == original_conf


def test_writes_to_source_table_leave_source_data_unchanged(spark, tmp_path, warehouse):
    source = write_source(tmp_path / "source", raw_market_sellers=[("a",)])
    store = Warehouse(spark, warehouse, source)
    store.create(SELLERS)
    appended_df = store.append(SELLERS, store.read(SELLERS).replace("a", "b"))
    assert ids(store.read(SELLERS)) == ["a", "b"]
    store.overwrite(SELLERS, appended_df)
    assert ids(store.read(SELLERS)) == ["b"]
    assert ids(Warehouse(spark, source=source).read(SELLERS)) == ["a"]


def test_supports_partitioned_source_table(spark, tmp_path, warehouse):
    partition_dir = tmp_path / "source" / f"{SELLERS}.parquet" / "loaded_on=2025-01-01"
    partition_dir.mkdir(parents=True)
    pq.write_table(make_arrow_table(SELLERS, [("a",)]), partition_dir / "0.parquet")
    store = Warehouse(spark, warehouse, str(tmp_path / "source"))
    store.append(SELLERS, store.read(SELLERS))
    assert collect_rows(store.read(SELLERS)) == {("a", None, None, None): 2}


def test_creates_empty_table_with_schema(spark, warehouse):
    store = Warehouse(spark, warehouse)
    store.create("raw_orders")
    assert store.read("raw_orders").isEmpty()
    assert dict(store.read("raw_orders").dtypes)["amount"] == "decimal(18,4)"


def test_partitioned_and_json_tables_round_trip(spark, warehouse):
    store = Warehouse(spark, warehouse)
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    df = spark.sql(
        f"VALUES (2024, TIMESTAMP_NTZ '{timestamp}'), (NULL, NULL) t(year, time)"
    )
    store.publish(store.draft("by_year", df, partition_by=["year"]))
    store.overwrite("as_json", df, file_format="json")
    for table in ("by_year", "as_json"):
        assert collect_rows(store.read(table)) == {
            (2024, timestamp): 1,
            (None, None): 1,
        }


def test_publish_rejects_unknown_write_mode(spark, warehouse):
    store = Warehouse(spark, warehouse)
    with pytest.raises(ValueError, match="mode"):
        store.publish(store.draft("t", spark.range(1)), "replace")


def test_scratch_space_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    with ScratchSpace(spark) as scratch:
        assert ids(scratch.save(spark.range(2))) == [0, 1]
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_checkpoint_path(SimpleNamespace(sparkContext=context, conf={}), "scratch")
