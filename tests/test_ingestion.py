"""Tests for landing folders and ingestion. All malformed records are synthetic."""

import gzip
import os

import pytest

from tests.support import collect_as_map, configured, write_landing_file, collect_rows
from tillworks.plans import archive, ingestion
from tillworks.sources import landing as landing_folders
from tillworks.sources.landing import (
    list_landing_folder,
    read_files,
    write_landing_folder,
)
from tillworks.sources.schemas import RAW_TABLES
from tillworks.sources.storage import ScratchSpace
from tillworks.sources.warehouse import Warehouse

SELLERS = "raw_market_sellers"


def read_seller_ids(spark, warehouse):
    return sorted(
        row.seller_id for row in Warehouse(spark, warehouse).read(SELLERS).collect()
    )


def read_landing_folder(landing, scratch):
    return read_files(list(list_landing_folder(scratch.spark, landing)), scratch)


def test_lines_round_trip_through_landing_folder(spark, sources, tmp_path):
    lines = Warehouse(spark, source=sources["awkward"]).read("landing_lines")
    edge_case_lines = spark.sql(
        "VALUES ('', '', 1L, 'h'), ('a/b:c[1]*', 'é/../x', -4L, '\\uFEFFx'), ('f', 'g', 2L, 'x\\r')"
    )
    lines = lines.filter(f"feed = '{SELLERS}'").union(edge_case_lines)
    write_landing_folder(lines, str(tmp_path / "landing"), lines_per_piece=3)
    with ScratchSpace(spark) as scratch:
        assert collect_rows(
            read_landing_folder(str(tmp_path / "landing"), scratch)
        ) == collect_rows(lines)


def test_replayed_files_are_plain_csv(spark, tmp_path):
    lines = spark.sql("VALUES ('f', 'a.csv', 2L, '1,2'), ('f', 'a.csv', 1L, 'x,y')")
    write_landing_folder(
        lines.toDF("feed", "file_name", "line_no", "line_text"), f"{tmp_path}/l"
    )
    assert [path.read_text() for path in tmp_path.rglob("part-*")] == ["x,y\n1,2\n"]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    landing = write_landing_file(
        tmp_path, SELLERS, "big.csv", *(f"{n}" * (n % 5) for n in range(2, 5000))
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2k"}), ScratchSpace(
        spark
    ) as scratch:
        lines = collect_as_map(
            read_landing_folder(landing, scratch), "line_no", "line_text"
        )
    assert lines == {1: "header"} | {n: f"{n}" * (n % 5) for n in range(2, 5000)}


def test_ingest_handles_crlf_gzip_and_subfolders(spark, tmp_path, warehouse):
    landing = write_landing_file(
        tmp_path / "landing", SELLERS, "day 1/a.csv", "a,1,x,Y"
    )
    folder = tmp_path / "landing" / SELLERS
    (folder / "b.csv.gz").write_bytes(
        gzip.compress(b"\xef\xbb\xbfheader\r\nb,1,x,ABCDE\r\n")
    )
    (folder / ".uploading.csv").write_text("header\nunfinished")
    audit = ingestion.ingest(spark, landing, warehouse, feeds=[SELLERS])
    assert collect_as_map(audit, "file_name", "rows_loaded") == {
        "day 1/a.csv": 1,
        "b.csv.gz": 1,
    }


@pytest.mark.parametrize(
    ("multiline", "cities"), [(True, {("new\ntown",): 1}), (False, {})]
)
def test_embedded_newline_requires_multiline_option(
    spark, tmp_path, warehouse, multiline, cities
):
    landing = write_landing_file(
        tmp_path / "landing", SELLERS, "1.csv", 'a,1,"new', 'town",Y'
    )
    ingestion.ingest(spark, landing, warehouse, feeds=[SELLERS], multiline=multiline)
    assert (
        collect_rows(Warehouse(spark, warehouse).read(SELLERS), "seller_city") == cities
    )


def test_malformed_record_fails_only_its_own_file(spark, tmp_path, warehouse, caplog):
    landing = write_landing_file(
        tmp_path / "landing", SELLERS, "good.csv", "a,01001,x,Y", "a,01001,x,Y"
    )
    write_landing_file(
        tmp_path / "landing", SELLERS, "bad.csv", "b,1,x,Y", "c,1,x,TOO LONG", "d"
    )
    write_landing_file(tmp_path / "landing", SELLERS, "header-only.csv")
    write_landing_file(tmp_path / "landing", "returns", "good.csv", "1")
    assert set(collect_rows(ingestion.ingest(spark, landing, warehouse))) == {
        (SELLERS, "good.csv", 2, 0, None, "loaded", 2),
        (SELLERS, "bad.csv", 3, 2, 3, "failed", 0),
        (SELLERS, "header-only.csv", 0, 0, None, "loaded", 0),
        ("returns", "good.csv", 1, 1, 2, "failed", 0),
    }
    store = Warehouse(spark, warehouse)
    assert f"{SELLERS}/bad.csv: line 3 cannot load" in caplog.text
    assert all(map(store.exists, RAW_TABLES))
    assert collect_rows(store.read(SELLERS)) == {("a", "01001", "x", "Y"): 2}
    quarantined = store.read(ingestion.QUARANTINED_FILES).filter(
        "file_name = 'bad.csv'"
    )
    assert collect_as_map(quarantined, "line_no", "reason") == {
        1: None,
        2: None,
        3: "too_long",
        4: "bad_fields",
    }


def test_new_files_load_exactly_once_across_a_crash(
    spark, tmp_path, warehouse, crash_on
):
    landing = write_landing_file(tmp_path / "landing", SELLERS, "1.csv", "a,,,")
    write_landing_file(
        tmp_path / "landing", "raw_market_category_translation", "1.csv", "lar,home"
    )
    with crash_on("raw_market_category_translation"):
        ingestion.ingest_new_files(spark, landing, warehouse)
    assert read_seller_ids(spark, warehouse) == ["a"]
    write_landing_file(tmp_path / "landing", SELLERS, "2.csv", "b,,,")
    for _ in range(2):
        assert ingestion.ingest_new_files(spark, landing, warehouse).count() == 3
        assert read_seller_ids(spark, warehouse) == ["a", "b"]
    assert (
        Warehouse(spark, warehouse).read("raw_market_category_translation").count() == 1
    )


def test_ingested_file_is_not_reread(spark, tmp_path, warehouse):
    landing = write_landing_file(tmp_path / "landing", SELLERS, "1.csv")
    gzip_path = tmp_path / "landing" / SELLERS / "2.csv.gz"
    gzip_path.write_bytes(gzip.compress(b"header\na,,,\n"))
    ingestion.ingest(spark, landing, warehouse, feeds=[SELLERS])
    # Corrupt the file so that any read would fail, but preserve its size and modification time.
    original_stat = gzip_path.stat()
    gzip_path.write_bytes(b"?" * original_stat.st_size)
    os.utime(gzip_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_landing_file(tmp_path / "landing", SELLERS, "it's 3 [new]+%.csv", "b,,,")
    ingestion.ingest_new_files(spark, landing, warehouse)
    assert read_seller_ids(spark, warehouse) == ["a", "b"]


def test_interrupted_batch_resumes_without_original_files(
    spark, tmp_path, warehouse, crash_on
):
    landing = write_landing_file(tmp_path / "landing", SELLERS, "1.csv", "a,,,", "b,,,")
    with crash_on(ingestion.AUDIT):
        ingestion.ingest_new_files(spark, landing, warehouse)
    with crash_on(SELLERS):
        ingestion.ingest_new_files(spark, landing, warehouse)
    write_landing_file(tmp_path / "landing", SELLERS, "1.csv", "c,,,")
    assert ingestion.ingest_new_files(spark, landing, warehouse).count() == 2
    assert read_seller_ids(spark, warehouse) == ["a", "b", "c"]


def test_same_name_and_empty_files_are_not_silently_skipped(
    spark, tmp_path, warehouse, caplog
):
    folders = [write_landing_file(tmp_path / "inbox", SELLERS, "daily.csv", "a,,,")]
    ingestion.ingest_new_files(spark, folders, warehouse)
    write_landing_file(tmp_path / "inbox", SELLERS, "daily.csv", "b,,,")
    folders.append(
        write_landing_file(tmp_path / "transfer é", SELLERS, "daily.csv", "c,,,")
    )
    (tmp_path / "inbox" / SELLERS / "nothing.csv").touch()
    for _ in range(2):
        audit = ingestion.ingest_new_files(spark, folders, warehouse)
        expected = {("daily.csv", "loaded", 1): 3, ("nothing.csv", "empty", 0): 1}
        assert collect_rows(audit, "file_name", "status", "rows_loaded") == expected
        assert read_seller_ids(spark, warehouse) == ["a", "b", "c"]
    assert caplog.text.count("nothing.csv is empty") == 1


def test_files_are_ingested_in_bounded_batches(spark, tmp_path, warehouse, monkeypatch):
    monkeypatch.setattr(landing_folders, "FILES_PER_BATCH", 2)
    landing = str(tmp_path / "landing")
    for name in "abc":
        write_landing_file(tmp_path / "landing", SELLERS, f"{name}.csv", f"{name},,,")
    ingestion.ingest(spark, landing, warehouse, mode="overwrite", feeds=[SELLERS])
    for name in "def":
        write_landing_file(tmp_path / "landing", SELLERS, f"{name}.csv", f"{name},,,")
    assert ingestion.ingest_new_files(spark, landing, warehouse).count() == 6
    assert read_seller_ids(spark, warehouse) == list("abcdef")
    assert Warehouse(spark, warehouse).writes_since_overwrite(ingestion.AUDIT) == 4


def test_long_multiline_record_loads_and_unclosed_quote_fails_file(
    spark, tmp_path, warehouse
):
    long_name = "\n".join(['""x"",y', ""] * 6000)
    landing = write_landing_file(
        tmp_path / "landing", "raw_customers", "long.csv", f'a,,"{long_name}",,'
    )
    write_landing_file(
        tmp_path / "landing", "raw_customers", "open.csv", 'b,,"open,,', *["c,,,,"] * 99
    )
    audit = ingestion.ingest_new_files(spark, landing, warehouse)
    assert collect_as_map(audit, "file_name", "status") == {
        "long.csv": "loaded",
        "open.csv": "failed",
    }
    customers = Warehouse(spark, warehouse).read("raw_customers")
    assert collect_as_map(customers, "customer_id", "last_name") == {
        "a": long_name.replace('""', '"')
    }


def test_create_raw_tables_preserves_existing_tables(spark, tmp_path, warehouse):
    landing = write_landing_file(tmp_path / "landing", SELLERS, "1.csv", "a,,,")
    ingestion.ingest(spark, landing, warehouse, feeds=[SELLERS])
    counts = collect_as_map(
        ingestion.create_raw_tables(spark, warehouse), "table_name", "row_count"
    )
    assert counts == dict.fromkeys(RAW_TABLES, 0) | {SELLERS: 1}


def test_missing_landing_folder_raises(spark, tmp_path, warehouse):
    with pytest.raises(FileNotFoundError):
        ingestion.ingest(spark, str(tmp_path / "nowhere"), warehouse, mode="overwrite")


def test_rejected_lines_are_logged_with_unique_ids(spark, sources, warehouse):
    archive.log_rejected_lines(spark, sources["awkward"], warehouse)
    log = Warehouse(spark, warehouse, sources["awkward"]).read("agent_activity_log")
    summaries = collect_as_map(log, "log_id", "summary")
    assert len(summaries) > 25
    assert max(map(len, summaries.values())) == 500
