"""Tests for reading gzip CSV files. The malformed files are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, size, spark_partition_id

from eventlake.datasets import LOAD_COLUMNS, LOCATIONS
from eventlake.models.base import LoadStats, load_base, write_base
from eventlake.quality.landed import column_coverage, split_rejects
from eventlake.sources import gzip_csv, landing
from eventlake.storage.store import Store
from tests.helpers import LOADED_AT, assert_rows, make_df, gzip_text


def create_files_df(spark, bodies: dict[str, bytes], source: str = "locations"):
    rows = [(source, name, body) for name, body in bodies.items()]
    return make_df(spark, rows, "source_name string, file_name string, body binary")


def read(spark, bodies: dict[str, bytes], columns=("id", "note"), **options):
    return gzip_csv.records(
        gzip_csv.scan_files(create_files_df(spark, bodies), columns, **options)
    )


def test_files_are_unioned_by_column_name(spark):
    records_df = read(
        spark,
        {
            "a": gzip_text(
                'ID,Note\n1,"x, ""y"""\n\n2,"two\r\nlines"\n3\n4,,\n5,""\n NULL ,\\'
            ),
            "b": gzip_text(
                '\N{BYTE ORDER MARK}\r\n"note",id,NOTE,more\r\nn,10,again,\r\nm,11,,too\r\n'
            ),
        },
    )
    assert records_df.columns == [
        "id",
        "note",
        "other_columns",
        "source_file",
        "line_no",
    ]
    expected = [
        ("1", 'x, "y"', None, "a", 1),
        ("2", "two\r\nlines", None, "a", 2),
        ("5", None, None, "a", 3),
    ]
    expected += [
        (" NULL ", "\\", None, "a", 4),
        ("10", "n", [("note_1", "again"), ("more", None)], "b", 1),
    ]
    assert_rows(
        records_df,
        [*expected, ("11", "m", [("note_1", None), ("more", "too")], "b", 2)],
    )


@pytest.mark.parametrize("held_bytes", [0, gzip_csv.MAX_BUFFER_BYTES])
def test_text_is_preserved_across_block_boundaries(spark, held_bytes):
    note = 'a\r\nb"c\N{CLOUD WITH TORNADO}\r\r\nd'
    line = '2,"' + note.replace('"', '""') + '"\r\n'
    bodies = {
        str(offset): gzip_text(
            f"id,note\n1,{'x' * (gzip_csv.BLOCK_BYTES - 11 - offset)}\n{line}3,end\r\n"
        )
        for offset in range(len(line.encode()) + 1)
    }
    records_df = (
        read(spark, bodies, held_bytes=held_bytes)
        .filter("line_no > 1")
        .select("id", "note")
    )
    assert_rows(records_df, [("2", note), ("3", "end")] * len(bodies))


@pytest.mark.parametrize("held_bytes", [0, gzip_csv.MAX_BUFFER_BYTES])
def test_corrupt_file_yields_no_records(spark, held_bytes):
    valid_gzip = gzip_text("id\n" + "".join(f"{number}\n" for number in range(300_000)))
    wrong_checksum = valid_gzip[:-8] + bytes(4) + valid_gzip[-4:]
    two_members = gzip_text("id\n1\n") + gzip_text("2\n")
    bodies = {
        "cut": valid_gzip[:-9],
        "checksum": wrong_checksum,
        "plain": b"id\n1\n",
        "members": two_members,
    }
    records_df = read(spark, bodies, ["id"], held_bytes=held_bytes)
    assert_rows(records_df, [("1", None, "members", 1), ("2", None, "members", 2)])


def test_header_without_trailing_newline_is_readable(spark):
    scanned_df = gzip_csv.scan_files(
        create_files_df(
            spark, {"a": gzip_text("id,note"), "b": gzip_text("\N{BYTE ORDER MARK}")}
        ),
        ["id"],
    )
    expected = [("a", "header", ["id", "note"]), ("b", "unreadable", None)]
    assert_rows(scanned_df.select("file_name", "kind", "header"), expected)


def test_invalid_encoding_and_quoting_do_not_fail_load(spark):
    bodies = {
        "latin": gzip.compress(b"id,note\n1,caf\xe9\n\xe9\n"),
        "quote": gzip_text('id,note\n2,5" hail\n3,"open'),
    }
    records_df = read(spark, bodies).filter(col("id") < "3").select("id", "note")
    assert_rows(records_df, [("1", "caf\N{REPLACEMENT CHARACTER}"), ("2", '5" hail')])


def test_record_larger_than_block_is_read_without_truncation_or_duplicates(spark):
    preceding_count = 2 * gzip_csv.BLOCK_BYTES // 1000
    oversized_note = "é\n" * gzip_csv.BLOCK_BYTES
    text = (
        "id,note\nshort\n"
        + f"1,{'x' * 1000}\n" * preceding_count
        + f'2,"{oversized_note}"\nshort\n3,end\n'
    )
    scanned_df = gzip_csv.scan_files(
        create_files_df(spark, {"a": gzip_text(text)}), ["note"]
    )
    sizes_df = scanned_df.groupBy("kind", length("fields.note")).agg(
        F.count("*"), F.max("line_no")
    )
    expected_records = [
        ("record", 1000, preceding_count, preceding_count),
        ("record", len(oversized_note), 1, preceding_count + 1),
        ("record", 3, 1, preceding_count + 2),
    ]
    assert_rows(
        sizes_df,
        [("header", None, 1, None), ("short", None, 2, None), *expected_records],
    )


def test_rejected_records_are_quarantined_with_raw_text(spark, tmp_path):
    files_df = create_files_df(
        spark, {"a": gzip_text('id,note\n1,ok\n"only\none"\n2,a,b\n'), "b": b""}
    )
    split = split_rejects(files_df, str(tmp_path / "split"), ["id"])
    assert_rows(
        split.good.select("file_name", "fields.*"), [("a", "1", [("note", "ok")])]
    )
    assert_rows(
        split.quarantine.drop("source_name"),
        [("a", '"only\none"', "short"), ("a", "2,a,b", "long")],
    )
    assert_rows(split.unreadable_files, [("locations", "b")])


def test_load_base_preserves_all_columns_and_overwrites_table(spark, tmp_path):
    store = Store(spark, str(tmp_path / "base"))
    bodies = {
        "a.csv.gz": gzip_text("EVENT_ID,Odd `name`.x,LINE_NO,\n1,a,b,c\n"),
        "a.txt": gzip_text("EVENT_ID\n9\n"),
    }
    folder = landing.write_landing_folder(
        create_files_df(spark, bodies), str(tmp_path / "land [ing]")
    )
    first_load_df = load_base(store, LOCATIONS, folder)
    other_columns = {"odd `name`.x": "a", "line_no": "b", "": "c"}
    assert first_load_df.first()[len(LOCATIONS.columns) : -1] == (
        other_columns,
        "a.csv.gz",
        1,
    )
    properties = store.snapshot().properties("base_locations")
    assert properties == {"layer": "base", "raw_dataset": "locations", "grain": "row"}

    load_base(store, LOCATIONS, folder, pattern=f"{tmp_path}/land*/*/?.txt")
    assert_rows(store.read("base_locations").select("event_id"), [["9"]])


def test_thousands_of_unknown_columns_do_not_change_schema(spark, tmp_path):
    def make_wide_csv(file_index: int) -> bytes:
        return gzip_text(
            ",".join(f"junk{file_index}_{column_index}" for column_index in range(1000))
            + "\n"
            + "x," * 999
            + "\n"
        )

    bodies = {f"whole{n}.csv.gz": make_wide_csv(n) for n in range(3)} | {
        f"cut{n}.csv.gz": make_wide_csv(n)[:-4] for n in range(3, 9)
    }
    folder = landing.write_landing_folder(
        create_files_df(spark, bodies), str(tmp_path / "landing")
    )
    base_df = load_base(Store(spark, str(tmp_path / "base")), LOCATIONS, folder)
    assert base_df.columns == [*LOCATIONS.columns, "other_columns", *LOAD_COLUMNS]
    assert_rows(base_df.select(size("other_columns")), [[1000]] * 3)
    coverage_df = (
        column_coverage(create_files_df(spark, bodies))
        .groupBy("files", "filled", "empty", "absent")
        .count()
    )
    assert_rows(coverage_df, [(1, 1, 0, 2, 2997), (1, 0, 1, 2, 3)])


def test_load_reads_only_files_listed_in_manifest(spark, tmp_path):
    bodies = {name: gzip_text(f"EVENT_ID\n{name}\n") for name in ("named", "stray")}
    folder = landing.write_landing_folder(
        create_files_df(spark, bodies), str(tmp_path / "landing")
    )
    manifest_rows = [
        {"source_name": "locations", "file_name": name}
        for name in ("named", "named", "missing", "..", None)
    ]
    transaction = Store(spark, str(tmp_path / "base")).begin()
    files_df = landing.locate_files(
        make_df(spark, manifest_rows, "file_tracker"), folder
    )
    assert write_base(transaction, LOCATIONS, files_df, LOADED_AT) == LoadStats(
        files=1, readable_files=1, records=1
    )
    assert_rows(transaction.read("base_locations").select("event_id"), [["named"]])


def test_load_without_files_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_base(Store(spark, str(tmp_path / "base")), LOCATIONS, str(tmp_path))


def test_each_large_file_gets_its_own_partition(spark):
    files_df, count = landing.repartition_by_size(
        spark.range(40, numPartitions=1).withColumn("bytes", lit(1 << 30))
    )
    assert (count, files_df.select(spark_partition_id()).distinct().count()) == (40, 40)


def test_write_landing_folder_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="Not a file path"):
        landing.write_landing_folder(
            create_files_df(spark, {"../../outside": b""}), str(tmp_path / "landing")
        )
    assert not (tmp_path / "outside").exists()
