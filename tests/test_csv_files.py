"""Tests for reading CSV files with per-file headers. The malformed lines are synthetic."""

import gzip
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tests.compare import assert_rows, collect_sorted_rows
from tests.inputs import NOON, make_dataframe
from tillhouse.sources.csv_files import CsvFolder, WholeFiles, read_uniform_csv


def files(spark, **contents: str) -> WholeFiles:
    rows = [
        {"file_name": name, "arrived_at": NOON, "content": text}
        for name, text in contents.items()
    ]
    return WholeFiles(make_dataframe(spark, rows, "pos_files"))


def test_each_file_is_parsed_with_its_own_header(spark):
    source = files(spark, a="u,v\nu1,v1\n", b="V,u,w,U\r\nv2,u2,w2,second\r\n")
    assert_rows(
        source.records(["u", "v"]),
        [("u1", "v1", None, None, "a"), ("u2", "v2", [("w", "w2")], None, "b")],
    )


def test_lines_with_wrong_field_count_are_kept_as_corrupt_records(spark):
    records = (
        files(spark, a="\ufeff \n\ru,v\r1\n1,2,\n\nu,v\n,")
        .records(["u", "v"])
        .select("u", "v", "corrupt_record")
    )
    assert_rows(
        records,
        [("1", None, "1"), ("1", "2", "1,2,"), ("u", "v", None), (None, None, None)],
    )


def test_commas_are_escaped_only_in_fully_quoted_fields(spark):
    lines = ['"a,b", c ', '"say ""hi""",""', '5" cup,"open', f'"{"x," * 50_000}",y']
    records = (
        files(spark, a="\n".join(['"u",v', *lines]))
        .records(["u", "v"])
        .select("u", "v", "corrupt_record")
    )
    expected = [
        ("a,b", " c "),
        ('say "hi"', None),
        ('5" cup', '"open'),
        ("x," * 50_000, "y"),
    ]
    assert_rows(records, [(*fields, None) for fields in expected])


@pytest.mark.parametrize("whole_file_bytes", [0, 1000])
def test_reads_compressed_files_and_invalid_utf8(spark, tmp_path, whole_file_bytes):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"u,v\n1,2\n"))
    (tmp_path / "b.csv").write_bytes("u,v\nñ,4\n".encode("latin-1"))
    records = CsvFolder(spark, str(tmp_path), whole_file_bytes).records(["u", "v"])
    assert_rows(
        records.select("u", "v", "corrupt_record"),
        [("1", "2", None), ("\ufffd", "4", None)],
    )


def test_headers_are_detected_without_fully_reading_large_files(spark, tmp_path):
    body = "1,2\n" * 100_000
    (tmp_path / "a b.csv").write_text("\ufeff" + " \r\n" * 3000 + f'u,"v,é"\r\n{body}')
    (tmp_path / "blank.csv").write_text("\n" * 300_000)
    (tmp_path / "short.csv").write_text("w\n1\n")
    prefix_reader, full_reader = (
        CsvFolder(spark, str(tmp_path), head_bytes=size) for size in (1000, 10**9)
    )
    assert collect_sorted_rows(prefix_reader.headers()) == collect_sorted_rows(
        full_reader.headers()
    )
    assert prefix_reader.column_names() == ["u", "v,é", "w"]
    assert "MapInArrow" in prefix_reader.headers()._jdf.queryExecution().toString()


def test_uniform_reader_infers_schema_and_captures_corrupt_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a b,n,k\nx,1,p\ny,2\nz,3,q,extra\n")
    df = read_uniform_csv(spark, str(tmp_path), infer_schema=True, corrupt_column="bad")
    assert df.dtypes == [
        ("a b", "string"),
        ("n", "int"),
        ("k", "string"),
        ("bad", "string"),
    ]
    assert_rows(
        df, [("x", 1, "p", None), ("y", 2, None, "y,2"), ("z", 3, "q", "z,3,q,extra")]
    )


def test_uniform_reader_rejects_mismatched_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("u,v\n1,2\n")
    (tmp_path / "b.csv").write_text("v,u\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_uniform_csv(spark, str(tmp_path)).collect()
