"""Streaming restarts, write-once commits, export upserts, sources and publishing."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tillwise.operators.cleaning import clean_sales
from tillwise.plans.upsert import clean_sales_table, upsert_export
from tillwise.sources.raw_sales import MissingColumnsError, read_raw_sales
from tillwise.sources.storage import publish_table, read_published
from tillwise.streaming import commits
from tillwise.streaming.commits import read_committed, write_once


def _split_export(src: str, parts: int) -> list[pa.Table]:
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_write_once_skips_a_replayed_key(spark):
    root = tempfile.mkdtemp(prefix="commits-")
    df = spark.range(5)
    assert write_once(df, root, "000000000007")
    assert not write_once(df, root, "000000000007")
    assert read_committed(spark, root, "id long").count() == 5


def test_upsert_does_not_double_a_redelivered_export(spark, data_root):
    landing, root = tempfile.mkdtemp(prefix="exports-"), tempfile.mkdtemp(prefix="table-") + "/clean"
    pieces = _split_export(f"{data_root}/sf0.001/pharmacy_sales.parquet", 2)
    pq.write_table(pieces[0], f"{landing}/a.parquet")
    assert len(upsert_export(spark, f"{landing}/a.parquet", root)) == 1
    first = clean_sales_table(spark, root).count()
    pq.write_table(pieces[0], f"{landing}/a-again.parquet")  # the same export under a new name
    pq.write_table(pieces[1], f"{landing}/b.parquet")
    written = upsert_export(spark, landing, root)
    assert len(written) == 1
    table = clean_sales_table(spark, root)
    full = clean_sales(read_raw_sales(spark, f"{data_root}/sf0.001/pharmacy_sales.parquet"))
    assert table.count() == full.count() > first
    _same(table.drop("export_id", "export_row"), full)


def test_raw_reader_checks_the_header(spark, data_root):
    d = tempfile.mkdtemp(prefix="raw-")
    table = pq.read_table(f"{data_root}/sf0.001/pharmacy_sales.parquet")
    pq.write_table(table.drop(["quantity"]), f"{d}/missing.parquet")
    with pytest.raises(MissingColumnsError, match="quantity"):
        read_raw_sales(spark, f"{d}/missing.parquet")
    reordered = table.select(list(reversed(table.column_names))).append_column("note", pa.array(["n"] * table.num_rows))
    pq.write_table(reordered, f"{d}/reordered.parquet")
    a = read_raw_sales(spark, f"{d}/reordered.parquet")
    assert a.columns[:2] == ["sale_date_date", "contact_id"] and "note" not in a.columns
    _same(a, read_raw_sales(spark, f"{data_root}/sf0.001/pharmacy_sales.parquet"))


def test_raw_reader_reads_csv_exports(spark, data_root):
    d = tempfile.mkdtemp(prefix="csv-")
    table = pq.read_table(f"{data_root}/sf0.001/pharmacy_sales.parquet")
    table.to_pandas().to_csv(os.path.join(d, "export.csv"), index=False)
    a = read_raw_sales(spark, f"{d}/export.csv", fmt="csv")
    assert a.count() == table.num_rows
    assert clean_sales(a).count() == clean_sales(read_raw_sales(spark, f"{data_root}/sf0.001/pharmacy_sales.parquet")).count()


def test_raw_reader_checks_every_file(spark, data_root):
    d = tempfile.mkdtemp(prefix="raw-")
    first, second = _split_export(f"{data_root}/sf0.001/pharmacy_sales.parquet", 2)
    pq.write_table(first, f"{d}/a.parquet")
    pq.write_table(second.drop(["brand_id"]), f"{d}/b.parquet")
    with pytest.raises(Exception, match="lacks column.*: brand_id"):
        clean_sales(read_raw_sales(spark, d)).collect()


def test_raw_reader_follows_each_csv_header(spark, data_root):
    d = tempfile.mkdtemp(prefix="csv files-")
    first, second = _split_export(f"{data_root}/sf0.001/pharmacy_sales.parquet", 2)
    first.to_pandas().to_csv(f"{d}/a.csv", index=False)
    second.select(list(reversed(second.column_names))).to_pandas().to_csv(f"{d}/b.csv", index=False)
    whole = pa.concat_tables([first, second]).to_pandas()
    os.mkdir(f"{d}/whole")
    whole.to_csv(f"{d}/whole/all.csv", index=False)
    _same(read_raw_sales(spark, f"{d}/*.csv", fmt="csv"), read_raw_sales(spark, f"{d}/whole", fmt="csv"))
    second.drop(["brand_id"]).to_pandas().to_csv(f"{d}/c.csv", index=False)
    with pytest.raises(MissingColumnsError, match="brand_id"):
        read_raw_sales(spark, f"{d}/*.csv", fmt="csv")


def test_upsert_takes_exports_without_row_numbers(spark, data_root):
    d, root = tempfile.mkdtemp(prefix="exports-"), tempfile.mkdtemp(prefix="table-") + "/clean"
    table = pq.read_table(f"{data_root}/sf0.001/pharmacy_sales.parquet").drop(["__index_level_0__"])
    pq.write_table(table, f"{d}/a.parquet")
    assert len(upsert_export(spark, d, root)) == 1 and upsert_export(spark, d, root) == []
    _same(clean_sales_table(spark, root).drop("export_id", "export_row"), clean_sales(read_raw_sales(spark, d)))


def test_publish_refuses_then_versions(spark):
    root = tempfile.mkdtemp(prefix="pub-") + "/table"
    publish_table(spark.range(3), root)
    with pytest.raises(FileExistsError):
        publish_table(spark.range(4), root)
    publish_table(spark.range(4), root, overwrite=True)
    assert read_published(spark, root).count() == 4


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_clean_sales_round_trip(spark, data_root, fmt):
    from tillwise.sources.sales_io import read_sales, write_sales

    clean = clean_sales(read_raw_sales(spark, f"{data_root}/odd/pharmacy_sales.parquet"))
    root = tempfile.mkdtemp(prefix="sales-") + "/clean"
    write_sales(clean, root, fmt)
    back = read_sales(spark, root, fmt)
    assert back.schema == clean.schema or back.dtypes == clean.dtypes
    _same(back, clean)


def test_lines_of_many_exports_are_written_unsorted(spark, tmp_path, monkeypatch):
    """One task has the lines of 40 exports, more than it keeps files open for."""
    before, seen, write = spark.conf.get(commits.OPEN_FILES), [], DataFrameWriter.parquet

    def parquet(self, *args, **kwargs):
        seen.append(int(spark.conf.get(commits.OPEN_FILES)))
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    lines = spark.range(4000, numPartitions=1).selectExpr("id", "concat('e', id % 40) AS export")
    root = str(tmp_path / "lines")
    assert len(commits.write_each_once(lines, root, "export")) == 40
    assert commits.write_each_once(lines, root, "export") == []
    assert seen and min(seen) > 0 and spark.conf.get(commits.OPEN_FILES) == before
    assert sorted(map(tuple, commits.read_committed(spark, root, lines.schema).collect())) == sorted(map(tuple, lines.collect()))
