"""Delivered CSV files read in pieces of any size, against Python's CSV reader."""

import csv
import io
import os
import random

import pytest

from tillroll.plans import jobs
from tillroll.schemas import TRANSACTION_COLUMNS
from tillroll.sources.csv_blocks import read_deliveries


def made_up_file(seed, rows=400, end="\n"):
    """Rows whose descriptions are full of quotes, commas and line breaks, made up for these tests."""
    draw = random.Random(seed)
    texts = ["MUG", '12" TALL', "RED, BLUE", "TWO\nLINES", '"\n"\n\n"', 'A\n"B",\nC\r\nD', "", "LONG\n" * 60, "CR\rIN IT", "back\\slash"]
    out = io.StringIO(newline="")
    writer = csv.writer(out, lineterminator=end)
    writer.writerow(TRANSACTION_COLUMNS)
    for k in range(rows):
        writer.writerow([f"{k:06}", "10001", draw.choice(texts), k, "1/2/2026 9:00", draw.choice(["1.5", "NaN", ""]), 7, "UK"])
    return out.getvalue()


def write(folder, files):
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as out:
            out.write(text)
    return folder


@pytest.fixture
def small_pieces(spark):
    before = {c: spark.conf.get(c) for c in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    yield lambda size: [spark.conf.set(c, size) for c in before]
    for c, value in before.items():
        spark.conf.set(c, value)


@pytest.mark.parametrize("size", ["97b", "1000b", "1m"])
def test_no_record_is_split_wherever_the_pieces_end(spark, scratch_dir, small_pieces, size):
    files = {"one.csv": made_up_file(1), "two.csv": made_up_file(2, 50, "\r\n"), "few.csv": made_up_file(3, 1), "none.csv": made_up_file(4, 0)}
    folder = write(os.path.join(scratch_dir, "in"), files)
    small_pieces(size)
    accepted, unreadable = read_deliveries(spark, folder)
    expected = [(row[0], row[2] or None, int(row[3])) for text in files.values() for row in list(csv.reader(io.StringIO(text, newline="")))[1:]]
    assert unreadable.count() == 0
    found = accepted.select("InvoiceNo", "Description", "Quantity").collect()
    assert sorted(((r[0], r[1] or None, r[2]) for r in found), key=str) == sorted(expected, key=str)
    if size == "97b":
        assert spark.read.text(folder).rdd.getNumPartitions() > 20


def test_records_that_do_not_fit_keep_their_text(spark, scratch_dir):
    head = ",".join(TRANSACTION_COLUMNS) + "\n"
    lines = ["1,A,MUG,1,1/1/2026 9:00,1.5,7,UK", "2,A,MUG,one,1/1/2026 9:00,1.5,7,UK", '3,"A\nB",C', "", "4,A,MUG,1,1/1/2026 9:00,free,7,UK,x"]
    accepted, unreadable = read_deliveries(spark, write(os.path.join(scratch_dir, "in"), {"a.csv": head + "\n".join(lines) + "\n"}))
    assert [r.InvoiceNo for r in accepted.collect()] == ["1"]
    assert sorted(r.record for r in unreadable.collect()) == sorted(lines[1:])


def test_another_header_is_an_error(spark, scratch_dir):
    folder = write(os.path.join(scratch_dir, "in"), {"a.csv": "InvoiceNo,Price\n1,2\n"})
    with pytest.raises(ValueError, match="another header"):
        read_deliveries(spark, folder)


def test_refresh_publishes_and_a_rerun_gives_the_same(spark, scratch_dir):
    folder = write(os.path.join(scratch_dir, "in"), {"a.csv": made_up_file(5, 60)})
    spark.sql("CREATE DATABASE IF NOT EXISTS delivered")
    runs = [jobs.refresh_from_deliveries(spark, folder, f"{scratch_dir}/out", "delivered") for _ in range(2)]
    assert runs[0].count() == 60 and runs[0].exceptAll(runs[1]).count() == 0
    assert spark.table("delivered.orders_table").count() == 60
