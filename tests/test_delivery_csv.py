"""Reading delivered CSV files: quoting, encodings, line breaks and bad cells."""

import os

from tillroll.sources import delivery

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"


def _write(folder, name, data: bytes):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(data)
    return folder


def test_doubled_quotes_keep_one_value(spark, scratch_dir):
    path = _write(os.path.join(scratch_dir, "q"), "a.csv",
                  (HEADER + '001,A,"7"" TIN, RED",1,1/1/2026 9:00,1.5,7,UK\n').encode())
    row = delivery.read_delivery_declared(spark, path).first()
    assert row["Description"] == '7" TIN, RED'
    assert row["InvoiceNo"] == "001"
    inferred = delivery.read_delivery_inferred(spark, path).first()
    assert inferred["InvoiceNo"] == 1


def test_latin1_and_quoted_line_break(spark, scratch_dir):
    data = (HEADER + '1,A,"CAF\xc9\nMUG",1,1/1/2026 9:00,1.5,7,UK\n').encode("latin-1")
    path = _write(os.path.join(scratch_dir, "l"), "a.csv", data)
    row = delivery.read_delivery_declared(spark, path, encoding="ISO-8859-1", multi_line=True).first()
    assert row["Description"] == "CAFÉ\nMUG"


def test_bad_cells_keep_their_text(spark, scratch_dir):
    data = (HEADER + "1,A,MUG,x,1/1/2026 9:00,1.5,7,UK\n2,B,MUG,2,1/1/2026 9:00,1.5,17850.0,UK\n"
            "3,C,MUG,3,1/1/2026 9:00,1.5,8,UK\n").encode()
    path = _write(os.path.join(scratch_dir, "b"), "a.csv", data)
    good, bad = delivery.split_corrupt(delivery.read_delivery_declared(spark, path).cache())
    assert [r["InvoiceNo"] for r in good.collect()] == ["3"]
    assert sorted(r["_corrupt_record"] for r in bad.collect()) == [
        "1,A,MUG,x,1/1/2026 9:00,1.5,7,UK", "2,B,MUG,2,1/1/2026 9:00,1.5,17850.0,UK"]


def test_positional_names_and_invoice_order(spark):
    df = spark.createDataFrame([("B",), (None,), ("A",)], "c string")
    named = delivery.rename_positional(df, ["InvoiceNo"])
    assert [r["InvoiceNo"] for r in delivery.sort_by_invoice(named).collect()] == [None, "A", "B"]
