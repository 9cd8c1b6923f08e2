"""Ingest: parsing, quarantine, pseudonymisation and the export-to-table jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from cartwheel.operators import customers
from cartwheel.sources.tables import order_export
from conftest import data_dir


def _odd():
    # The odd copy sits beside the scale folders.
    return os.path.join(os.path.dirname(data_dir()), "odd")


# An invented raw export in the shop's CSV dialect: ';' separated, a header,
# decimal commas, unpadded dates, doubled quotes, Cyrillic text, CRLF ends,
# a missing phone and one line whose date does not exist.
RAW_CSV = (
    "OrderId;Date;Name;Surname;Phone Number;Adress;Promo;Taste;Amount;Price\r\n"
    "1;01/01/2024 23:00:00;n1;s1;555-0109;a1;;Oats;1;10,50\r\n"
    '1;01/01/2024 23:00:00;n1;s1;555-0109;a1;;"Beef ""extra"", сухий";2;40\r\n'
    '1;1/1/2024 23:0:0;n1;s1;555-0109;a1;;"Beef ""extra"", сухий";1.0;20\r\n'
    "2;02/01/2024 09:00:00;n2;s2;555-0102;a2;X;Oats;1;10,50\r\n"
    "2;02/01/2024 09:00:00;n2;s2;555-0102;a2;X;Tuna;4;8\r\n"
    "3;01/03/2024 08:00:00;n1;s1;555-0109;a1;;Tuna;3;6\r\n"
    '3;01/03/2024 08:00:00;n1;s1;555-0109;a1;;"Beef ""extra"", сухий";1;21\r\n'
    '4;13/04/2024 10:00:00;n3;s3;555-0105;a3;;"Beef ""extra"", сухий";5;105\r\n'
    "5;14/04/2024 09:00:00;n4;s4;;a4;;Duck;1;3,25\r\n"
    "6;31/02/2024 09:00:00;n4;s4;;a4;;Duck;1;3,25\r\n"
)


# Invented processed lines as a shop writes them: decimal commas, day-first
# unpadded times, an integer written as a float and an empty amount.
LINES_CSV = (
    "OrderId,Date,Taste,Amount,Price,UserId,ProductId\r\n"
    '7,3/1/2024 8:05:09,"Beef ""extra"", сухий",2,"40,50",1,1\r\n'
    "7,03/01/2024 08:05:09,Oats,,105,1.0,2\r\n"
    ",04/01/2024 10:00:00,Oats,1,\"3,25\",2,2\r\n"
    "8,2024-01-04,Oats,1,1,2,2\r\n"
    "8,04/01/2024 10:00:00,Oats,1,free,2,2\r\n"
    "8,04/01/2024 10:00:00,Oats,1,1,2,two\r\n"
)


def test_processed_lines_csv(spark):
    from cartwheel.sources.tables import read_order_lines_csv

    folder = tempfile.mkdtemp(prefix="lines-csv-")
    with open(os.path.join(folder, "lines.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(LINES_CSV)
    good, rejected = read_order_lines_csv(spark, folder, "shop")
    rows = good.orderBy("line_seq").collect()
    assert [r["line_seq"] for r in rows] == [1, 2, 3]
    assert rows[0]["order_date"] == dt.datetime(2024, 1, 3, 8, 5, 9)
    assert rows[0]["price"] == Decimal("40.50") and rows[0]["taste"] == 'Beef "extra", сухий'
    assert rows[1]["amount"] is None and rows[1]["user_id"] == 1 and rows[1]["price"] == Decimal("105.00")
    assert rows[2]["order_id"] is None and rows[2]["price"] == Decimal("3.25")
    users = {r["user_id"]: r["total_spent"] for r in customers.user_table(spark.createDataFrame(rows)).collect()}
    assert users == {1: Decimal("145.50"), 2: Decimal("0.00")}
    bad = [(r["line_no"], r["reason"], r["raw_price"]) for r in rejected.orderBy("line_no").collect()]
    assert bad == [(4, "order_date", "1"), (5, "price", "free"), (6, "product_id", "1")]


def test_csv_table_round_trip(spark):
    from cartwheel.schemas import LEDGER
    from cartwheel.sources.sinks import write_csv
    from cartwheel.sources.tables import ledger, read_csv_table

    folder = tempfile.mkdtemp(prefix="ledger-csv-") + "/ledger"
    original = ledger(spark, data_dir("sf0.001"))
    write_csv(original, folder)
    back = read_csv_table(spark, folder, LEDGER)
    cols = LEDGER.fieldNames()
    assert sorted(back.select(*cols).collect()) == sorted(original.select(*cols).collect())
