"""Parsing branch CSV exports and till feed messages, including their dirt.

All file names, lines and payloads below are made up for the tests.
"""

import datetime as dt

import pytest

from helpers import data
from ledgerlens.operators.cleaning import clean_transactions
from ledgerlens.plans import queries as q
from ledgerlens.schema import LEDGER_TEXT_SCHEMA, TILL_FEED_SCHEMA
from ledgerlens.sources.ledger_text import parse_ledger_text
from ledgerlens.sources.till_feed import parse_till_feed

HEADER = "\ufeff InvoiceNo ,StockCode,Description, Quantity ,InvoiceDate,UnitPrice, CustomerID ,Country"
GOOD = "exports/b1/ledger_2024_01.csv"
BAD = "exports/b2/ledger_2024_01.csv"

TEXT_ROWS = [
    (GOOD, 1, HEADER + "\r"),
    (GOOD, 2, "5001,22001,PLAIN MUG,6,2024-01-03 10:00:00,1.25,12345.0,Avalon"),
    (GOOD, 3, '5001,22002,"MUG, ""LARGE""",2,2024-01-03 10:01:00,2.5,12345.0,Avalon\r'),
    (GOOD, 4, ""),
    (GOOD, 5, HEADER),
    (GOOD, 6, '5002,22003," SPACED ",1,2024-01-04 09:00:00,,,"Avalon "'),
    (GOOD, 7, "5003,22004,LAMP,3,04/01/2024 09:00,2.0,12346.0,Avalon"),
    (GOOD, 8, "5003,22004,LAMP,3x,2024-01-04 09:00:00,2.0,12346.0,Avalon"),
    (GOOD, 9, "5003,22004,LAMP,3,2024-01-04 09:00:00,2.0,12346.0"),
    (GOOD, 10, "5003,22004,LAMP,3,2024-01-04 09:00:00,2.0,12346.0,Avalon,EXTRA"),
    (GOOD, 11, "5001,22001,PLAIN MUG,6,2024-01-03 10:00:00,1.25,12345.0,Avalon"),
    (GOOD, 12, "C5004,22001,,-1,2024-01-05 11:00:00,-3.5,12347,Avalon"),
    (GOOD, 13, '5005,22005,BAD"QUOTE,1,2024-01-05 11:00:00,1.0,12347,Avalon'),
    (BAD, 1, "Invoice,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"),
    (BAD, 2, "5006,22001,PLAIN MUG,6,2024-01-03 10:00:00,1.25,12345.0,Avalon"),
]


def test_ledger_text(spark):
    parsed = parse_ledger_text(spark.createDataFrame(TEXT_ROWS, LEDGER_TEXT_SCHEMA))
    rows = {(r["file_name"], r["line_no"]): r for r in parsed.rows.collect()}
    assert sorted(k[1] for k in rows) == [2, 3, 6, 11, 12]
    assert rows[(GOOD, 3)]["description"] == 'MUG, "LARGE"'
    assert rows[(GOOD, 3)]["unit_price"] == 2.5
    assert rows[(GOOD, 2)]["customer_id"] == 12345
    assert rows[(GOOD, 2)]["invoice_ts"] == dt.datetime(2024, 1, 3, 10, 0)
    six = rows[(GOOD, 6)]
    assert six["description"] == " SPACED " and six["country"] == "Avalon "
    assert six["unit_price"] is None and six["customer_id"] is None
    twelve = rows[(GOOD, 12)]
    assert twelve["description"] is None and twelve["quantity"] == -1 and twelve["unit_price"] == -3.5
    reasons = {(r["file_name"], r["line_no"]): r["reason"] for r in parsed.quarantine.collect()}
    assert reasons == {
        (GOOD, 7): "bad_invoice_date",
        (GOOD, 8): "bad_quantity",
        (GOOD, 9): "field_count",
        (GOOD, 10): "field_count",
        (GOOD, 13): "malformed_csv",
        (BAD, 1): "invalid_header",
        (BAD, 2): "invalid_header",
    }


FEED_ROWS = [
    (1, "till-1", dt.datetime(2024, 1, 3, 10, 0, 30), '{"invoice_no": "7001", "stock_code": "22001", "description": "MUG", "quantity": 2, "invoice_ts": "2024-01-03T10:00:00", "unit_price": 1.5, "customer_id": 10, "country": "Avalon"}'),
    (1, "till-1", dt.datetime(2024, 1, 3, 11, 0, 0), '{"invoice_no": "7001", "stock_code": "22001", "description": "MUG", "quantity": 2, "invoice_ts": "2024-01-03T10:00:00", "unit_price": 1.5, "customer_id": 10, "country": "Avalon"}'),
    (2, "till-1", dt.datetime(2024, 1, 3, 10, 1), '{"invoice_no":"7001","stock_code":"22002","quantity":1,"invoice_ts":"2024-01-03T10:00:00","unit_price":3,"customer_id":null,"country":"Avalon","promo":{"code":"X","quantity":"2"}}'),
    (3, "till-1", dt.datetime(2024, 1, 3, 10, 2), '{"invoice_no": "7001", "stock_code": "22003", "description": "CAF\\u00c9 MUG", "quantity": "2", "invoice_ts": "2024-01-03T10:00:00", "unit_price": 1.0, "customer_id": 10, "country": "Avalon"}'),
    (4, "till-2", dt.datetime(2024, 1, 3, 10, 3), '{"invoice_no": "7002", "stock_code": "22004", "quantity": 1, "invoice_ts": "2024-01-03T10:02:00", "customer_id": 11, "country": "Avalon"}'),
    (5, "till-2", dt.datetime(2024, 1, 3, 10, 4), '{"invoice_no": "7002", "stock_code": "22005", "desc'),
    (6, "till-2", dt.datetime(2024, 1, 3, 10, 5), '{"invoice_no": "7002", "stock_code": "22006", "description": "CAF\\u00c9 MUG", "quantity": 4, "invoice_ts": "2024-01-03T10:02:00", "unit_price": 2, "customer_id": 11, "country": "Avalon"}'),
]


def test_till_feed(spark):
    parsed = parse_till_feed(spark.createDataFrame(FEED_ROWS, TILL_FEED_SCHEMA))
    rows = {r["msg_id"]: r for r in parsed.rows.collect()}
    assert sorted(rows) == [1, 2, 6]
    assert rows[1]["first_received_ts"] == dt.datetime(2024, 1, 3, 10, 0, 30)
    assert rows[2]["description"] is None and rows[2]["customer_id"] is None and rows[2]["unit_price"] == 3.0
    assert rows[6]["description"] == "CAFÉ MUG"
    reasons = {r["msg_id"]: r["reason"] for r in parsed.quarantine.collect()}
    assert reasons == {3: "bad_quantity", 4: "bad_unit_price", 5: "invalid_json"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_sources_restricted_to_lines_equals_clean(spark, scale):
    combined = q.all_sources_clean(spark, data(scale))
    lines = combined.filter("source = 'lines'").drop("source")
    expected = clean_transactions(spark.read.parquet(f"{data(scale)}/invoice_lines.parquet"))
    assert lines.exceptAll(expected).count() == 0 and expected.exceptAll(lines).count() == 0
    assert set(r["source"] for r in combined.select("source").distinct().collect()) == {"lines", "text", "feed"}


@pytest.mark.parametrize("text", ["", "a\rb\u0085c\u2028d\ne", 'say ""x"" ' * 10_000, "x" * 100_000])
def test_quoted_text_is_kept_exactly(spark, text):
    line = f',22001,"{text}",6,2024-01-03 10:00:00,1.25,12345.0,Avalon'
    parsed = parse_ledger_text(spark.createDataFrame([(GOOD, 1, HEADER), (GOOD, 2, line)], LEDGER_TEXT_SCHEMA))
    row = parsed.rows.first()
    assert row["invoice_no"] == "" and row["description"] == (text.replace('""', '"') or None)
