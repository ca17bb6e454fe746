"""Payload, CSV and history-export parsing on small landed rows built here."""

import datetime as dt

from barwise.schemas import PRICE_FILES, PRICE_PAYLOADS
from barwise.sources import history, price_csv

T0 = dt.datetime(2025, 1, 3, 22, 0, 0)
T1 = dt.datetime(2025, 1, 4, 22, 0, 0)

# Made-up service responses covering each rejection reason and a NaN close.
GOOD = '[{"date":"2025-01-02T00:00:00.000Z","close":10.5,"high":11,"low":10,"open":10.2,"volume":100},' \
       '{"date":"2025-01-03T00:00:00.000Z","close":NaN,"high":12,"low":11,"open":11.5}]'
LATER = '[{"date":"2025-01-03T00:00:00.000Z","close":11.9,"high":12,"low":11,"open":11.5,"volume":7}]'
BAD_DATE = '[{"date":"2023-02-30T00:00:00.000Z","close":1}]'


def _payloads(spark):
    rows = [
        (1, "ABC", dt.date(2024, 1, 1), dt.date(2025, 1, 3), T0, 200, GOOD),
        (2, "ABC", dt.date(2024, 1, 2), dt.date(2025, 1, 4), T1, 200, LATER),
        (3, "XYZ", dt.date(2024, 1, 1), dt.date(2025, 1, 3), T0, 404, '{"detail":"unknown"}'),
        (4, "XYZ", dt.date(2024, 1, 1), dt.date(2025, 1, 3), T0, 429, None),
        (5, "XYZ", dt.date(2024, 1, 1), dt.date(2025, 1, 3), T0, 200, "[]"),
        (6, "XYZ", dt.date(2024, 1, 1), dt.date(2025, 1, 3), T0, 200, '[{"date":"2025-01-0'),
        (7, "XYZ", dt.date(2024, 1, 1), dt.date(2025, 1, 3), T0, 200, BAD_DATE),
        (8, "XYZ", dt.date(2024, 1, 1), dt.date(2025, 1, 3), T0, 200, '{"date":"2025-01-02T00:00:00.000Z"}'),
    ]
    return spark.createDataFrame(rows, PRICE_PAYLOADS)


def test_csv_parsing(spark):
    # Made-up export with CRLF ends, a repeated line, a null line, a bad date and a trailing empty line.
    content = (
        "Date,Open,High,Low,Close,Adj Close,Volume\r\n"
        "2025-01-02,1,2,0.5,1.5,1.4,100\r\n"
        "2025-01-02,1,2,0.5,1.5,1.4,100\r\n"
        "2025-01-03,null,null,null,null,null,null\r\n"
        "2025-01-06,1,2,0.5,1.7,1.6,\r\n"
        "01/07/2025,1,2,0.5,1.8,1.7,5\r\n"
        "\r\n"
    )
    older = "Date,Open,High,Low,Close,Adj Close,Volume\n2025-01-02,9,9,9,9,9,9\n"
    files = spark.createDataFrame(
        [(1, "abc-b.csv", content, T1), (2, "ABC-B.csv", older, T0)], PRICE_FILES
    )
    got = {r["date"]: r for r in price_csv.read_price_csv(files).collect()}
    assert set(got) == {dt.date(2025, 1, 2), dt.date(2025, 1, 3), dt.date(2025, 1, 6)}
    assert got[dt.date(2025, 1, 2)]["close"] == 1.5 and got[dt.date(2025, 1, 2)]["file_id"] == 1
    assert got[dt.date(2025, 1, 3)]["close"] is None
    assert got[dt.date(2025, 1, 6)]["volume"] is None and got[dt.date(2025, 1, 6)]["ticker"] == "ABC-B"
    rejects = price_csv.csv_rejects(files).collect()
    assert [(r["file_id"], r["line_number"]) for r in rejects] == [(1, 6)]


def test_history_round_trip(spark, tmp_path):
    from barwise.schemas import HISTORY

    rows = [
        ("A", dt.date(2025, 1, 2), 1.1, 5, 0.1, 0.2, -0.1, None, None, "above", "No signal", 7),
        ("B", dt.date(2025, 1, 3), 1e-7, None, -1.0 / 3, 2.0 / 3, 1.0, 29.12345678, -0.5, "below", "Buy", 0),
    ]
    df = spark.createDataFrame(rows, HISTORY)
    path = str(tmp_path / "export")
    history.write_history(df, path)
    history.write_history(df.limit(1), path)
    history.write_history(df, path)
    back = history.read_history(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())
    text = spark.read.text(path).collect()
    assert any(r["value"].startswith("ticker,date,close") for r in text)


def test_csv_files_read_by_header_name(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    # Made-up exports: CRLF ends, a repeated line, a null line, a bad date, columns in another order.
    (folder / "abc.csv").write_bytes(
        b"Date,Open,High,Low,Close,Adj Close,Volume\r\n"
        b"2025-01-02,1,2,0.5,1.5,1.4,100\r\n"
        b"2025-01-02,1,2,0.5,1.5,1.4,100\r\n"
        b"2025-01-03,null,null,null,null,null,null\r\n"
        b"01/07/2025,1,2,0.5,1.8,1.7,5\r\n"
    )
    (folder / "xyz.csv").write_bytes(b"Date,Volume,Close,Open,High,Low,Adj Close\n2025-01-02,7,3.5,3,4,2,3.4\n")
    bars, rejects = price_csv.read_price_csv_files(spark, str(folder))
    got = {(r["ticker"], r["date"]): (r["close"], r["volume"]) for r in bars.collect()}
    assert got == {
        ("ABC", dt.date(2025, 1, 2)): (1.5, 100),
        ("ABC", dt.date(2025, 1, 3)): (None, None),
        ("XYZ", dt.date(2025, 1, 2)): (3.5, 7),
    }
    assert [(r["ticker"], r["line_number"]) for r in rejects.collect()] == [("ABC", 5)]
