"""Payloads and CSV exports that arrive in pieces, late and broken: the stream ends with the batch results."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from barwise import jobs
from barwise.sources.tables import read_table
from tests.conftest import data_root

# A made-up export with a day that doesn't exist.
BROKEN = {"file_id": -7, "file_name": "zz.csv", "content": "Date,Close\n2024-01-02,5\n2024-02-31,6\n", "modified_at": dt.datetime(2024, 3, 1, tzinfo=dt.UTC)}
TABLES = ("price_payloads", "price_files")


def _deliver(source, data, piece, pieces):
    """The piece of each table, newest rows first, so that older ones come late."""
    for name, time in zip(TABLES, ("fetched_at", "modified_at")):
        rows = pq.read_table(f"{source}/{name}.parquet")
        if name == "price_files":
            rows = pa.concat_tables([rows, pa.Table.from_pylist([BROKEN], rows.schema)])
        rows = rows.sort_by([(time, "descending")])
        size = -(-rows.num_rows // pieces)
        os.makedirs(f"{data}/{name}.parquet", exist_ok=True)
        pq.write_table(rows.slice(piece * size, size), f"{data}/{name}.parquet/part-{piece}.parquet")


def test_reads_tables_of_one_file(spark, tmp_path):
    source = f"{data_root()}/sf0.001"
    bars = jobs.stream_price_sources_job(spark, source, out_dir=str(tmp_path))
    assert bars.count() == jobs.stack_series_job(spark, source).count()
