"""Streaming jobs: redelivered documents across batches count once, and a stopped
job resumes from its last committed batch with the same final result as a batch
computation over everything that arrived."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from ledgerlens.plans import reference_sql
from ledgerlens.streaming import jobs as S


def _split(source: str, folder, parts: int, start: int, stop: int):
    """Write files ``start..stop-1`` of ``parts`` slices of a table, each slice also
    repeating a few rows of the previous one (redelivered copies)."""
    table = pq.read_table(source)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(start, stop):
        lo, hi = bounds[i], bounds[i + 1]
        piece = table.slice(lo, hi - lo)
        if i > 0:
            piece = pa.concat_tables([piece, table.slice(max(0, lo - 5), min(5, lo))])
        pq.write_table(piece, f"{folder}/part-{i:03d}.parquet")


@pytest.mark.parametrize("job,keys,sql", [
    ("stream_chat_counters", ["chat_id"], "stream_chat_counters"),
    ("stream_top_senders", ["chat_id"], "stream_top_senders"),
    ("stream_hourly_activity", ["chat_id", "hora"], "stream_hourly_activity"),
])
def test_message_stream_resumes_exactly_once(spark, sf001, tmp_path, job, keys, sql):
    src, out = tmp_path / "src", tmp_path / "out"
    src.mkdir()
    _split(f"{sf001}/messages.parquet", src, 6, 0, 3)
    getattr(S, job)(S.message_stream(spark, str(src), files_per_batch=1), str(out))
    _split(f"{sf001}/messages.parquet", src, 6, 3, 6)
    getattr(S, job)(S.message_stream(spark, str(src), files_per_batch=2), str(out))
    folder = f"{out}/leaders" if job == "stream_top_senders" else str(out)
    got = S.current_table(spark, folder, keys)
    con = duck(sf001)
    cols = [c for c in con.sql(reference_sql(sql)).columns]
    assert_same_rows(got.select(*cols), con, reference_sql(sql), job)


def test_ledger_stream_totals(spark, sf001, tmp_path):
    src, out = tmp_path / "src", tmp_path / "out"
    src.mkdir()
    _split(f"{sf001}/resource_ledger.parquet", src, 5, 0, 5)
    S.stream_ledger_debt_totals(S.ledger_stream(spark, str(src), files_per_batch=2), str(out))
    got = S.current_table(spark, str(out), ["codigo_partida", "id_pais"]).select(
        "codigo_partida", "id_pais", "deuda", "consumidas", "producidas", "entradas")
    assert_same_rows(got, duck(sf001), reference_sql("stream_ledger_debt_totals"), "stream_ledger_debt_totals")


@pytest.mark.parametrize("job", ["stream_ingest_messages", "stream_chat_counters", "stream_top_senders",
                                 "stream_ledger_debt_totals", "stream_hourly_activity"])
def test_streams_read_single_files_and_folders_alike(spark, sf001, tmp_path, job):
    from ledgerlens import jobs

    for table in ("messages", "resource_ledger"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    of_file, of_folder = (getattr(jobs, job)(spark, folder, f"{tmp_path}/{i}")
                          for i, folder in enumerate((sf001, str(tmp_path))))
    assert of_file.count() > 0
    assert of_file.exceptAll(of_folder).isEmpty() and of_folder.exceptAll(of_file).isEmpty()
