"""The streamed observations table: landings arrive late and out of order,
the stream stops and restarts from saved progress, and the final table
equals the batch ingest of all rows.  Rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from panelsmith.sources import series as S
from panelsmith.streaming.ingest import SERIES_OBS_SCHEMA, start_ingest_stream

from conftest import rows


def _landing(file, sid, landed, values, extra=None):
    return [
        (0, file, sid, i + 2, f"2001-{i + 1:02d}-01", v, extra, landed, landed)
        for i, v in enumerate(values)
    ]


def test_stream_restart_matches_batch(spark):
    t = [dt.datetime(2025, 11, 3) + dt.timedelta(days=7 * k) for k in range(6)]
    arrivals = [
        _landing("run=1/AA1UR.csv", "AA1UR", t[1], ["4.0", "4.1", "4.2"]),
        _landing("run=1/BB1UR.csv", "BB1UR", t[1], ["6.0", "."]),
        # A newer AA1UR landing without March replaces the whole series.
        _landing("run=3/AA1UR.csv", "AA1UR", t[3], ["5.0", "5.1"]),
        # An older landing arriving late changes nothing.
        _landing("run=0/AA1UR.csv", "AA1UR", t[0], ["1.0", "1.0", "1.0", "1.0"]),
        # A newer landing of the wrong width is set aside.
        _landing("run=4/BB1UR.csv", "BB1UR", t[4], ["7.0"], extra=""),
        _landing("run=5/CC1POP.csv", "CC1POP", t[5], ["100", "101"]),
    ]
    measures = spark.createDataFrame([("UR",), ("POP",)], "measure string")
    src = tempfile.mkdtemp(prefix="landed-")
    out = tempfile.mkdtemp(prefix="stream-")

    def land(k):
        spark.createDataFrame(arrivals[k], SERIES_OBS_SCHEMA).coalesce(1).write.parquet(f"{src}/part={k}")

    def run():
        query, table = start_ingest_stream(spark, f"{src}/part=*", measures, out, max_files_per_trigger=1)
        query.awaitTermination()
        assert query.exception() is None
        return table

    for k in range(3):
        land(k)
    first = run()
    assert {r["series_id"] for r in first.current().collect()} == {"AA1UR", "BB1UR"}
    for k in range(3, len(arrivals)):
        land(k)
    table = run()  # resumes from the saved progress

    everything = spark.createDataFrame([r for a in arrivals for r in a], SERIES_OBS_SCHEMA)
    want = rows(S.ingest_series_files(everything, measures).select("series_id", "date", "value", "landed_at"))
    got = rows(table.current().select("series_id", "date", "value", "landed_at"))
    assert got == want
    assert rows(table.quarantine().select("file", "reason")) == [("run=4/BB1UR.csv", "wrong_width")]
    assert os.path.isdir(f"{out}/_checkpoint")
    # A third run with nothing new leaves the table as it is.
    assert rows(run().current().select("series_id", "date", "value", "landed_at")) == want
    assert table.current().where(F.col("series_id") == "AA1UR").count() == 2
