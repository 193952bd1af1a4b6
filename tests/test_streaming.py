"""Streaming loaders: files arrive in two batches with a restart in between."""

import os
import tempfile

from riskframe.sources import dropfiles
from riskframe.streaming import scans
from tests.test_ingest import FILES, HEADER


def _write(folder, names):
    for name in names:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("﻿" + "\r\n".join([HEADER] + FILES[name]))


def _run(spark, start):
    base = tempfile.mkdtemp(prefix="stream-")
    watch, table, checkpoint = (os.path.join(base, d) for d in ("watch", "table", "checkpoint"))
    os.makedirs(watch)
    names = sorted(FILES)
    for batch in (names[:3], names[3:]):
        _write(watch, batch)
        query = start(spark, watch, table, checkpoint)
        query.awaitTermination()
    return watch, table


def test_stream_append_matches_batch_append(spark):
    watch, table = _run(spark, scans.start_append)
    streamed = sorted(map(tuple, dropfiles.read_scan_table(spark, table).collect()), key=str)
    batch = sorted(map(tuple, dropfiles.append_folder(spark, watch, tempfile.mkdtemp() + "/t").collect()), key=str)
    assert streamed == batch and len(streamed) == 8


def test_stream_upsert_matches_batch_upsert(spark):
    watch, table = _run(spark, scans.start_upsert)
    streamed = sorted(map(tuple, dropfiles.read_upserted(spark, table).collect()),
                      key=str)
    batch = sorted(map(tuple, dropfiles.upsert_folder(spark, watch, tempfile.mkdtemp() + "/u").collect()), key=str)
    assert streamed == batch and len(streamed) == 6
