"""Streams give the same tables however their input is cut up, ordered and interrupted."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimscope.jobs import AREAS, equivalent_sql
from claimscope.models.registry import ModelRegistry
from claimscope.plans.lifecycle.registration import TRIAGE_MODEL
from claimscope.sources.stored import StoredTable
from claimscope.streaming.bursts import stream_store_bursts
from claimscope.streaming.notices import (
    stream_daily_notice_totals,
    stream_land_notices,
    stream_triage_notices,
)
from claimscope.streaming.revisions import stream_first_valuation
from claimscope.streaming.runtime import Pace
from tests import brute_force
from tests.planted import FRYER_CLAIM_TYPE
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    predict_claims,
    read_rows,
    collect_sorted_rows,
    write_rows,
)

STREAMING_TABLES = ("claim_notices", "claim_revisions")
STATIC_TABLES = ("claims", "claim_scores", "rating_terms")


def make_shuffled_batches(source, name, parts):
    """A feed in random order, so that rows come late and copies come far from their originals."""
    rows = read_rows(source, name)
    random.Random(name).shuffle(rows)
    return [rows[part::parts] for part in range(parts)]


class WriteFailureInjector:
    """Fails each write to a stored table once, just after it has been committed."""

    def __init__(self, monkeypatch):
        self.failed = set()
        for name in ("append", "upsert", "replace"):
            monkeypatch.setattr(
                StoredTable, name, self._failing_once(getattr(StoredTable, name))
            )

    def _failing_once(self, write):
        def write_and_fail(table, *arguments, **options):
            written = write(table, *arguments, **options)
            if table.path not in self.failed:
                self.failed.add(table.path)
                raise InterruptedError("made-up outage")
            return written

        return write_and_fail


def run_with_restarts(job, *arguments):
    while True:
        try:
            return job(*arguments)
        except StreamingQueryException as failure:
            assert "made-up outage" in str(failure)


@pytest.mark.parametrize(
    "job",
    [job for job in AREAS["Streams"] if equivalent_sql(job)],
    ids=lambda job: job.__name__,
)
def test_late_rows_restarts_and_outages_change_nothing(
    spark, awkward_book, warehouse, tmp_path, monkeypatch, job
):
    for name in STATIC_TABLES:
        source = write_rows(tmp_path, name, read_rows(awkward_book, name))
    notices, revisions = (
        make_shuffled_batches(awkward_book, name, 3) for name in STREAMING_TABLES
    )

    def deliver(part):
        write_rows(tmp_path, "claim_notices", notices[part], f"part-{part}")
        write_rows(tmp_path, "claim_revisions", revisions[part], f"part-{part}")

    deliver(0)
    job(spark, source, warehouse.root)
    deliver(1)
    deliver(2)
    outage = WriteFailureInjector(monkeypatch)
    result = run_with_restarts(
        job, spark, source, warehouse.root, Pace(files_per_batch=1)
    )
    assert outage.failed
    assert_matches_sql(result, awkward_book, equivalent_sql(job))


def test_a_stream_over_a_catalog_table_keeps_running_until_it_is_stopped(
    spark, awkward_book, warehouse, tmp_path
):
    first, second = make_shuffled_batches(awkward_book, "claim_notices", 2)
    feed = Path(write_rows(tmp_path, "claim_notices", first)) / "claim_notices.parquet"
    spark.sql("CREATE DATABASE IF NOT EXISTS feeds")
    spark.catalog.createTable("feeds.claim_notices", str(feed), "parquet")

    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            stream_daily_notice_totals,
            spark,
            "feeds",
            warehouse.root,
            Pace(every="1 second"),
        )
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            # Spark ignores a file whose name starts with an underscore, so it never sees half of one.
            write_rows(tmp_path, "claim_notices", second, "_arriving")
            (feed / "_arriving.parquet").rename(feed / "part-1.parquet")
            while sum(progress.numInputRows for progress in query.recentProgress) < len(
                first
            ) + len(second):
                query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(
        running.result(), awkward_book, equivalent_sql(stream_daily_notice_totals)
    )


def test_an_endless_burst_costs_each_batch_the_same(
    spark, warehouse, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "2"})
    draw = random.Random(5)
    start = datetime(2026, 1, 1)
    times = [start + timedelta(minutes=20 * at, microseconds=at) for at in range(600)]
    notices = [
        {
            "notice_id": at,
            "claim_id": draw.randint(at // 2, at),
            "store_id": 1000,
            "reported_at": reported_at,
        }
        for at, reported_at in enumerate(times)
    ]
    # Every sixth stretch of two hours is late, which splits the burst until it arrives.
    notices.sort(
        key=lambda notice: notice["notice_id"]
        + 70 * (notice["notice_id"] // 6 % 6 == 0)
    )
    for part in range(20):
        source = write_rows(
            tmp_path,
            "claim_notices",
            notices[30 * part : 30 * part + 30],
            f"part-{part:02}",
        )
        os.utime(
            tmp_path / "claim_notices.parquet" / f"part-{part:02}.parquet",
            (time.time() + part,) * 2,
        )
    result = stream_store_bursts(spark, source, warehouse.root, Pace(files_per_batch=1))
    assert collect_sorted_rows(result) == [
        (
            1000,
            times[0],
            times[-1],
            600,
            len({notice["claim_id"] for notice in notices}),
        )
    ]

    # A batch can read only what earlier ones stored. A notice adds at most two overlaps and takes back one.
    changes = list((tmp_path / "warehouse" / "_tables").rglob("batch=*"))
    assert len(changes) >= 20 and all(
        pq.read_table(folder).num_rows <= 3 * 30 for folder in changes
    )
    assert warehouse.table("burst_overlaps").read().isEmpty()


def test_a_batch_stores_only_the_notices_whose_first_valuation_changes(
    spark, warehouse, tmp_path, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        }
    )
    start = datetime(2026, 1, 1)
    month = timedelta(days=30)
    tick = timedelta(microseconds=1)
    large = 2**60 + 1
    notices = [
        {
            "notice_id": at,
            "claim_id": 7,
            "reported_at": start + 2 * at * month,
            "initial_reserve": 100.0,
        }
        for at in range(6)
    ]

    def valuation(revision_id, notice, after):
        changed = {
            "changed_at": notices[notice]["reported_at"] + after,
            "total_claim_cost": 250.0,
        }
        return {
            "revision_id": revision_id,
            "claim_id": 7,
            "is_deleted": False,
            **changed,
        }

    def deliver(part, revisions):
        write_rows(tmp_path, "claim_notices", notices, f"part-{part}")
        source = write_rows(tmp_path, "claim_revisions", revisions, f"part-{part}")
        return dict(
            collect_sorted_rows(
                stream_first_valuation(spark, source, warehouse.root),
                "notice_id",
                "revision_id",
            )
        )

    on_the_edges = [
        valuation(1, 0, month),
        valuation(2, 1, month + tick),
        valuation(3, 2, -tick),
    ]
    tied = [
        valuation(5, 3, 0 * tick),
        valuation(4, 3, 0 * tick),
        valuation(6, 4, 9 * tick),
    ]
    assert deliver(0, on_the_edges + tied) == {
        0: 1,
        1: None,
        2: None,
        3: 4,
        4: 6,
        5: None,
    }
    late = [
        valuation(7, 4, 8 * tick),
        valuation(8, 3, tick),
        *tied,
        valuation(large, 4, 7 * tick),
    ]
    assert deliver(1, late) == {0: 1, 1: None, 2: None, 3: 4, 4: large, 5: None}
    changes = sorted((tmp_path / "warehouse" / "_tables").rglob("batch=*"))
    assert [pq.read_table(folder).num_rows for folder in changes] == [6, 1]


def test_notices_land_whole_in_folders_by_day(spark, awkward_book, warehouse):
    stream_land_notices(spark, awkward_book, warehouse.root)
    accepted, quarantined = (
        warehouse.table(f"{name}_notices").read()
        for name in ("accepted", "quarantined")
    )
    notices = {
        row["notice_id"]: row for row in read_rows(awkward_book, "claim_notices")
    }.values()
    columns = list(next(iter(notices)))
    stored = collect_sorted_rows(accepted, *columns) + collect_sorted_rows(
        quarantined, *columns
    )
    assert_same_rows(
        stored, [tuple(notice.values()) for notice in notices], tolerance=0
    )
    placed = accepted.selectExpr("input_file_name()", "received_at").collect()
    assert {
        Path(urlparse(name).path).parent.name == f"received_on={at.date()}"
        for name, at in placed
    } == {True}


def test_triage_scores_each_notice_once_as_a_batch_would(
    spark, planted_book, warehouse, tmp_path, usable
):
    source = write_rows(tmp_path, "claims", read_rows(planted_book, "claims"))
    for part, rows in enumerate(
        make_shuffled_batches(planted_book, "claim_notices", 2)
    ):
        write_rows(tmp_path, "claim_notices", rows, f"part-{part}")
        triaged = stream_triage_notices(spark, source, warehouse.root).collect()

    registry = ModelRegistry(warehouse)
    assert registry.runs().count() == 1
    model = registry.load(TRIAGE_MODEL).model
    held_out = np.sort(predict_claims(spark, model, brute_force.split(usable)[1]))
    cutoff = float(held_out[-(len(held_out) // 10)])
    notices = {
        row["notice_id"]: row for row in read_rows(planted_book, "claim_notices")
    }
    expected = [
        (
            key,
            notice["claim_id"],
            *(
                (None, cutoff, None)
                if np.isnan(cost)
                else (cost, cutoff, cost >= cutoff)
            ),
        )
        for (key, notice), cost in zip(
            notices.items(), predict_claims(spark, model, notices.values()).tolist()
        )
    ]
    assert_same_rows(triaged, expected, tolerance=0)
    assert {
        notices[row.notice_id]["claim_type"] for row in triaged if row.is_high_exposure
    } == {FRYER_CLAIM_TYPE}
