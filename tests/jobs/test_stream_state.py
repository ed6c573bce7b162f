"""Tests that state updates scale with the keys in each micro-batch and that emitted changes sum to correct totals."""

import os
import random
import time
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimscope.streaming import bursts, runtime
from claimscope.streaming.keyed import burst_terms, latest_row_changelog
from claimscope.streaming.revisions import stream_incurred_totals
from claimscope.streaming.runtime import STATE_STORE_SETTINGS
from tests.support import collect_sorted_rows, write_rows


@pytest.fixture
def run_stream(spark, tmp_path, configure):
    """Provide a runner that streams each list of rows as one micro-batch and returns per-batch output and progress."""
    configure({"spark.sql.shuffle.partitions": "2", **STATE_STORE_SETTINGS})

    def run(transform, columns, batches):
        (input_dir := tmp_path / "feed").mkdir()
        for batch_id, rows in enumerate(batches):
            pq.write_table(
                pa.table(list(map(list, zip(*rows))), columns),
                input_dir / f"{batch_id}.parquet",
            )
            os.utime(input_dir / f"{batch_id}.parquet", (time.time() + batch_id,) * 2)
        reader = spark.readStream.option("maxFilesPerTrigger", 1).schema(
            ", ".join(f"{name} long" for name in columns)
        )
        outputs = []
        writer = transform(reader.parquet(str(input_dir))).writeStream.outputMode(
            "update"
        )
        writer = writer.foreachBatch(
            lambda batch, _: outputs.append(batch.toArrow().to_pylist())
        )
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "progress")
        )
        query.awaitTermination()
        return outputs, query.recentProgress

    return run


def test_state_writes_and_input_rows_scale_with_batch_size_not_total_state(
    run_stream, tmp_path
):
    rng, num_claims = random.Random(0), 200_000

    def generate_revisions():
        """Generate revisions that include late and duplicate versions, with a third of the rows on one hot key."""
        keys = [7] * 50 + rng.sample(range(num_claims + 1_000), 100)
        return [(key, version := rng.randint(1, 5_000), 3 * version) for key in keys]

    batches = [
        [(key, 0, key) for key in range(num_claims)],
        *(generate_revisions() for _ in range(20)),
    ]
    outputs, progress = run_stream(
        lambda df: latest_row_changelog(df, "key", ["version"]),
        ["key", "version", "amount"],
        batches,
    )

    latest = {}
    for rows, changes, batch_progress in zip(batches, outputs, progress, strict=True):
        upserts = {row[0]: row for row in sorted(rows) if row > latest.get(row[0], ())}
        expected = [(*row, 1) for row in upserts.values()] + [
            (*latest[key], -1) for key in upserts if key in latest
        ]
        assert sorted(tuple(change.values()) for change in changes) == sorted(expected)
        assert batch_progress.numInputRows == len(rows)
        assert [state.numRowsUpdated for state in batch_progress.stateOperators] == [
            len({row[0] for row in rows})
        ]
        latest |= upserts

    bytes_by_version = Counter()
    for changelog in (tmp_path / "progress" / "state").rglob("[0-9]*.changelog"):
        bytes_by_version[int(changelog.stem)] += changelog.stat().st_size
    initial_load_bytes = bytes_by_version.pop(1)
    assert (
        len(bytes_by_version) == 20
        and max(bytes_by_version.values()) < initial_load_bytes / 500
    )


def test_changelog_computes_old_and_new_versions_once_per_key(spark, capsys):
    versions = spark.range(4).selectExpr(
        "id % 2 AS key", "id AS version", "3 * id AS amount"
    )
    latest_row_changelog(versions, "key", ["version"]).explain()
    assert capsys.readouterr().out.count("array_max(") == 2


@pytest.mark.parametrize(
    "name, standard, chosen",
    [
        (
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows",
            "false",
            "true",
        ),
        ("spark.sql.execution.arrow.maxBytesPerBatch", "2147483647", "8m"),
    ],
)
def test_streams_disable_per_row_tracking_unless_configured(
    spark, warehouse, tmp_path, configure, name, standard, chosen
):
    def capture_conf_values(stream_name):
        conf_values, trigger = [], runtime.Pace()
        stream_df = runtime.read_stream(
            spark, write_rows(tmp_path, "claims", [{"claim_id": 1}]), "claims", trigger
        )
        writer = stream_df.writeStream.foreachBatch(
            lambda batch, _: conf_values.append(batch.sparkSession.conf.get(name))
        )
        runtime.run(writer, warehouse, stream_name, trigger)
        return conf_values

    configure({name: chosen})
    assert capture_conf_values("chosen") == [chosen]
    spark.conf.unset(name)
    assert capture_conf_values("standard") == [standard]
    assert spark.conf.get(name, None) is None


def test_incurred_totals_handle_duplicate_ids_and_nulls_across_batches(
    spark, warehouse, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "2"})
    columns = (
        "revision_id",
        "claim_id",
        "changed_at",
        "is_deleted",
        "brand",
        "total_claim_cost",
    )
    earlier = datetime(2026, 1, 1)
    later = datetime(2026, 1, 2)

    def process_batch(part_name, revisions):
        source = write_rows(
            tmp_path,
            "claim_revisions",
            [dict(zip(columns, row)) for row in revisions],
            part_name,
        )
        return stream_incurred_totals(spark, source, warehouse.root)

    claims = [
        (1, "a", 1.0),
        (1, "a", 1.0),
        (2, None, 2.0),
        (2, "z", 64.0),
        (3, "a", None),
        (4, "a", 4.0),
    ]
    write_rows(
        tmp_path,
        "claims",
        [dict(zip(("claim_id", "brand", "total_claim_cost"), row)) for row in claims],
    )
    assert collect_sorted_rows(process_batch("empty", [])) == [
        ("a", 3, 1, 5.0, 0.0),
        (None, 1, 0, 2.0, 0.0),
    ]

    revisions = [
        (1, 1, later, False, None, 8.0),
        (2, 3, None, False, "b", 16.0),
        (3, 4, later, None, "a", 32.0),
    ]
    expected = [("a", 1, 1, 0.0, 0.0), (None, 2, 0, 10.0, 0.0)]
    assert collect_sorted_rows(process_batch("twice", revisions * 2)) == expected
    assert (
        collect_sorted_rows(
            process_batch("outdated", [*revisions, (4, 4, earlier, False, "a", 128.0)])
        )
        == expected
    )


def test_late_notice_updates_only_adjacent_burst_terms(run_stream):
    def make_notices(first_id, periods):
        return [
            (first_id + i, 1000, 7, period, period) for i, period in enumerate(periods)
        ]

    batches = [
        make_notices(0, list(range(0, 1_000, 10)) * 3),
        make_notices(500, [15, 20]),
        make_notices(500, [15, 20]),
    ]
    outputs, _ = run_stream(
        burst_terms, ["notice_id", "store_id", "claim_id", "period", "at"], batches
    )
    assert [
        sum(term[name] for term in outputs[0]) for name in ("notices", "claims")
    ] == [300, 1]
    claim_deltas = {
        (term["period"], term["until"]): term["claims"]
        for term in outputs[1]
        if term["claims"]
    }
    assert claim_deltas == {(15, 15): 1, (10, 15): -1, (15, 20): -1, (10, 20): 1}
    assert sum(term["notices"] for term in outputs[1]) == 2 and outputs[2] == []


def test_late_notice_does_not_load_history_for_other_stores(
    spark, warehouse, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    history_counts = []
    original_join = bursts._joined
    start = datetime(2026, 1, 1)
    monkeypatch.setattr(
        bursts,
        "_joined",
        lambda df, *args: history_counts.append(df.count()) or original_join(df, *args),
    )

    def process_batch(first_id, store_days):
        notices = [
            {
                "notice_id": i,
                "claim_id": i,
                "store_id": store,
                "reported_at": start + timedelta(days=day),
            }
            for i, (store, day) in enumerate(store_days, first_id)
        ]
        source = write_rows(tmp_path, "claim_notices", notices, f"part-{first_id}")
        return bursts.stream_store_bursts(spark, source, warehouse.root)

    process_batch(0, [(store, day) for store in range(50) for day in range(100)])
    result = process_batch(5_000, [(0, 0), *((store, 99) for store in range(1, 50))])
    assert history_counts == [0, 50]
    assert sorted(collect_sorted_rows(result, "store_id", "claims")) == [
        (store, 2) for store in range(50)
    ]
