"""Tests for the side outputs and rerun behaviour of batch jobs."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from claimscope.jobs import JOBS, equivalent_sql
from claimscope.models.feature_table import FeatureTable
from claimscope.sources.tables import publish_table
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    read_rows,
    collect_sorted_rows,
    get_slot_names,
    write_rows,
)


def test_each_incident_is_accepted_or_rejected_with_reasons(
    spark, awkward_book, warehouse
):
    for _ in range(2):
        claims = JOBS["build_claims_table"](spark, awkward_book, warehouse.root)
    rejected = warehouse.table("rejected_incidents").read().collect()
    expected_ids = {row["claim_id"] for row in read_rows(awkward_book, "incidents")}
    assert sorted(row.claim_id for row in claims.collect() + rejected) == sorted(
        expected_ids
    )
    for row in rejected:
        assert row.reasons
        assert ("no_report_date" in row.reasons) == (row.reported_on is None)
        assert ("bad_days_before" in row.reasons) == (
            row.days_before not in range(1800)
        )


def test_validation_splits_claims_into_valid_and_quarantined(
    spark, awkward_book, warehouse
):
    JOBS["validate_claims"](spark, awkward_book, warehouse.root)
    claims = read_rows(awkward_book, "claims")
    valid, quarantined = (
        warehouse.table(name).read().collect()
        for name in ("valid_claims", "quarantined_claims")
    )
    assert sorted(row.claim_id for row in valid) == sorted(
        row["claim_id"] for row in brute_force.filter_trainable(claims)
    )
    assert sorted(row.claim_id for row in valid + quarantined) == sorted(
        row["claim_id"] for row in claims
    )
    for row in quarantined:
        assert ("age_missing" in row.reasons) == (row.store_age_years is None)
        assert ("unknown_store" in row.reasons) == (row.store_id in (999, -7))


def test_feature_table_persists_slot_names_and_rejects_null_store_age(
    spark, awkward_book, warehouse
):
    JOBS["build_feature_table"](spark, awkward_book, warehouse.root)
    claims = read_rows(awkward_book, "claims")
    valid = [claim for claim in claims if claim["store_age_years"] is not None]
    assert get_slot_names(FeatureTable(warehouse).encoding()) == brute_force.slots(
        valid
    )
    assert warehouse.table("rejected_claims").read().count() == len(claims) - len(valid)


def test_warehouse_as_source_provides_revised_claims(spark, awkward_book, warehouse):
    JOBS["merge_claim_revisions"](spark, awkward_book, warehouse.root)
    revised = brute_force.replay_revisions(
        read_rows(awkward_book, "claims"), read_rows(awkward_book, "claim_revisions")
    )
    feature_rows = JOBS["calendar_features"](spark, warehouse.root).collect()
    assert sorted(row.claim_id for row in feature_rows) == sorted(
        claim["claim_id"] for claim in revised
    )


def test_export_ingestion_is_incremental_and_idempotent(
    spark, awkward_book, warehouse, tmp_path
):
    job = JOBS["ingest_claim_exports"]
    lines = read_rows(awkward_book, "claim_exports")
    for branch_id in (0, 2, 1, 0):
        batch = [
            line for line in lines if line["file_name"] == f"branch_{branch_id}.txt"
        ]
        result = job(
            spark, write_rows(tmp_path, "claim_exports", batch), warehouse.root
        )
    assert_matches_sql(result, awkward_book, equivalent_sql(job))

    status_by_line_id = dict(collect_sorted_rows(result, "line_id", "status"))
    invalid_lines = [
        (*line.values(), status_by_line_id[line["line_id"]]) for line in lines
    ]
    invalid_lines = [
        line for line in invalid_lines if line[-1] not in ("loaded", "superseded")
    ]
    assert Counter(
        collect_sorted_rows(warehouse.table("quarantined_lines").read())
    ) == Counter(invalid_lines)
    assert (
        warehouse.table("exported_claims").read().count()
        == Counter(status_by_line_id.values())["loaded"]
    )


def test_republish_replaces_catalog_table_and_failed_write_preserves_it(
    spark, awkward_book, small_book, tmp_path
):
    for source in (small_book, awkward_book):
        JOBS["publish_claims_table"](spark, source, table="default.republished")
    assert spark.table("default.republished").count() == len(
        read_rows(awkward_book, "claims")
    )
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('made-up stop')) AS claim_id"
    )
    with pytest.raises(PySparkException):
        publish_table(failing_df, "default.republished", str(tmp_path))
    assert spark.table("default.republished").count() == len(
        read_rows(awkward_book, "claims")
    )
