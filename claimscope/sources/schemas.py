"""Expected schemas and schema validation for the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from claimscope.functions.columns import quoted

Schema = Mapping[str, str]

_STORE_FIELDS = {
    "store_id": "bigint",
    "brand": "string",
    "region": "string",
    "store_age_years": "int",
}
_INTAKE_FIELDS = {
    "incident_date": "date",
    "claim_type": "string",
    "initial_reserve": "double",
}
_OUTCOME_FIELDS = {"total_claim_cost": "double", "is_litigated": "int"}

SCHEMAS: dict[str, Schema] = {
    "claims": {
        "claim_id": "bigint",
        **_STORE_FIELDS,
        **_INTAKE_FIELDS,
        **_OUTCOME_FIELDS,
    },
    "incidents": {
        "claim_id": "bigint",
        **_STORE_FIELDS,
        "reported_on": "date",
        "days_before": "int",
        "reserve_position": "double",
        "development_factor": "double",
    },
    "claim_notices": {
        "notice_id": "bigint",
        "claim_id": "bigint",
        **_STORE_FIELDS,
        **_INTAKE_FIELDS,
        "reported_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "narrative": "string",
    },
    "claim_revisions": {
        "revision_id": "bigint",
        "claim_id": "bigint",
        "changed_at": "timestamp_ntz",
        "is_deleted": "boolean",
        **_STORE_FIELDS,
        **_INTAKE_FIELDS,
        **_OUTCOME_FIELDS,
    },
    "claim_exports": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "claim_scores": {
        "claim_id": "bigint",
        "incumbent_score": "double",
        "challenger_score": "double",
    },
    "stores": {
        "store_id": "bigint",
        "brand": "string",
        "region": "string",
        "opened_on": "date",
        "fryer_model": "string",
    },
    "model_runs": {
        "run_id": "bigint",
        "run_name": "string",
        "model_name": "string",
        "status": "string",
        "started_at": "timestamp_ntz",
        "params": "struct<model_type:string,max_iter:int,max_depth:int,train_rows:bigint>",
        "metrics": "struct<rmse:double,mae:double>",
    },
    "claim_dates": {"claim_id": "bigint", "reported_on": "date", "settled_on": "date"},
    "store_exposure": {
        "exposure_id": "bigint",
        "store_id": "bigint",
        "exposure_year": "int",
        "open_days": "int",
        "sales": "double",
    },
    "claim_rules": {
        "rule_id": "bigint",
        "priority": "int",
        "brands": "array<string>",
        "regions": "array<string>",
        "incident_months": "array<int>",
        "min_store_age": "int",
        "claim_type": "string",
        "reserve_base": "double",
        "reserve_span": "double",
    },
    "rating_terms": {
        "term_id": "bigint",
        "feature": "string",
        "category": "string",
        "coefficient": "double",
    },
    "model_signatures": {
        "field_id": "bigint",
        "model_name": "string",
        "model_version": "int",
        "column_name": "string",
        "data_type": "string",
        "is_required": "boolean",
    },
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def to_ddl(schema: Schema) -> str:
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def require_columns(df: DataFrame, schema: Schema, table_description: str) -> None:
    """Raise a ``SchemaError`` that lists any missing or mistyped columns. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{name} is {actual_types[name]}, not {data_type}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, data_type in schema.items()
        if actual_types.get(name) != data_type
    ]
    if errors:
        raise SchemaError(
            f"{table_description} does not have the expected schema: {'; '.join(errors)}"
        )
