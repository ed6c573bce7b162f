"""Models with user-selected predictors and signature-based input validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from claimscope import policy
from claimscope.functions.columns import all_of, sanitize_name, quoted
from claimscope.functions.numeric import is_finite
from claimscope.models.cells import CELL_COLUMNS, is_trainable
from claimscope.models.holdout import SPLIT_COLUMN, Holdout
from claimscope.models.registry import ModelRegistry, Run, StoredModel, utc_now
from claimscope.models.severity import PREDICTION, fit_gbt
from claimscope.operators.features import with_calendar_flags, with_derived_predictors
from claimscope.operators.layout import FEATURES
from claimscope.sources.schemas import SchemaError
from claimscope.sources.stored import Warehouse
from claimscope.sources.tables import read_source_table, create_small_dataframe

EQUIPMENT_MODEL = "claims_with_equipment"
EQUIPMENT_INPUTS = (
    "brand",
    "claim_type",
    "fryer_model",
    "incident_date",
    "region",
    "store_age_years",
)

# Column names used internally during training.
_RESERVED_COLUMNS = {*CELL_COLUMNS, SPLIT_COLUMN, FEATURES}

_SCORING_REPORT_SCHEMA = (
    "offer string, train_rows bigint, signature_inputs array<string>, signature_outputs array<string>, "
    "faults array<string>, scored_rows bigint, mean_prediction double"
)


def register_with_inferred_signature(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    inputs: Sequence[str] = EQUIPMENT_INPUTS,
    model_name: str = EQUIPMENT_MODEL,
) -> DataFrame:
    """Register a GBT model trained on the given claim and store columns, and report which notices it can score.

    Signature types are inferred from the training data. Two datasets are validated against the reloaded model:
    the raw notices ('bare') and the notices joined with store columns ('enriched'). A valid dataset is scored
    and overwrites ``<offer>_predictions``. An invalid one has its errors listed in ``faults`` and is not written.
    """
    warehouse = Warehouse.at(spark, output_dir)
    stored_model = train_and_register_model(source, warehouse, inputs, model_name)
    return validate_and_score_inputs(
        stored_model, build_scoring_inputs(spark, source, inputs), warehouse
    )


def train_and_register_model(
    source: str, warehouse: Warehouse, inputs: Sequence[str], model_name: str
) -> StoredModel:
    """Train a model using the standard holdout split, register it as the next version, and load that version."""
    started_at = utc_now()
    spark = warehouse.spark
    registry = ModelRegistry(warehouse)
    claims = with_store_columns(
        read_source_table(spark, source, "claims"),
        read_source_table(spark, source, "stores"),
        inputs,
    )
    holdout = Holdout.of_predictors(
        *prepare_predictors(claims.filter(is_trainable()), inputs)
    )
    model = fit_gbt(holdout.training)
    run = Run.of(policy.PRODUCTION_RUN, started_at, model, *holdout.test_errors(model))
    return registry.load(model_name, registry.register(model_name, model, run))


def with_store_columns(
    df: DataFrame, stores: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left join the requested ``columns`` that exist only in ``stores``. Unknown stores get nulls."""
    store_cols = [
        name for name in columns if name in stores.columns and name not in df.columns
    ]
    return (
        df.join(stores.select("store_id", *map(quoted, store_cols)), "store_id", "left")
        if store_cols
        else df
    )


def prepare_predictors(
    claims: DataFrame, inputs: Sequence[str]
) -> tuple[DataFrame, list[str], list[str]]:
    """Return the claims whose numeric predictors are all finite, and the categorical and numeric predictor names.

    String and ID columns are categorical, dates become weekend and winter flags, and other numeric columns are
    used as is. Columns whose names are reserved or need quoting are aliased; the signature keeps the original name.
    """
    categorical_cols, numeric_cols, dtypes = (
        [],
        [],
        {field.name: field.dataType for field in claims.schema},
    )
    for name in dict.fromkeys(inputs):
        if name == policy.COST_COLUMN or name not in dtypes:
            raise SchemaError(
                f"{name} cannot be an input: it is {'the label' if name in dtypes else 'missing'}"
            )
        if name.lower() == PREDICTION:
            raise SchemaError(f"{name} cannot be an input: it is the model's output")
        predictor = name
        if name.lower() in _RESERVED_COLUMNS or sanitize_name(name) != name:
            predictor = f"input_{sanitize_name(name)}"
            claims = with_derived_predictors(claims, {predictor: quoted(name)}, [name])
        if isinstance(dtypes[name], StringType) or name.endswith("_id"):
            categorical_cols.append(predictor)
        elif isinstance(dtypes[name], DateType | TimestampNTZType):
            numeric_cols += [f"{predictor}_is_weekend", f"{predictor}_is_winter"]
            claims = with_calendar_flags(claims, name, names=numeric_cols[-2:])
        elif isinstance(dtypes[name], NumericType | BooleanType):
            numeric_cols.append(predictor)
        else:
            raise SchemaError(
                f"{name} cannot be an input: no predictor is made of {dtypes[name].simpleString()}"
            )
    return (
        claims.filter(
            all_of(is_finite(col(name).cast("double")) for name in numeric_cols)
        ),
        categorical_cols,
        numeric_cols,
    )


def build_scoring_inputs(
    spark: SparkSession, source: str, inputs: Sequence[str]
) -> dict[str, DataFrame]:
    """Return the raw notices and the notices enriched with store-level input columns."""
    notices = read_source_table(spark, source, "claim_notices")
    return {
        "bare": notices,
        "enriched": with_store_columns(
            notices, read_source_table(spark, source, "stores"), inputs
        ),
    }


def validate_and_score_inputs(
    stored_model: StoredModel, datasets: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Validate each notice dataset against the model signature, score those that pass, and return a report."""
    signature, rows = stored_model.signature, []
    for dataset_name, notices in datasets.items():
        errors, stats = signature.faults(notices), (0, None)
        if not errors:
            scored = stored_model.score(
                notices.select("notice_id", *map(quoted, signature.inputs)).distinct()
            )
            predictions = warehouse.table(f"{dataset_name}_predictions").replace(
                scored.select("notice_id", PREDICTION)
            )
            stats = predictions.agg(count(PREDICTION), avg(PREDICTION)).first()
        formatted = (
            sorted(map(":".join, fields.items()))
            for fields in (signature.inputs, signature.outputs, errors)
        )
        rows.append((dataset_name, stored_model.model.train_rows, *formatted, *stats))
    return create_small_dataframe(warehouse.spark, rows, _SCORING_REPORT_SCHEMA)
