"""Parser for branch office claim exports: nine ``|``-delimited fields per line, without quoting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, size, split, when

from claimscope.functions.columns import all_of, first_match
from claimscope.sources.schemas import SCHEMAS

# The fields of a line in order, each with the regex that it must match. None allows any text.
_AMOUNT_PATTERN = r"-?[0-9]{1,15}(\.[0-9]{1,2})?"
FIELD_PATTERNS = {
    "claim_id": r"[0-9]{1,18}",
    "brand": None,
    "region": None,
    "store_age_years": r"-?[0-9]{1,3}",
    "incident_date": r"(19|2[0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}",
    "claim_type": None,
    "initial_reserve": _AMOUNT_PATTERN,
    "total_claim_cost": _AMOUNT_PATTERN,
    "is_litigated": r"[01]",
}


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed columns and add a ``fault`` column, which is null for valid lines.

    The fault is the first of 'blank', 'header', 'field_count' and 'bad_value' that applies. Empty fields
    become null, but ``claim_id`` is required. Invalid lines have nulls in all typed columns.
    """
    split_lines = lines.withColumn("_fields", split("line_text", r"\|", -1))
    raw_fields = {
        name: get("_fields", index) for index, name in enumerate(FIELD_PATTERNS)
    }
    parsed_lines = split_lines.withColumns(
        {name: _parse_field(name, raw_value) for name, raw_value in raw_fields.items()}
    )
    all_fields_valid = all_of(
        (raw_value == "") | col(name).isNotNull()
        for name, raw_value in raw_fields.items()
    )
    fault = first_match(
        [
            (col("line_text").isNull() | (col("line_text") == ""), "blank"),
            (raw_fields["claim_id"] == "claim_id", "header"),
            (size("_fields") != len(FIELD_PATTERNS), "field_count"),
            (col("claim_id").isNull() | ~all_fields_valid, "bad_value"),
        ]
    )
    validated_lines = parsed_lines.withColumn("fault", fault).drop("_fields")
    return validated_lines.withColumns(
        {name: when(col("fault").isNull(), col(name)) for name in FIELD_PATTERNS}
    )


def _parse_field(name: str, raw_value: Column) -> Column:
    """Cast a field to its schema type, returning null if it is empty, malformed or invalid (e.g. 30 February)."""
    pattern = FIELD_PATTERNS[name]
    is_well_formed = (
        raw_value != "" if pattern is None else raw_value.rlike(rf"\A(?:{pattern})\z")
    )
    return when(is_well_formed, raw_value.try_cast(SCHEMAS["claims"][name]))
