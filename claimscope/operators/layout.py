"""Mapping of predictors to feature vector slots. A layout stores one-hot block widths, but not their categories."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, isnotnull

from claimscope.functions.columns import sanitize_name
from claimscope.functions.numeric import finite_or_null_sql
from claimscope.functions.vectors import unwrap_vector, nonzero_entries
from claimscope.operators.joins import lookup_join

# The feature vector column name that MLlib expects.
FEATURES = "features"


def temp_column_name(predictor: str, suffix: str) -> str:
    """Return the name of a temporary column used for a predictor during encoding or scoring."""
    return f"_{sanitize_name(predictor)}_{suffix}"


class OneHotBlock(NamedTuple):
    """One column's one-hot slots, most frequent category first. ``longest`` is the maximum category length in bytes."""

    name: str
    start: int
    width: int
    longest: int

    @property
    def slots(self) -> range:
        return range(self.start, self.start + self.width)

    @property
    def index_column(self) -> str:
        """The temporary column holding a row's index within the block, or null if no indicator is set."""
        return temp_column_name(self.name, "index")

    def holds_sql(self, slot: str = "slot") -> str:
        return f"{slot} >= {self.start} AND {slot} < {self.start + self.width}"

    def attach(
        self, indexed: DataFrame, by_slot: DataFrame, value: str, output: str
    ) -> DataFrame:
        """Look up the numeric ``value`` for each row's active indicator in a table keyed by ``slot``; null if none."""
        idx = f"slot - {self.start}"
        lookup = by_slot.filter(self.holds_sql()).selectExpr(
            f"{idx} AS key", f"{idx} AS place", f"{value} AS {output}"
        )
        return lookup_join(indexed, self.index_column, lookup, self.width)


@dataclass(frozen=True)
class Layout:
    """A feature vector layout: the one-hot ``blocks``, followed by one slot per numeric feature in ``numbers``.

    ``inputs`` maps the raw source columns to their types, and ``derived`` maps computed predictors to their SQL
    expressions. ``id`` identifies the fitted encoding.
    """

    blocks: Sequence[OneHotBlock]
    numbers: Sequence[str]
    inputs: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    id: str = ""

    @classmethod
    def of(cls, encoded: DataFrame, column: str = FEATURES) -> "Layout":
        """Read the layout from column metadata. Vectors from other stages are treated as entirely numeric."""
        if layout_json := encoded.schema[column].metadata.get("layout"):
            return cls.from_json(json.loads(layout_json))
        first_row = (
            encoded.filter(isnotnull(column)).select(nonzero_entries(column)[0]).first()
        )
        return cls(
            [], [f"slot_{slot}" for slot in range(first_row[0] if first_row else 0)]
        )

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> "Layout":
        return cls(
            **{**data, "blocks": [OneHotBlock(*block) for block in data["blocks"]]}
        )

    def to_json(self) -> dict[str, Any]:
        return asdict(self)

    @property
    def metadata(self) -> dict[str, Any]:
        """Metadata for the feature vector column, read by this library and by MLlib."""
        return {
            "layout": json.dumps(self.to_json()),
            "ml_attr": {"num_attrs": self.size},
        }

    @property
    def predictors(self) -> list[str]:
        return [*(block.name for block in self.blocks), *self.numbers]

    @property
    def first_number(self) -> int:
        return sum(block.width for block in self.blocks)

    @property
    def size(self) -> int:
        return self.first_number + len(self.numbers)

    @property
    def widest(self) -> range:
        return max((block.slots for block in self.blocks), key=len, default=range(0))

    @property
    def has_numbers_sql(self) -> str:
        """A SQL predicate that checks that all of a row's numeric features are finite."""
        return (
            " AND ".join(
                f"isnotnull({finite_or_null_sql(name)})" for name in self.numbers
            )
            or "true"
        )

    @property
    def predictors_sql(self) -> tuple[list[str], list[str]]:
        """SQL expressions for each block's active slot (null if none) and each numeric feature (0 unless finite)."""
        active_slots = [
            f"{block.index_column} + {block.start}" for block in self.blocks
        ]
        return active_slots, [
            f"coalesce({finite_or_null_sql(name)}, 0D)" for name in self.numbers
        ]

    @property
    def entries_sql(self) -> tuple[str, str]:
        """SQL for the indices and values of non-zero slots, from the numeric features and each ``index_column``."""
        active_slots, numeric_values = self.predictors_sql
        pairs = [
            (slot, f"double(isnotnull({block.index_column}))")
            for slot, block in zip(active_slots, self.blocks)
        ]
        pairs += enumerate(numeric_values, self.first_number)
        indices = ", ".join(f"if({value} != 0, {slot}, -1)" for slot, value in pairs)
        values = ", ".join(value for _, value in pairs)
        return (
            f"array_remove(array({indices}), -1)",
            f"array_remove(array({values}), 0D)",
        )

    def unpack(self, encoded: DataFrame, column: str = FEATURES) -> DataFrame:
        """Add the vector's stored entries as ``_indices`` and ``_values``, plus each block's ``index_column``."""
        # explode() ensures the vector is evaluated only once, even if a later filter references many of its slots.
        df = encoded.withColumn(
            "_fields", explode(array(unwrap_vector(encoded, column)))
        )
        index_exprs = []
        for i, block in enumerate(self.blocks):
            entries = (f"get(_fields.indices, {entry})" for entry in range(i + 1))
            cases = " ".join(
                f"WHEN {block.holds_sql(slot)} THEN {slot} - {block.start}"
                for slot in entries
            )
            index_exprs.append(f"CASE {cases} END AS {block.index_column}")
        indices = "coalesce(_fields.indices, sequence(0, array_size(_fields.values) - 1)) AS _indices"
        return df.selectExpr(
            "* EXCEPT (_fields)", indices, "_fields.values AS _values", *index_exprs
        )
