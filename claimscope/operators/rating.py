"""Scoring with a log-linear model stored as a coefficient table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, when

from claimscope import policy
from claimscope.functions.numeric import is_finite, sum_or_zero
from claimscope.operators.features import calendar_features
from claimscope.sources.scratch import materialize

INTERCEPT = "intercept"


def rate_claims(
    claims: DataFrame,
    terms: DataFrame,
    by: Sequence[str] = (),
    categories: Sequence[str] = policy.CATEGORICAL_FEATURES,
    numbers: Sequence[str] = policy.NUMERIC_FEATURES,
) -> DataFrame:
    """Add ``rated_cost``, the exponential of the linear predictor, and ``unrated_columns``.

    ``terms`` has ``feature``, ``category`` and ``coefficient`` columns. Duplicate terms are summed, and unknown
    features are ignored. ``unrated_columns`` counts the categorical columns with no matching term. A null store
    age gives a null cost. With ``by``, the table holds one model per group, and claims without a model are
    dropped. ``claims`` may be a streaming DataFrame.
    """
    feature = col("feature")
    numeric_terms = (INTERCEPT, *numbers)
    valid_terms = terms.filter(is_finite("coefficient"))
    model = materialize(
        valid_terms.groupBy(*by, "feature", "category").agg(
            F.sum("coefficient").alias("coefficient")
        )
    )
    slopes = model.groupBy(*by).agg(
        *(
            sum_or_zero(when(feature == name, col("coefficient"))).alias(
                f"_{name}_term"
            )
            for name in numeric_terms
        )
    )
    rated = calendar_features(claims) if numbers else claims
    if by:
        rated = rated.join(materialize(slopes), list(by))
    else:
        rated = rated.withColumns(
            {name: lit(slope) for name, slope in slopes.first().asDict().items()}
        )
    log_cost = col(f"_{INTERCEPT}_term") + sum(
        col(name) * col(f"_{name}_term") for name in numbers
    )

    unrated_count = lit(0)
    for name in categories:
        term_col = f"_{name}_term"
        levels = model.filter(feature == name).withColumnsRenamed(
            {"category": name, "coefficient": term_col}
        )
        rated = rated.join(levels.drop("feature"), [*by, name], "left")
        log_cost += coalesce(term_col, lit(0.0))
        unrated_count += col(term_col).isNull().cast("int")
    return rated.select(
        *claims.columns,
        exp(log_cost).alias("rated_cost"),
        unrated_count.alias("unrated_columns"),
    )
