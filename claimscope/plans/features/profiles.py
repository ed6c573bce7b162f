"""Feature profiling and drift detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    greatest,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from claimscope import policy
from claimscope.functions.numeric import weighted_mean
from claimscope.models.cells import (
    LABEL_COL,
    WEIGHT_COL,
    cell_rmse,
    aggregate_cells,
    get_trainable_claims,
)
from claimscope.operators.features import calendar_features
from claimscope.operators.joins import global_aggregate
from claimscope.sources.scratch import materialize
from claimscope.sources.tables import load

# Lower bound on bin shares, which keeps PSI finite when a bin appears in only one dataset.
MIN_BIN_SHARE = 0.0001


def feature_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute the nonzero count, mean, standard deviation and cost correlation of each feature vector slot.

    Near-constant slots are uninformative, and a very high correlation suggests target leakage. The correlation is
    null if either variable is constant. Statistics are derived from cell aggregates, so no vectors are built.
    """
    cells = aggregate_cells(get_trainable_claims(load(spark, source, "claims")))
    global_stats = cells.agg(
        F.sum(WEIGHT_COL).alias("claims"),
        (F.min("lowest") < F.max("highest")).alias("cost_varies"),
        *(
            weighted_mean(name, WEIGHT_COL).alias(name)
            for name in (LABEL_COL, *policy.NUMERIC_FEATURES)
        ),
    ).first()
    claim_count = lit(global_stats.claims).cast("bigint")
    mean_cost = lit(global_stats[LABEL_COL]).cast("double")
    cells = cells.withColumn("excess", col(WEIGHT_COL) * (col(LABEL_COL) - mean_cost))

    share = F.sum(WEIGHT_COL) / claim_count
    categorical_stats = (
        cells.unpivot(
            [WEIGHT_COL, "excess"],
            list(policy.CATEGORICAL_FEATURES),
            "feature",
            "category",
        )
        .filter(col("category").isNotNull())
        .groupBy("feature", "category")
        .agg(
            *_slot_stat_columns(
                F.sum(WEIGHT_COL),
                share,
                share * (1 - share),
                F.sum("excess") / claim_count,
            )
        )
    )

    value = col("value")
    means = create_map(
        *(
            lit(item)
            for name in policy.NUMERIC_FEATURES
            for item in (name, global_stats[name])
        )
    )
    deviation = value - means[col("feature")]
    variance = when(
        F.min(value) < F.max(value), weighted_mean(deviation * deviation, WEIGHT_COL)
    ).otherwise(0.0)
    nonzero_count = F.sum(when(value != 0, col(WEIGHT_COL)).otherwise(0))
    covariance = F.sum(deviation * col("excess")) / claim_count
    numeric_stats = (
        cells.unpivot(
            [WEIGHT_COL, "excess"], list(policy.NUMERIC_FEATURES), "feature", "value"
        )
        .groupBy("feature")
        .agg(
            *_slot_stat_columns(
                nonzero_count, weighted_mean(value, WEIGHT_COL), variance, covariance
            )
        )
    )

    cost_stddev = when(
        lit(bool(global_stats.cost_varies)),
        global_aggregate(cells, cell_rmse(mean_cost)),
    )
    correlation = try_divide("covariance", col("slot_stddev") * cost_stddev)
    slot_stats = categorical_stats.unionByName(numeric_stats, allowMissingColumns=True)
    return slot_stats.withColumn("cost_correlation", correlation).drop("covariance")


def _slot_stat_columns(
    nonzero_count: Column, mean: Column, variance: Column, covariance: Column
) -> list[Column]:
    return [
        nonzero_count.alias("nonzero_claims"),
        mean.alias("slot_mean"),
        sqrt(variance).alias("slot_stddev"),
        covariance.alias("covariance"),
    ]


def feature_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure each predictor's distribution drift between the claims table and new notices.

    ``psi`` is the population stability index over the predictor's distinct values, including null; above
    about 0.25 a model should be retrained. ``unseen_share`` is the share of notices with a value not found in
    the claims table. Returns no rows if either table is empty.
    """
    notices = calendar_features(load(spark, source, "claim_notices")).select(
        "notice_id", *policy.PREDICTORS
    )
    datasets = {
        "claims": calendar_features(load(spark, source, "claims")),
        "notices": notices.distinct(),
    }
    claim_counts, notice_counts = (
        df.groupBy(*policy.PREDICTORS).agg(count("*").alias(name))
        for name, df in datasets.items()
    )
    string_cols = [col(name).cast("string").alias(name) for name in policy.PREDICTORS]
    bins = materialize(
        claim_counts.unionByName(notice_counts, allowMissingColumns=True)
        .unpivot(list(datasets), string_cols, "feature", "value")
        .groupBy("feature", "value")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in datasets))
    )
    totals = (
        bins.filter(col("feature") == policy.PREDICTORS[0])
        .agg(*(F.sum(name) for name in datasets))
        .first()
    )
    claim_share, notice_share = (
        try_divide(name, lit(total or 0)) for name, total in zip(datasets, totals)
    )
    expected, actual = (
        greatest(share, lit(MIN_BIN_SHARE)) for share in (claim_share, notice_share)
    )
    return (
        bins.filter(lit(all(totals)))
        .groupBy("feature")
        .agg(
            count("*").alias("bins"),
            F.sum((actual - expected) * log(actual / expected)).alias("psi"),
            F.sum(when(col("claims") == 0, notice_share).otherwise(0.0)).alias(
                "unseen_share"
            ),
        )
    )
