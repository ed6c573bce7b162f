"""Feature encoding steps, each exposed as a DataFrame for inspection."""

from pyspark.sql import DataFrame, SparkSession

from claimscope import policy
from claimscope.operators import features
from claimscope.sources.tables import load


def calendar_features(spark: SparkSession, source: str) -> DataFrame:
    """Derive each claim's incident month, day of week, and weekend and winter flags.

    Stores are busiest at weekends and icy from December to March. Both flags are 0 if the date is null.
    """
    with_calendar = features.calendar_features(load(spark, source, "claims"))
    return with_calendar.select(
        "claim_id", "incident_month", "day_of_week", "is_weekend", "is_winter"
    )


def category_vocabulary(spark: SparkSession, source: str) -> DataFrame:
    """Index brand, region and claim type values by descending frequency.

    The encoder uses these same indices. The least frequent values reveal misspellings in the claims table.
    """
    return features.index_categories(load(spark, source, "claims"))


def encode_new_claims(spark: SparkSession, source: str) -> DataFrame:
    """Index and one-hot encode the brand, region and claim type of each notice.

    Vocabularies are fitted on the claims table and never extended by notices. Null or unseen values get the
    index after the last category and an all-zero vector, so no notice is dropped.
    """
    encoding = features.fit_features(load(spark, source, "claims"), numbers=())
    notices = (
        load(spark, source, "claim_notices")
        .select("notice_id", *policy.CATEGORICAL_FEATURES)
        .distinct()
    )
    return encoding.indexed(notices).select(
        "notice_id",
        *(
            encoding.index(name).alias(f"{name}_idx")
            for name in policy.CATEGORICAL_FEATURES
        ),
        *(
            encoding.one_hot(name).alias(f"{name}_vec")
            for name in policy.CATEGORICAL_FEATURES
        ),
    )
