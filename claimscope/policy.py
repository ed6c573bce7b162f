"""The group's standard business parameters and model settings, used as defaults by the operators."""

from datetime import date
from typing import NamedTuple


class ReserveTier(NamedTuple):
    """Claim types that match ``pattern`` (SQL ``LIKE``) get a reserve in the range [base, base + span)."""

    name: str
    pattern: str
    base: float
    span: float


# The book of claims covers this many days, up to and including the valuation date.
VALUATION_DATE = date(2025, 12, 31)
BOOK_DAYS = 1800

# Spark's dayofweek values for Sunday and Saturday, and the months in which ice is a hazard.
WEEKEND_DAYS = (1, 7)
WINTER_MONTHS = (12, 1, 2, 3)

# Rules that assign a claim type to an incident. The first matching rule applies.
CLAIM_TYPE_RULES = (
    ("brand = 'Brewmarrow'", "Hot Drink Scald"),
    ("brand IN ('Grillvane', 'Cluckwhistle')", "Fryer Oil Burn"),
    (
        "region IN ('Norvath', 'Eskerholt') AND month(incident_date) IN (12, 1, 2, 3)",
        "Fall on Ice",
    ),
)
DEFAULT_CLAIM_TYPE = "Other Liability"

# Initial reserve tiers in dollars. The first matching pattern applies.
FRYER_TIER = ReserveTier("fryer", "%Fryer%", 5000.0, 45000.0)
ICE_TIER = ReserveTier("ice", "%Ice%", 2000.0, 20000.0)
STANDARD_TIER = ReserveTier("standard", "%", 500.0, 5000.0)
RESERVE_TIERS = (FRYER_TIER, ICE_TIER)

# A claim that costs more than this many dollars is presumed to be litigated.
LITIGATION_THRESHOLD = 20000.0

# Width in years of the store age bands used in reports.
AGE_BAND_YEARS = 5

# Model inputs, in feature vector order. Reserve and litigation are excluded to avoid target leakage.
CATEGORICAL_FEATURES = ("brand", "region", "claim_type")
NUMERIC_FEATURES = ("store_age_years", "is_weekend", "is_winter")
PREDICTORS = CATEGORICAL_FEATURES + NUMERIC_FEATURES
COST_COLUMN = "total_claim_cost"

# Default holdout split and hyperparameters for the two cost models.
SEED = 42
HOLDOUT_SHARES = {"train": 0.8, "test": 0.2}
GLM_PENALTY = 0.3
GBT_MAX_ITER = 20
GBT_MAX_DEPTH = 5

# Training run name and registered name of the production model.
PRODUCTION_RUN = "GBT_Production_Candidate"
PRODUCTION_MODEL = "claims_predictor"
