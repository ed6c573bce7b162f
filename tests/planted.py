"""Generate synthetic claims data with known cost rules, giving model tests a ground truth.

Expected cost depends only on the claim type and, for fryer claims, increases with store age.
Edge-case and invalid rows are included throughout.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests import brute_force
from tests.support import write_rows

FRYER_CLAIM_TYPE = "Fryer Oil Burn"
BASE_COSTS = {
    FRYER_CLAIM_TYPE: 24000.0,
    "Fall on Ice": 12000.0,
    "Other Liability": 3000.0,
    "": 3500.0,
    None: 4000.0,
}

# This brand never appears in claims eligible for training.
UNSEEN_BRAND = "Newcomer"

_CLAIM_TYPES = (
    [FRYER_CLAIM_TYPE] * 5 + ["Fall on Ice"] * 3 + ["Other Liability"] * 10 + ["", None]
)
_BRANDS = (
    ["Brewmarrow"] * 12
    + ["Grillvane"] * 8
    + ["Cluckwhistle"] * 4
    + ["brewmarrow ", None]
)
_START_TIME = datetime(2026, 1, 1)


def expected_cost(claim: brute_force.Claim) -> float:
    age_factor = (
        1 + 0.05 * max(claim["store_age_years"] or 0, 0)
        if claim["claim_type"] == FRYER_CLAIM_TYPE
        else 1
    )
    return BASE_COSTS[claim["claim_type"]] * age_factor


def write_synthetic_tables(output_dir: Path, num_claims: int = 6000) -> str:
    rng = random.Random(13)

    def make_claim(claim_id: int) -> dict:
        incident_date = date(2021, 6, 1) + timedelta(rng.randrange(1675))
        row = {
            "claim_id": claim_id,
            "store_id": rng.choice([1000, rng.randrange(300), rng.randrange(300)]),
            "brand": rng.choice(_BRANDS),
            "region": rng.choice(["Norvath", "Norvath", "Örvenfell", None]),
            "store_age_years": rng.choice([*range(20), -1, None]),
            "incident_date": rng.choice(
                [incident_date] * 30 + [None, date(1970, 1, 1), date(2099, 12, 31)]
            ),
            "claim_type": rng.choice(_CLAIM_TYPES),
        }
        cost = expected_cost(row) * rng.uniform(0.6, 1.4)
        return row | {
            "initial_reserve": rng.choice([round(cost, -3)] * 10 + [None, math.nan]),
            "total_claim_cost": rng.choice(
                [cost] * 40 + [None] * 4 + [0.0, -50.0, math.nan, math.inf]
            ),
            "is_litigated": rng.choice(
                [int(rng.random() < cost / 70000)] * 20 + [None, 2]
            ),
        }

    claims = [make_claim(5_000_000_000 + 3 * i) for i in range(num_claims)]
    for row in claims[:60]:
        if brute_force.bucket(row["claim_id"]) >= 8000:
            row["brand"] = "Only in test"
    claims.append(
        make_claim(1)
        | {"brand": UNSEEN_BRAND, "store_age_years": 3, "total_claim_cost": None}
    )

    notices = [
        make_claim(rng.randrange(100, 400))
        | {
            "notice_id": i,
            "received_at": _START_TIME + timedelta(hours=rng.randrange(50)),
        }
        | ({"brand": UNSEEN_BRAND} if i % 10 == 0 else {})
        for i in range(500)
    ]
    # Revisions triple the cost of "Fall on Ice" claims, a shift that only a retrained model can capture.
    revisions = [
        row
        | {"total_claim_cost": 3 * expected_cost(row), "is_deleted": i % 25 == 0}
        | {"revision_id": i, "changed_at": _START_TIME}
        for i, row in enumerate(claims)
        if row["claim_type"] == "Fall on Ice"
    ]
    incidents = [
        make_claim(i)
        | {
            "reported_on": date(2025, 12, 31),
            "days_before": rng.choice([rng.randrange(1800)] * 20 + [None, 1800]),
        }
        | {
            "reserve_position": rng.random(),
            "development_factor": rng.uniform(0.8, 1.8),
        }
        for i in range(num_claims // 3)
    ]
    tables = {
        "claims": claims,
        "stores": [
            {"store_id": store_id, "fryer_model": rng.choice(["F1", "F2", "", None])}
            for store_id in range(280)
        ],
        "claim_notices": notices + notices[:40],
        "claim_revisions": revisions,
        "incidents": incidents + incidents[:40],
    }
    for name, rows in tables.items():
        write_rows(output_dir, name, rows[::2], "part-0")
        write_rows(output_dir, name, rows[1::2], "part-1")
    return str(output_dir)
