"""Edge-case input tables for the tests. All data, including the corrupted text, is synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from claimscope.sources.schemas import SCHEMAS
from tests.support import write_rows

NAN, INF = math.nan, math.inf

# The last two sort differently by code point and by UTF-16 code unit.
BRANDS = ["Brewmarrow"] * 4 + [
    "Grillvane",
    "Cluckwhistle",
    "brewmarrow",
    "Brewmarrow ",
    "",
    None,
    "Ａ",
    "\U0001f354",
]
REGIONS = ["Norvath"] * 3 + [
    "Eskerholt",
    "Örvenfell",
    "Örvenfell",
    'it\'s `a` "b"\\',
    None,
]
EDGE_CASE_CLAIM_TYPES = ["Fall on Ice", "Fryer Spill on Ice", "Service: a:b", "", None]
CLAIM_TYPES = ["Other Liability"] * 3 + ["Fryer Oil Burn"] * 3 + EDGE_CASE_CLAIM_TYPES
AGES = [0, 1, 4, 5, 7, 7, 7, 19, 40, -1, None]
DATES = [
    None,
    date(1970, 1, 1),
    date(2099, 12, 31),
    date(2024, 2, 29),
    *(
        date(2025, 12, 31) - timedelta(days)
        for days in (-1, 0, 89, 90, 364, 365, 366, 730, 1799, 1800)
    ),
]
EDGE_CASE_AMOUNTS = [
    None,
    None,
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    -250.5,
    500.0,
    5500.0,
    20000.0,
    22000.0,
    50000.0,
]
STORE_IDS = [1000] * 5 + [1, 2, 3, 4, 5, 6, 999, -7, None]

# Daylight saving time starts in Toronto on this date, skipping an hour.
START_TIME = datetime(2026, 3, 8)

EXPORT_LINES = [
    None,
    "",
    " ",
    "claim_id|brand",
    "claim_id|brand|region|store_age_years|incident_date|claim_type|initial_reserve|total_claim_cost|is_litigated",
    "7|Brewmarrow|Norvath|3|2024-02-29|Scald|100|-20.5|0",
    '007| Brewmarrow |"Norvath"|-0|1900-01-01||1.25||1',
    "8||||||||",
    "8|x|y|1|2023-02-29|z|1|1|0",
    "9|x|y|1|1899-12-31|z|1|1|0",
    "9|x|y|1|3000-01-01|z|1|1|0",
    "9|x|y|1|2999-12-31|z|999999999999999.99|1|0",
    "10|x|y|1|2024-1-01|z|1|1|0",
    "11|x|y|1|2024-01-01|z|1|1|0\n",
    "12|x|y|٣|2024-01-01|z|1|1|0",
    "13|x|y|1000|2024-01-01|z|1|1|0",
    "14|x|y|1|2024-01-01|z|1e3|1|0",
    "15|x|y|1|2024-01-01|z|1.|NaN|0",
    "16|x|y|1|2024-01-01|z|1.234|1|0",
    "17|x|y|1|2024-01-01|z|1|1|2",
    "18|x|y|1|2024-01-01|z|1|1|0|",
    "19|x|y|1|2024-01",
    "|x|y|1|2024-01-01|z|1|1|0",
    " 20|x|y|1|2024-01-01|z|1|1|0",
    "1234567890123456789|x|y|1|2024-01-01|z|1|1|0",
    "123456789012345678|x|line\nbreak|1|2024-01-01|" + "long " * 5000 + "|1|1|0",
]


def write_empty_tables(output_dir: Path) -> str:
    for table_name in SCHEMAS:
        write_rows(output_dir, table_name, [])
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write each table as two shuffled files, skewed so that a third of the rows share one store, score or claim."""
    rng = random.Random(seed)
    for table_name, rows in _tables(rng).items():
        rng.shuffle(rows)
        write_rows(output_dir, table_name, rows[::2], "part-0")
        write_rows(output_dir, table_name, rows[1::2], "part-1")
    return str(output_dir)


def _tables(rng: random.Random) -> dict[str, list[dict]]:
    def random_amount() -> float | None:
        return (
            rng.choice(EDGE_CASE_AMOUNTS)
            if rng.random() < 0.3
            else rng.randrange(1, 6_000_000) / 100
        )

    def make_claim(claim_id: int) -> dict:
        return {
            "claim_id": claim_id,
            "store_id": rng.choice(STORE_IDS),
            "brand": rng.choice(BRANDS),
            "region": rng.choice(REGIONS),
            "store_age_years": rng.choice(AGES),
            "incident_date": rng.choice(
                [rng.choice(DATES), date(2022, 1, 1) + timedelta(rng.randrange(1461))]
            ),
            "claim_type": rng.choice(CLAIM_TYPES),
            "initial_reserve": random_amount(),
            "total_claim_cost": random_amount(),
            "is_litigated": rng.choice([0, 0, 1, 2, None]),
        }

    def random_timestamp() -> datetime:
        jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1]))
        return (
            START_TIME
            + timedelta(
                days=rng.choice([0, 0, 0, 1, 30, 31]), minutes=30 * rng.randrange(40)
            )
            + jitter
        )

    def make_notice(notice_id: int) -> dict:
        reported_at = random_timestamp()
        delay = rng.choice(
            [
                timedelta(minutes=-5),
                timedelta(0),
                timedelta(hours=24),
                timedelta(hours=24, seconds=1),
            ]
        )
        return make_claim(rng.choice([new_ids[0], *rng.sample(new_ids, 2)])) | {
            "notice_id": notice_id,
            "brand": rng.choice([*BRANDS, "Newcomer"]),
            "reported_at": reported_at if rng.random() < 0.9 else None,
            "received_at": reported_at + delay,
            "narrative": rng.choice(
                [None, "", 'slipped,\n"badly" \U0001f9ca é', "x" * 20_000]
            ),
        }

    def make_revision(revision_id: int) -> dict:
        change_metadata = {
            "revision_id": revision_id,
            "changed_at": random_timestamp(),
            "is_deleted": rng.random() < 0.2,
        }
        return (
            make_claim(
                rng.choice(
                    [new_ids[0], rng.choice(new_ids), rng.choice(existing_ids[:150])]
                )
            )
            | change_metadata
        )

    def make_incident(claim_id: int) -> dict:
        return make_claim(claim_id) | {
            "reported_on": rng.choice(DATES),
            "days_before": rng.choice(
                [0, 0, 31, 200, 400, 1799, 1800, -1, 2**31 - 1, None]
            ),
            "reserve_position": rng.choice(
                [0.0, 0.5, rng.random(), rng.random(), 1.0, -0.1, NAN, None]
            ),
            "development_factor": rng.choice(
                [0.8, 1.3, 4.0, rng.random(), 0.0, NAN, INF, None]
            ),
        }

    def make_rule(rule_id: int) -> dict:
        def sample_or_none(values: list) -> list | None:
            return rng.choice(
                [None, None, [], rng.choices(values, k=3), rng.choices(values, k=6)]
            )

        return {
            "rule_id": rule_id,
            "priority": rng.randrange(4),
            "brands": sample_or_none(BRANDS),
            "regions": sample_or_none(REGIONS),
            "incident_months": sample_or_none([1, 2, 6, 11, 12, None]),
            "min_store_age": rng.choice([None, 0, 5, 19]),
            "claim_type": f"Type {rule_id}",
            "reserve_base": 100.0 * rule_id,
            "reserve_span": 1000.0,
        }

    def make_model_run(run_id: int) -> dict:
        rmse = rng.choice(
            [None, NAN, -INF, 900.0 - run_id, float(rng.randrange(700, 900, 50))]
        )
        return {
            "run_id": run_id,
            "model_name": rng.choice(["a", "a", "a", "A", "b", "", None]),
            "status": rng.choice(["FINISHED"] * 4 + ["finished", "FAILED"]),
            "started_at": START_TIME
            + timedelta(minutes=run_id // 4 + rng.randrange(10)),
            "params": rng.choice([None, {"model_type": "gbt", "max_iter": 20}]),
            "metrics": rng.choice(
                [None, *[{"rmse": rmse, "mae": rng.choice([1.0, NAN, None])}] * 5]
            ),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)

    existing_ids = [-5, 0, 2**62, *range(5_000_000_000, 5_000_002_400, 2)]
    new_ids = list(range(100, 180))
    rating_terms = [
        ("intercept", None, 8.0),
        ("intercept", "ignored", 0.25),
        ("brand", "Brewmarrow", 0.1),
        ("brand", "Brewmarrow", 0.2),
        ("brand", "", 0.0),
        ("brand", None, 5.0),
        ("brand", "Grillvane", NAN),
        ("region", "Örvenfell", -0.3),
        ("claim_type", "Fryer Oil Burn", 2.2),
        ("store_age_years", None, 0.01),
        ("is_winter", None, INF),
        ("is_weekend", None, 0.05),
        ("seating", "terrace", 1.0),
    ]
    signature_fields = [
        ("a", 1, "claim_id", "bigint", True),
        ("a", 1, "narrative", "string", False),
        ("a", 1, "received_at", "timestamp_ntz", True),
        ("a", 2, "Brand", "string", False),
        ("a", 2, "store_id", "int", False),
        ("A", 1, "initial_reserve", "double", True),
        ("A", 1, "initial_reserve", "DOUBLE", True),
        ("b", 1, "no such.column", "date", True),
    ]
    return {
        "claims": [make_claim(claim_id) for claim_id in existing_ids]
        + [
            make_claim(50)
            | {
                "claim_type": "Never settled",
                "initial_reserve": 900.0,
                "total_claim_cost": None,
            }
        ],
        "claim_scores": [
            {
                "claim_id": claim_id,
                "incumbent_score": rng.choice(
                    [4200.0, 4200.0, 10000.0, random_amount()]
                ),
                "challenger_score": random_amount(),
            }
            for claim_id in [50, *existing_ids[:1000], *new_ids[::2]]
        ],
        "incidents": add_duplicates(
            [make_incident(claim_id) for claim_id in range(600)]
        ),
        "claim_notices": add_duplicates(
            [make_notice(notice_id) for notice_id in range(300)]
        ),
        "claim_revisions": add_duplicates(
            [make_revision(revision_id) for revision_id in range(400)]
        ),
        "claim_exports": [
            {
                "line_id": line_id,
                "file_name": f"branch_{line_id % 3}.txt",
                "line_text": text,
            }
            for line_id, text in enumerate(EXPORT_LINES)
        ],
        "stores": [{"store_id": 1000}, {"store_id": 6, "brand": "Grillvane"}]
        + [
            {
                "store_id": store_id,
                "brand": "Grillvane",
                "region": rng.choice(REGIONS[2:5]),
                "fryer_model": model,
            }
            for store_id, model in zip(
                [1, 2, 3, 4, 5, 77], ["F1", "F1", "F2", None, "", "F2"]
            )
        ],
        "model_runs": [make_model_run(run_id) for run_id in range(200)],
        "claim_rules": [make_rule(rule_id) for rule_id in range(1, 20)],
        "rating_terms": [
            dict(zip(SCHEMAS["rating_terms"], (i, *term)))
            for i, term in enumerate(rating_terms)
        ],
        "model_signatures": [
            dict(zip(SCHEMAS["model_signatures"], (i, *field)))
            for i, field in enumerate(signature_fields)
        ],
        "claim_dates": [
            {
                "claim_id": claim_id,
                "reported_on": rng.choice(DATES),
                "settled_on": rng.choice(DATES),
            }
            for claim_id in [*existing_ids[5:], *new_ids[:3]]
        ],
        "store_exposure": add_duplicates(
            [
                {
                    "exposure_id": exposure_id,
                    "store_id": rng.choice([1, 2, 3, 4, 5, 6, 77, 999]),
                    "exposure_year": rng.randrange(2021, 2026),
                    "sales": rng.choice(
                        [None, NAN, 0.0, -5.0, 1.0, 4e5, 8e5, 2e6, 3e6, 9e6]
                    ),
                }
                for exposure_id in range(90)
            ]
        ),
    }
