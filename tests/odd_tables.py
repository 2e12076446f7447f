"""Generate a random loan portfolio with many invalid and boundary values.

All data, including the corrupted lines, is synthetic.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from loanrisk.schemas import MACRO_SERIES, NUMERIC_LOAN_FIELDS
from tests.tables import (
    BASE_BANDS,
    BASE_LOAN,
    make_arrival,
    make_event,
    make_loan_line,
    make_line_rows,
    make_record,
)

_EDGE_CASE_CODES = ["NA", "N/A", "Unknown", "unknown", "", "r", "R ", "Missing"]
_FIELD_VALUES = {
    "channel": ["R", "C", "B", *_EDGE_CASE_CODES],
    "seller_name": ["A", "a", "B, Inc.", 'C "Quoted"', "D ", "Zoë 東", "E", "F"],
    "servicer_name": ["Big", "Big", "Big", "big", "Small, LLC", "", "x" * 1200],
    "current_interest_rate": [0.0, 3.25, 6.0, 7.75],
    "original_upb": [0.0, 120_000.0, 500_000.0],
    "current_actual_upb": [
        -5000.0,
        0.0,
        99_999.99,
        100_000.0,
        250_000.0,
        499_999.5,
        500_000.0,
    ],
    "origination_date": ["012023", "062024", "012005", "122030", "132020", ""],
    "loan_age": [-1, 0, 12, 13, 36, 37, 60, 61],
    "remaining_months_to_maturity": [-2, 0, 1, 35, 36, 300],
    "original_ltv": [60.0, 60.5, 80.0, 80.5, 90.0, 97.0, 97.1],
    "dti": [-3.0, 20.0, 20.5, 35.0, 45.0, 45.5],
    "borrower_credit_score": [-1, 0, 619, 620, 679, 680, 719, 720, 759, 760],
    "loan_purpose": ["P", "C", *_EDGE_CASE_CODES],
    "property_state": ["OH", "CA", "TX", "ZZ", "NA"],
}
_DELINQUENCY_STATUSES = [0, 0, 0, 0, 0, 0, 1, 1, 1, 2, 2, 3, 7, -1, None]
_BAD_PERIODS = [
    "132025",
    "002025",
    "32025",
    "2025-03",
    "",
    " 012025",
    "012025 ",
    "０１2025",
    None,
]
_BAD_NUMBERS = [
    *(
        "XX",
        "N/A",
        "80%",
        "212,400.00",
        "7O5",
        "99999999999",
        " 1 ",
        "+7",
        "1.5E5",
        "1e999",
        " ",
    ),
    *("NaN", "Infinity", "1d", "0x10", "1_0", "2.", ".5", "-", "03", "\t4"),
]
_BAD_TIMES = [
    *(
        "2025-06-31 09:00:00",
        "2025-04-01T09:00:00",
        "2025-4-1 9:00:00",
        "2025-04-01 24:00:00",
    ),
    *(
        "2025-04-01 09:00:00.5",
        "2025-04-01 09:00:00 ",
        "2025-04-01",
        "pending",
        "",
        None,
    ),
]
_PERIODS = [f"{month % 12 + 1:02d}{2024 + month // 12}" for month in range(9, 26)]


def generate_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "loan_months": _generate_panel(rng),
        "loan_file_lines": _generate_loan_lines(rng),
        "loan_arrivals": _generate_arrivals(rng),
        "arrival_json_lines": _generate_json_lines(rng),
        "macro_observations": _generate_observations(rng),
        "pd_model_terms": _terms(rng),
        "loan_closures": _generate_closures(rng),
        "stress_scenarios": [
            ("baseline", 1.0, 0.0, 0.0, 1.0, 0.0),
            ("Baseline", 1.0, 0.0, 0.0, 1.0, 0.0),
            ("slump", 0.7, 1.5, 5.0, 1.04, -6.0),
            ("worthless", 0.0, 0.0, -1.0, 1.0, 0.0),
        ],
        "band_rules": [
            (1, "score", "borrower_credit_score", "low", None, 620.0, "left"),
            (2, "score", "borrower_credit_score", "overlap", 619.0, 680.0, "right"),
            (3, "score", "borrower_credit_score", "other side", 680.0, 720.0, "both"),
            (4, "ltv", "original_ltv", "everything", None, None, "left"),
            (5, "dti", "dti", "point", 35.0, 35.0, "left"),
            (6, "dti", "dti", "backwards", 45.0, 20.0, "right"),
            (7, "dti", "dti", "high", 45.0, None, "left"),
            (8, "none", "channel", "text field", None, None, "left"),
            (9, "none", "record_id", "no loan field", 0.0, None, "left"),
            (10, "status", "current_loan_delinquency", "behind", 0.0, None, "right"),
            (11, "balance", "current_actual_upb", "closed", None, -0.0, "right"),
        ],
    }


def _random_fields(rng: Random) -> dict:
    fields = {
        **BASE_LOAN,
        **{name: rng.choice(values) for name, values in _FIELD_VALUES.items()},
    }
    for name in ("loan_id", "monthly_reporting_period", "current_loan_delinquency"):
        del fields[name]
    return {
        name: None if rng.random() < 0.08 else value for name, value in fields.items()
    }


def _random_loan_id(rng: Random, num_loans: int) -> str | None:
    """Sample a skewed loan ID: one hot key gets about a third of the rows, and a few are null."""
    loan_number = 1 if rng.random() < 1 / 3 else rng.randrange(num_loans)
    return None if rng.random() < 0.04 else f"{loan_number:012d}"


def _random_period(rng: Random) -> str | None:
    return rng.choice(_BAD_PERIODS if rng.random() < 0.06 else _PERIODS)


def _with_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 20) + [rows[0]] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _generate_panel(rng: Random) -> list[dict]:
    rows = [make_record(0, "000000000002", "052025", 3)]
    for record_id in rng.sample(range(1, 10**6), 900):
        delivered_on = date(2024, 11, 1) + timedelta(days=rng.randrange(500))
        record_args = (
            _random_loan_id(rng, 50),
            _random_period(rng),
            rng.choice(_DELINQUENCY_STATUSES),
        )
        rows.append(
            make_record(
                record_id,
                *record_args,
                delivered_on=delivered_on,
                **_random_fields(rng),
            )
        )
    return _with_duplicates(rng, rows)


def _generate_closures(rng: Random) -> list[tuple]:
    reasons = [*["write_off"] * 9, "payoff", "write_off ", "WRITE_OFF", None]
    rows = [
        (
            closure_id,
            _random_loan_id(rng, 70),
            _random_period(rng),
            rng.choice(reasons),
            rng.choice([90_000.0, 150_000.0, 250_000.0, 0.0, -1.0, None]),
            rng.choice([30_000.0, 400_000.0, 0.0, -500.0, None]),
        )
        for closure_id in rng.sample(range(1000), 150)
    ]
    return _with_duplicates(rng, rows)


def _generate_loan_lines(rng: Random) -> list[dict]:
    lines = ["", "   ", "junk", "|", "|" * 39, "|" * 38, '|"quoted|012025' + "|" * 40]
    for _ in range(500):
        fields = {
            **_random_fields(rng),
            "loan_id": _random_loan_id(rng, 70),
            "monthly_reporting_period": _random_period(rng),
            "current_loan_delinquency": rng.choice(_DELINQUENCY_STATUSES),
            rng.choice(NUMERIC_LOAN_FIELDS): rng.choice(_BAD_NUMBERS),
        }
        line = make_loan_line(**fields)
        lines.append(
            rng.choice([line] * 8 + [line[: rng.randrange(200)], line + "|more"])
        )
    lines = _with_duplicates(rng, lines)
    return make_line_rows(lines[:300], "b.csv") + make_line_rows(
        lines[300:], "a.csv", first_id=301
    )


def _random_event(rng: Random) -> tuple[dict, datetime]:
    burst_start = rng.choice(
        ["2025-03-09 02:00", "2025-10-07 08:58", "2025-12-31 23:57"]
    )
    event_time = datetime.fromisoformat(burst_start) + timedelta(
        seconds=10 * rng.randrange(36)
    )
    bands = {
        name: rng.choice([band, band, "NA", "wrong", None])
        for name, band in BASE_BANDS.items()
    }
    raw_timestamp = rng.choice(_BAD_TIMES) if rng.random() < 0.1 else str(event_time)
    delay = timedelta(
        seconds=rng.choice([-200, 0, 0, 0, 0, 10, 59.5, 60, 110, 120, 90_000])
    )
    return (
        make_event(
            _random_loan_id(rng, 120), raw_timestamp, **_random_fields(rng), **bands
        ),
        event_time + delay,
    )


def _generate_arrivals(rng: Random) -> list[dict]:
    rows = [make_arrival(0, "000000000200", "2025-10-07 09:01:10")]
    for arrival_id in rng.sample(range(1, 10**6), 400):
        fields, received_at = _random_event(rng)
        rows.append({"arrival_id": arrival_id, "received_at": received_at, **fields})
    return _with_duplicates(rng, rows)


def _generate_json_lines(rng: Random) -> list[dict]:
    edge_case_values = [
        "n/a",
        "80",
        "",
        "NaN",
        True,
        [1],
        {"dti": 1},
        1.0,
        1e2,
        2**31,
        -(2**31),
        0.5,
    ]
    lines = []
    for _ in range(300):
        fields = {
            name: value
            for name, value in _random_event(rng)[0].items()
            if value is not None
        }
        fields[rng.choice(["dti", "loan_age", "DTI", "notes"])] = rng.choice(
            edge_case_values
        )
        shuffled_fields = dict(rng.sample(list(fields.items()), len(fields)))
        line = json.dumps(shuffled_fields, ensure_ascii=False)
        malformed_lines = [
            line[:-1],
            line[:90],
            f"{line} x",
            line * 2,
            f"{line},{line}",
            f"[{line}]",
        ]
        lines.append(
            rng.choice(
                [line] * 20 + [f"  {line} ", line.replace('"', "'"), *malformed_lines]
            )
        )
    non_event_lines = ["", " ", "{}", "null", "7", "heartbeat"]
    return make_line_rows(_with_duplicates(rng, lines) + non_event_lines, "feed.json")


def _generate_observations(rng: Random) -> list[tuple]:
    rows = []
    all_series = [*MACRO_SERIES.values(), "GDP", "unrate"]
    for series, base_value in zip(all_series, [300, 6, 4, 310, 4, 900, 50]):
        for _ in range(45):
            valid_date = str(date(2023, 1, 1) + timedelta(weeks=rng.randrange(158)))
            bad_date = rng.choice(
                ["2025-02-30", "2025-3-01", "2025-03-01 ", "2025-03", "", None]
            )
            value = f"{base_value * rng.uniform(0.9, 1.1):.3f}"
            bad_value = rng.choice([".", "", None, f" {value} ", "NaN", "1,5", "0"])
            dates = [valid_date] * 9 + [bad_date]
            values = [value] * 4 + [bad_value]
            rows.append((series, rng.choice(dates), rng.choice(values)))
    return rows + rng.choices(rows, k=20)


def _terms(rng: Random) -> list[tuple]:
    categories = {
        "channel": ["R", "C", "Missing", "NA", ""],
        "property_state": ["OH", "CA", "Missing"],
        **{name: [band, "Missing"] for name, band in BASE_BANDS.items()},
    }
    return [
        ("intercept", "", -1.5, 0.0),
        ("intercept", "second", 0.25, 0.0),
        ("borrower_credit_score", "", -0.006, 700.0),
        ("original_ltv", "", 0.02, 75.0),
        ("dti", "", 0.02, 35.0),
        ("dti", "second", 0.01, 10.0),
        ("current_actual_upb", "", 1e-6, 2e5),
        ("house_price_index", "", -0.007, 280.0),
        ("unemployment_rate", "", 0.11, 4.5),
        ("fed_funds_rate", "", 0.03, 3.0),
        ("cpi", "", 0.001, 300.0),
        ("shoe_size", "", 9.0, 9.0),
        *(
            (name, category, rng.uniform(-1, 1), 0.0)
            for name, values in categories.items()
            for category in values
        ),
    ]
