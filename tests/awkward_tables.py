"""Small input tables with far more data quality issues than real data. All names and malformed text are synthetic.

Values are sampled from small sets of boundary values, so ties, nulls and duplicates occur in every
combination. Keys are skewed: one student, contact, college and school each account for about a third of the rows.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, timedelta
from pathlib import Path

from gradtrail.sources.schemas import DETAIL_COLUMNS
from tests.support import write_tables

STUDENT_IDS = [f"S{number}" for number in range(30)]
COLLEGE_CODES = [
    "000100-00",
    "000100-01",
    "000200-00",
    "000200-07",
    "000300-00",
    "000400-01",
    "000500-00",
    "1000100-00",
]
COLLEGE_NAMES = [
    "NORTH",
    "SOUTH",
    "ÉCOLE",
    "50%_OFF",
    "BELTHORIX STATE UNIVERSITY",
    "QUORVANE COMMUNITY COLLEGE",
]
DEGREE_TITLES = [
    "BACHELOR",
    "ASSOCIATE",
    "AA",
    "CERT A",
    "B CERT",
    "MBA",
    "MASTER",
    "JD",
    "ACHELOR OF ARTS",
    "bs",
    " PHD",
]
STATUSES = [
    "Attending",
    "Graduated",
    "Withdrew",
    "Transferred out",
    "Matriculating",
    "Did not matriculate",
    "On leave",
]
DEGREE_TYPES = [
    "Bachelor's",
    "Master's",
    "Associate's",
    "Associate's or Certificate (TBD)",
    "Certificate",
    "Trade/Vocational",
    "Employment",
    "bachelor's",
]
COLLEGE_TYPES = [
    "Public, 4-year or above",
    "Public, 2-year",
    None,
    "Military Enlistment",
    "Private for-profit, 2-year",
    "Non-accredited",
    "",
    "Other",
]
FREE_TEXT = [
    "ART",
    'A "B", C',
    "two\r\nlines",
    "back\\slash\\",
    " spaced ",
    "ZOÖLOGY",
    "line\nfeed",
]
PERCENTAGES = ["80", "62%", "40.5", "0", ".5", "20", "#N/A", " 30", "1.2.3"]
SNAPSHOT_DATES = [date(2021, 3, 1), date(2021, 9, 1), date(2022, 4, 1)]
MERGE_DATES = ["12_31_2023", "01_02_2024", "02_30_2024"]

# Start offsets and durations that produce intervals on either side of the 60-, 131- and 180-day thresholds.
DAY_OFFSETS = [
    0,
    0,
    1,
    59,
    60,
    130,
    131,
    132,
    180,
    181,
    262,
    263,
    365,
    425,
    496,
    600,
    730,
    812,
    813,
    900,
]
DURATION_DAYS = [-140, -1, 0, 1, 45, 130, 131, 132, 142, 153, 182, 213, 366, 700]


class _RandomDataGenerator(random.Random):
    def dirty(self, values):
        """Return a random element of ``values``, or occasionally null or an empty string."""
        draw = self.random()
        return None if draw < 0.05 else "" if draw < 0.08 else self.choice(values)

    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.dirty(values)

    def maybe(self, values):
        return None if self.random() < 0.1 else self.choice(values)

    def period(self) -> tuple[date, date]:
        start = date(2019, 8, 31) + timedelta(self.choice(DAY_OFFSETS))
        return start, start + timedelta(self.choice(DURATION_DAYS))

    def near_check(self, year: int) -> date:
        month, day = self.choice([(1, 20), (8, 31), (10, 15)])
        return date(year + self.choice([0, 0, 1, 5]), month, day) + timedelta(
            self.choice([-1, 0, 1])
        )

    def compact(self, day: date):
        return self.dirty(
            [f"{day:%Y%m%d}"] * 40 + ["20190231", "2021091", "20200101\n", "00000101"]
        )

    def typed(self, day: date):
        valid_dates = [
            day.isoformat(),
            f"{day.month}/{day.day}/{day.year}",
            f"{day:%m/%d/%Y}",
        ]
        return self.dirty(
            valid_dates * 12 + ["2/30/2020", "01/02/20", " 2020-01-20", "2020-1-5"]
        )


def _generate_file_row(rng: _RandomDataGenerator) -> dict:
    start, end = rng.period()
    graduated = rng.dirty("NNNNNNYYy")
    is_award = graduated in ("Y", "y") or rng.random() < 0.05
    college_idx = 0 if rng.random() < 1 / 3 else rng.randrange(len(COLLEGE_CODES))
    return {
        "your_unique_identifier": rng.skewed(
            [f"{sid}_" for sid in STUDENT_IDS] + ["_S1_", "S1__", "S1_1", "_"]
        ),
        "first_name": rng.dirty(["ANA MARÍA", "jo2ann", "D'ARCY"]),
        "last_name": rng.dirty(["O'NEIL-DÍAZ", "ÉLAN", " mc coy"]),
        "record_found_y_n": rng.dirty("YYYYYYYYNy"),
        "high_school_grad_date": rng.dirty(["20190610", "20170601", "201"]),
        "college_code_branch": rng.dirty(
            [COLLEGE_CODES[college_idx]] * 20 + ["00100", "000100-00\n"]
        ),
        "college_name": rng.dirty(
            [COLLEGE_NAMES[college_idx % len(COLLEGE_NAMES)]] * 20 + COLLEGE_NAMES[:2]
        ),
        "college_state": rng.dirty(["CA", "IL"]),
        "two_year_4_year": rng.dirty(["4-year", "2-year", "Less Than 2 Years"]),
        "public_private": rng.dirty(["Public", "Private"]),
        "enrollment_begin": (
            None if graduated == "Y" and rng.random() < 0.9 else rng.compact(start)
        ),
        "enrollment_end": rng.compact(end),
        "enrollment_status": rng.dirty("FQHLAWD"),
        "graduated": graduated,
        "graduation_date": rng.compact(end) if is_award else None,
        "degree_title": rng.maybe(DEGREE_TITLES) if is_award else None,
        "major": rng.dirty(FREE_TEXT) if rng.random() < 0.3 else None,
    }


def _generate_registry_detail(rng: _RandomDataGenerator) -> list[dict]:
    rows = [
        {
            "feed": rng.choice(["direct", "direct", "Direct", "legacy"]),
            "snapshot_date": rng.choice(SNAPSHOT_DATES),
        }
        | _generate_file_row(rng)
        for _ in range(2500)
    ]
    # Add students with no confirming record, and one whose only confirming record is invalid.
    for i, row in enumerate(rows[:40]):
        rows.append(
            row | {"your_unique_identifier": f"U{i % 2}_", "record_found_y_n": None}
        )
    rows.append({"snapshot_date": SNAPSHOT_DATES[-1], "your_unique_identifier": "U1_"})
    rows += rng.choices(rows[:60], k=300)
    row_ids = rng.sample(range(-50, 10**6), len(rows))
    return [row | {"row_id": row_id} for row, row_id in zip(rows, row_ids, strict=True)]


def _generate_csv_file(rng: _RandomDataGenerator) -> bytes | None:
    header = [
        name.upper().replace("TWO_YEAR_4_YEAR", "2-YEAR/4-YEAR").replace("Y_N", "Y/N")
        for name in DETAIL_COLUMNS
    ]
    buffer = io.StringIO()
    options = {
        "lineterminator": rng.choice(["\n", "\r\n"]),
        "quoting": rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    }
    writer = csv.writer(buffer, **options)
    writer.writerows(
        [[]] * rng.randrange(2)
        + [rng.choice([header] * 6 + [header[:-1], header[::-1]])]
    )
    for _ in range(rng.choice([0, 5, 40])):
        row = _generate_file_row(rng)
        fields = [row.get(name) for name in DETAIL_COLUMNS]
        writer.writerow(
            rng.choice([fields] * 10 + [[], [" "], fields[1:], [*fields, None]])
        )
    content = buffer.getvalue().encode("latin-1")
    return rng.choice([content] * 6 + [content.rstrip(b"\r\n"), b"", None])


def _generate_delivered_files(rng: _RandomDataGenerator) -> list[dict]:
    names_with_content = [
        *(
            f"x-DETAIL-EFFDT-{day}-RUNDT-20229999.csv"
            for day in ("20210901", "20220901", "20220901", "20220231")
        ),
        "legacy_A_B_2018_02.csv",
        "legacy_C_2017_12_45.csv",
        "legacy_C_2017_13.csv",
        "Legacy_C_2017_01.csv",
    ]
    names_without_content = [
        *(
            f"{'r' * 22}{scope}_654321_{title}.pdf"
            for scope in ("HS000001", "HS000009", "DI000001")
            for title in "AB"
        ),
        "short.pdf",
        "ACADEMICS.pdf",
        "academics.pdf",
        "upper.PDF",
        "new_enr_01_02_2024 (1).csv",
        *(
            f"{kind}_{day}.csv"
            for kind in ("enr_update", "new_enr")
            for day in MERGE_DATES
        ),
    ]
    files = [
        {
            "file_name": rng.choice(names_with_content),
            "file_bytes": _generate_csv_file(rng),
        }
        for _ in range(70)
    ]
    files += [{"file_name": rng.choice(names_without_content)} for _ in range(70)]
    ids = rng.sample(range(1, 10**12), len(files))
    return [
        file | {"file_id": n, "folder": rng.choice("abcdef")}
        for file, n in zip(files, ids, strict=True)
    ]


def _generate_school_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    dates = [date(2019, 6, 10), date(2020, 6, 9)]
    graduates = [
        {
            "student_id": rng.skewed(STUDENT_IDS) or "S1",
            "graduation_date": rng.maybe(dates),
            "graduation_year": rng.maybe([2014, 2015, 2019, 2020]),
            "site_id": rng.maybe([1, 2, 3]),
            "site_short_name": rng.dirty(["Hill", "Vale"]),
        }
        for _ in range(60)
    ]
    name_cols = (
        "first_name",
        "middle_name",
        "last_name",
        "legal_first_name",
        "legal_middle_name",
        "legal_last_name",
    )
    history = [
        {
            "student_id": rng.choice(STUDENT_IDS + STUDENT_IDS[:1] * 3),
            "school_date": rng.choice(dates),
            "birth_date": rng.maybe([date(2001, 2, 3)]),
            "gender": rng.dirty("FMX"),
            "federal_race": rng.dirty(["Asian", "White", "white"]),
            **{name: rng.dirty([name, None]) for name in name_cols},
            **{
                flag: rng.maybe([True, False])
                for flag in ("is_sed", "is_ell", "has_iep")
            },
        }
        for _ in range(80)
    ]
    sites = [
        {
            "site_id": rng.choice([1, 2]),
            "academic_year": rng.choice([2015, 2019, 2020]),
            "site_name": rng.dirty(["Hill School"]),
            "site_short_name": rng.dirty(["Hill", "Vale", "Été"]),
            "ceeb_code": rng.dirty(["000001", "000002"]),
        }
        for _ in range(10)
    ]
    return {"graduates": graduates, "student_history": history, "site_history": sites}


def _generate_crm_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    contacts = [
        {
            "contact_id": f"C{number}",
            "last_name": rng.choice(["Doe", "Ünal", "李", "Doe ", "😀", ""]),
            "network_student_id": (
                rng.dirty(STUDENT_IDS[1:])
                if number >= len(STUDENT_IDS)
                else STUDENT_IDS[number]
            ),
            "hs_class": rng.dirty(
                ["2019"] * 9
                + ["2017"] * 6
                + ["2018", "2024", "2025", "1899", "19", "2019\n"]
            ),
            "high_school": rng.skewed(
                [
                    "Hill",
                    "All",
                    "St. Mary's [East] Academy 1",
                    "St. Mary's [East] Academy 2",
                ]
            ),
            "ethnicity": rng.dirty(["Hispanic", "White", "hispanic"]),
            "highest_act": rng.maybe([18, 22, 30]),
            "hs_gpa": rng.maybe([2.5, 3.0, 3.7, float("nan"), float("inf")]),
            "low_income": rng.maybe([True, False]),
            "currently_enrolled_at": rng.dirty(["College 0", None]),
            "review_reason": rng.dirty(FREE_TEXT),
        }
        for number in range(45)
    ]
    contacts[0] |= {"hs_class": "2019", "high_school": "Hill"}
    pct_cols = (
        "retention_pct",
        "grad_pct",
        "grad_aah_pct",
        "transfer_pct",
        "transfer_aah_pct",
    )
    accounts = [
        {
            "account_id": f"A{number}",
            "account_name": "" if number == 2 else f"College {number}",
            "nces_id": f"N{number}" if number < 4 else rng.dirty(["N9"]),
            "college_type": COLLEGE_TYPES[number % len(COLLEGE_TYPES)],
            **{name: rng.dirty(PERCENTAGES) for name in pct_cols},
        }
        for number in range(40)
    ]
    enrollments = []
    for number in rng.sample(range(10**4), 500):
        start, end = (
            rng.period()
            if rng.random() < 0.7
            else (rng.near_check(2017), rng.near_check(2019))
        )
        enrollments.append(
            {
                "enrollment_id": f"E{number}",
                "contact_id": rng.skewed([f"C{n}" for n in range(50)]),
                "account_id": rng.skewed(
                    ["A0", "A1", "A2", "A3", "A4", "A5", "unknown"]
                ),
                "start_date": rng.typed(start),
                "end_date": rng.typed(end) if rng.random() < 0.8 else None,
                "verified_date": rng.typed(end),
                "status": rng.dirty(STATUSES),
                "degree_type": rng.dirty(DEGREE_TYPES),
                "data_source": rng.dirty(["Transcript/Grade Report", "Phone"]),
                **{
                    name: rng.dirty(FREE_TEXT)
                    for name in ("degree_text", "major_text", "withdrawal_reason")
                },
            }
        )
    return {
        "crm_contacts": contacts,
        "crm_accounts": accounts,
        "crm_enrollments": enrollments,
    }


def _build_lookup_tables() -> dict[str, list[dict]]:
    colleges = [
        ("10000", "wrong"),
        ("10000", "N0"),
        ("20000", "N1"),
        ("20007", None),
        ("30000", "N2"),
        ("40000", "N3"),
    ]
    colleges += [("100010000", "N7"), ("", "N0"), (None, "N0"), ("050000", "N0")]
    degrees = [
        ("BACHELOR", "Master's"),
        ("BACHELOR", "Bachelor's"),
        ("AA", "Associate's"),
        ("MBA", ""),
        (None, "x"),
    ]
    return {
        "college_list": [
            {"opeid": opeid, "nces_id": nces_id, "college_name": nces_id}
            for opeid, nces_id in colleges
        ],
        "degree_list": [
            {"degree_title": title, "degree_type": degree_type}
            for title, degree_type in degrees
        ],
    }


def _generate_admissions_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    results = [
        {
            "hs_class": rng.dirty(["2022", "2023", "2024", "24"]),
            "nces_id": rng.skewed([f"N{number}" for number in range(25)]),
            "selectivity": rng.dirty(["Open", "open"]),
            "gpa": rng.dirty(
                ["2.1", "2.2", "2.3", "3.", ".5"] * 5
                + ["3,25", "85%", " -3.5 ", "+.5%", ".", "1e2"]
            ),
            "act": rng.dirty(
                ["20", "21", "22"] * 8 + ["24.0", " 25 ", "-1", "1234567890", "２０"]
            ),
            "act25": rng.dirty(["20", "21", "#N/A"]),
            "act50": rng.dirty(["22.5"]),
            "y": rng.dirty(["0", "1"] * 6 + ["1.0", "2", "Pending"]),
        }
        for _ in range(600)
    ]
    results = [row | {"student_id": rng.skewed(STUDENT_IDS)} for row in results]
    cases = {f"college {number}": ["nces_id", f"N{number}"] for number in range(25)} | {
        "all": [],
        "null cells": None,
        "unpaired": ["selectivity", "Open", "y"],
        "said twice": [
            "selectivity",
            "Open",
            "hs_class",
            "2023",
            "selectivity",
            "Open",
        ],
        "contradiction": ["selectivity", "Open", "selectivity", "open"],
        "empty value": ["selectivity", ""],
        "null value": ["selectivity", None],
        "null column": [None, "Open"],
        "no text column": ["result_id", "1"],
        "one outcome": ["y", "1"],
        "collinear": ["act", "20"],
        "# comment": [],
        "": [],
    }
    case_rows = [
        {"case_name": name, "cells": cells}
        for name, cells in [("all", ["y", "1"]), *cases.items()]
    ]
    return {"admission_results": results, "odds_cases": case_rows}


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = _RandomDataGenerator(seed)
    return write_tables(
        output_dir,
        registry_detail=_generate_registry_detail(rng),
        delivered_files=_generate_delivered_files(rng),
        **_generate_school_tables(rng),
        **_generate_crm_tables(rng),
        **_build_lookup_tables(),
        **_generate_admissions_tables(rng),
    )
