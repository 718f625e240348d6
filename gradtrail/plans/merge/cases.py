"""Numbered match cases. Cases 1 to 17 are the pair matching rules, in priority order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from gradtrail.functions.text import sql_text
from gradtrail.vocabulary import (
    ATTENDING,
    CERTIFICATE,
    DID_NOT_MATRICULATE,
    EMPLOYMENT,
    GRADUATED,
    LEFT_STATUSES,
    MATRICULATING,
    NOT_STARTED_STATUSES,
    TRADE,
    TRANSFERRED,
    WITHDREW,
)

# Join key for candidate pairs.
MATCH_KEY = ["contact_id", "account_id"]

# Start dates are "near" if the CRM start is between 59 days before and 130 days after the imported start.
NEAR_FROM, NEAR_TO = -59, 130


@dataclass(frozen=True)
class MatchRule:
    """Match criteria for a pair with the same contact and college. Empty statuses allow any status, including null."""

    rank: int
    description: str
    near: bool = False
    equal: tuple[str, ...] = ()
    import_statuses: tuple[str, ...] = ()
    crm_statuses: tuple[str, ...] = ()

    def admits(self, side: str) -> str:
        """Return the SQL status predicate for one side, ``import`` or ``crm``."""
        statuses = self.import_statuses if side == "import" else self.crm_statuses
        return (
            f"{side}_status IN ({', '.join(map(sql_text, statuses))})"
            if statuses
            else "true"
        )

    def condition(self) -> str:
        range_predicates = (
            [f"datediff(crm_start, import_start) BETWEEN {NEAR_FROM} AND {NEAR_TO}"]
            if self.near
            else []
        )
        equality_predicates = [
            f"import_{field} <=> crm_{field}" for field in self.equal
        ]
        return " AND ".join(
            [
                self.admits("import"),
                self.admits("crm"),
                *range_predicates,
                *equality_predicates,
            ]
        )

    def day(self, side: str) -> str:
        return f"unix_date({side}_start)" if self.near else "0"

    def pool(self, side: str) -> str:
        """Return SQL that serializes the equality fields into a pool key, which is null for ineligible rows."""
        fields = ", ".join(f"string({side}_{field})" for field in self.equal)
        return f"if({self.admits(side)} AND {self.day(side)} IS NOT NULL, to_json(array({fields})), NULL)"

    def reach(self) -> tuple[int, int]:
        """Return the tolerance: how many days before and after a CRM row's ``day`` a matching session's may fall."""
        return (NEAR_TO, -NEAR_FROM) if self.near else (0, 0)


def _near_start_rule(
    rank: int, description: str, imported: tuple[str, ...], crm: tuple[str, ...]
) -> MatchRule:
    return MatchRule(
        rank, description, near=True, import_statuses=imported, crm_statuses=crm
    )


MATCH_RULES = (
    MatchRule(1, "Identical", equal=("start", "end", "status")),
    MatchRule(2, "Identical but for a near start", near=True, equal=("end", "status")),
    _near_start_rule(3, "Both graduated", (GRADUATED,), (GRADUATED,)),
    _near_start_rule(4, "Graduation new to the CRM", (GRADUATED,), ()),
    _near_start_rule(5, "Both attending", (ATTENDING,), (ATTENDING,)),
    _near_start_rule(6, "Both left", LEFT_STATUSES, LEFT_STATUSES),
    _near_start_rule(
        7, "Attending, but not started in the CRM", (ATTENDING,), NOT_STARTED_STATUSES
    ),
    _near_start_rule(
        8, "Attending, but graduated in the CRM", (ATTENDING,), (GRADUATED,)
    ),
    _near_start_rule(9, "Attending, but left in the CRM", (ATTENDING,), LEFT_STATUSES),
    _near_start_rule(10, "Left, but graduated in the CRM", LEFT_STATUSES, (GRADUATED,)),
    _near_start_rule(11, "Left, but attending in the CRM", LEFT_STATUSES, (ATTENDING,)),
    _near_start_rule(
        12, "Left, but not started in the CRM", LEFT_STATUSES, NOT_STARTED_STATUSES
    ),
    _near_start_rule(13, "Near start with an unusual CRM status", (), ()),
    MatchRule(14, "Same status, starts apart", equal=("status",)),
    MatchRule(15, "Graduated in the CRM, starts apart", crm_statuses=(GRADUATED,)),
    MatchRule(
        16, "Graduation new to the CRM, starts apart", import_statuses=(GRADUATED,)
    ),
    MatchRule(17, "Same college only"),
)

# Cases for unmatched rows, as (field, value) conditions. The first matching case applies.
IMPORT_ONLY_CASES = {
    18: ("status", ATTENDING),
    19: ("status", GRADUATED),
    20: ("status", TRANSFERRED),
    21: ("status", WITHDREW),
}
CRM_ONLY_CASES = {
    22: ("degree_type", EMPLOYMENT),
    23: ("degree_type", TRADE),
    24: ("degree_type", CERTIFICATE),
    25: ("status", ATTENDING),
    26: ("status", WITHDREW),
    27: ("status", TRANSFERRED),
    28: ("status", GRADUATED),
    29: ("status", MATRICULATING),
    30: ("status", None),
    31: ("status", DID_NOT_MATRICULATE),
}

# Cases grouped by how the merge handles them.
START_CONFLICT_CASES = range(14, 18)
LEFT_BUT_GRADUATED_CASE = 10
NO_UPDATE_CASE = 13
CRM_PRECEDENCE_CASES = (7, 8, 9, 10, 12, 15)
UNCONFIRMED_CASES = range(25, 29)
STANDALONE_CHECK_CASES = range(25, 31)


def match_rank() -> Column:
    """Return the rank of the first rule that a pair satisfies."""
    return expr(
        f"CASE {' '.join(f'WHEN {rule.condition()} THEN {rule.rank}' for rule in MATCH_RULES)} END"
    )


def unmatched_case_no(side: str, cases: dict[int, tuple[str, str | None]]) -> Column:
    """Return the number of the first case in ``cases`` that the struct column ``side`` satisfies."""
    branches = (
        f"WHEN {side}.{field} <=> {'NULL' if value is None else sql_text(value)} THEN {case_no}"
        for case_no, (field, value) in cases.items()
    )
    return expr(f"CASE {' '.join(branches)} END")


def in_cases(*case_numbers: int) -> Column:
    return expr(f"case_no IN ({', '.join(map(str, case_numbers))})")


def description() -> Column:
    """Map ``case_no`` to a human-readable description."""
    labels = {rule.rank: rule.description for rule in MATCH_RULES}
    labels |= {
        case_no: f"Only imported: {value}"
        for case_no, (_, value) in IMPORT_ONLY_CASES.items()
    }
    labels |= {
        case_no: f"Only in the CRM: {value or 'no status'}"
        for case_no, (_, value) in CRM_ONLY_CASES.items()
    }
    return expr(
        f"CASE case_no {' '.join(f'WHEN {n} THEN {sql_text(label)}' for n, label in labels.items())} END"
    )
