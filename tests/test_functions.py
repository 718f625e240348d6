from datetime import date, timedelta

import pytest
from pyspark.sql.functions import explode, lit

from gradtrail.functions import check_dates, college_codes, dates, numbers, text


def only(valid_cases: dict, *invalid_inputs: str) -> dict:
    return valid_cases | dict.fromkeys(invalid_inputs)


CASES = {
    dates.compact_date: only(
        {"20200229": date(2020, 2, 29), "99991231": date(9999, 12, 31)},
        "20190229",
        "20221301",
        "2021091",
        "202109011",
        "00000101",
        "2020-1-1",
        " 2020101",
        "20200101\n",
        "",
    ),
    dates.typed_date: only(
        {
            "2020-02-29": date(2020, 2, 29),
            "1/2/2020": date(2020, 1, 2),
            "12/03/2020": date(2020, 12, 3),
        },
        "2/30/2020",
        "13/1/2020",
        "01/02/20",
        "2020-1-5",
        " 2020-01-05",
        "2020-01-05T00",
        "Fall 2020",
        "1/1/0000",
    ),
    numbers.plain_number: only(
        {"3.25": 3.25, "3.": 3.0, ".5": 0.5},
        "-1",
        " 1",
        "3,25",
        "1e2",
        ".",
        "1.2.3",
        "NaN",
        "２",
    ),
    numbers.percentage: only({"62": 0.62, "50%": 0.5, "0": 0.0}, "#N/A", "5%%", "%"),
    numbers.loose_integer: only(
        {" 24 ": 24, "-3": -3, "+7": 7}, "24.0", "1234567890", "2 4", "\t24"
    ),
    numbers.loose_share: only({" 85% ": 0.85, "-.5%": -0.005}, "85", "85 %"),
    college_codes.branch_key: only({"012345-01": "1234501"}, "12345", "1-2-3", "A-1"),
    college_codes.main_campus_key: only(
        {"012345-01": "1234500", "7-123": "700"}, "-01"
    ),
    text.title_case: {
        name: name.title()
        for name in ("O'NEIL-DÍAZ", " mc  coy", "jo2ann", "ÉLAN", "X", "", "李 A")
    },
    text.safe_label: {
        "St. Mary's [East] Academy": "St_ Mary_s _East_ ",
        'a/b:c*?!"\\': "a_b_c____\\",
    },
    text.folder_name: {"2019 École_A-1": "2019 ~C3~89cole_A-1", "~+%": "~7E~2B~25"},
    text.student_id: {"_0012__": "0012", "A_B_": "A_B", "_": ""},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_functions_parse_strings_strictly(spark, function):
    expected = CASES[function] | {None: None}
    input_df = spark.range(1).select(explode(lit(list(expected))).alias("text"))
    assert dict(input_df.select("text", function("text")).collect()) == expected


def test_recode_handles_special_characters(spark):
    mapping = {"it's": "a\\b", "%": "'"}
    input_df = spark.range(1).select(explode(lit([*mapping, "other"])).alias("text"))
    assert dict(
        input_df.select("text", text.recode("text", mapping, "?")).collect()
    ) == mapping | {"other": "?"}
    assert input_df.select(text.recode("text", {})).distinct().collect() == [(None,)]


def test_check_indexes_bracket_every_day_of_a_leap_year(spark):
    days_df = spark.range(366).selectExpr("date_add(DATE '2020-01-01', int(id)) AS day")
    indexes_df = days_df.withColumns(
        {
            "after": check_dates.check_on_or_after("day"),
            "before": check_dates.check_on_or_before("day"),
        }
    )
    checks = [
        date(year, *month_day)
        for year in (2019, 2020, 2021)
        for month_day in check_dates.CHECK_DAYS
    ]
    bounds_df = indexes_df.select(
        "day",
        "before",
        check_dates.check_date("before"),
        check_dates.check_date("after"),
    )
    for day, index, lower_bound, upper_bound in bounds_df.collect():
        assert lower_bound == max(check for check in checks if check <= day)
        assert upper_bound == min(check for check in checks if check >= day)
        assert index == check_dates.latest_check_index(day)


def test_cohort_is_tracked_from_its_first_autumn_check_date():
    first_check = date(2024, 10, 15)
    assert check_dates.latest_checked_class(first_check) == 2024
    assert check_dates.latest_checked_class(first_check - timedelta(1)) == 2023
    days = (first_check, date(2025, 1, 20), date(2025, 9, 1), date(2025, 10, 15))
    assert [check_dates.count_class_semesters(2024, day) for day in days] == [
        1,
        2,
        2,
        3,
    ]
