"""Tests for numeric parsing, role-based imputation, categorical encoding and date splits. The invalid inputs are synthetic."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from duecast.functions.dates import in_window, parse_day
from duecast.operators import cleaning, periods
from duecast.operators.encoding import fit_levels, fit_lifts, with_codes, with_lifts
from duecast.plans.common_sql import FEATURE_ROLES, impute_category, unpivot_snapshot
from duecast.plans.preparation import clean_typed_features
from duecast.settings import SamplePeriods
from duecast.sources.manifests import Manifest
from duecast.sources.metadata import create_small_df
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import get_physical_plan, collect_sorted

VALID_NUMBERS = {
    "1.5": 1.5,
    " 2 ": 2.0,
    "1e3": 1000.0,
    "+.5": 0.5,
    "5.": 5.0,
    "-007": -7.0,
}
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "1\n",
    "\t1",
    *"-- abc NaN inf 1,000 1d 1_000 0x1p3 1e999 ७ .".split(),
]


def make_strings_df(spark, values):
    return create_small_df(spark, [(value,) for value in values], "x string")


def column(df):
    return [row.x for row in df.collect()]


def test_coerce_numeric_parses_only_ascii_decimals(spark):
    coerced_df = cleaning.coerce_numeric(
        make_strings_df(spark, [*VALID_NUMBERS, *INVALID_NUMBERS]), ["x"]
    )
    assert column(coerced_df) == [
        *VALID_NUMBERS.values(),
        *[None] * len(INVALID_NUMBERS),
    ]
    assert column(cleaning.coerce_numeric(coerced_df, ["x"])) == column(coerced_df)


def test_coerce_numeric_handles_any_type_and_special_column_names(spark):
    df = create_small_df(
        spark,
        [
            (True, Decimal("1.25"), 0.5, math.inf, date(2023, 1, 1)),
            (False, None, math.nan, -1.0, None),
        ],
        "`a b` boolean, `c.d` decimal(12,2), `e``f` float, g double, h date",
    )
    coerced_df = cleaning.coerce_numeric(df, df.columns)
    assert collect_sorted(coerced_df) == [
        (0, None, None, -1, None),
        (1, 1.25, 0.5, None, None),
    ]


def test_strict_cast_preserves_non_finite_numbers(spark):
    converted = column(
        cleaning.cast_numeric_strict(
            make_strings_df(spark, ["-NaN", " 2 ", "", None, "-inf", "1e999"]), ["x"]
        )
    )
    assert math.isnan(converted[0])
    assert converted[1:] == [2.0, None, None, -math.inf, math.inf]


@pytest.mark.parametrize("bad", ["--", " ", "12d"])
def test_strict_cast_error_reports_column_and_invalid_value(spark, bad):
    with pytest.raises(PySparkException, match=f"Column x holds '{bad}'"):
        cleaning.cast_numeric_strict(
            make_strings_df(spark, ["1", bad]), ["x"]
        ).collect()


def test_impute_categories_replaces_only_null_and_exact_placeholder(spark):
    cleaned_df = cleaning.impute_categories(
        make_strings_df(spark, [None, "--", "a--b", " --", ""]), ["x"]
    )
    assert column(cleaned_df) == ["missing", "missing", "a--b", " --", ""]


def test_roles_are_case_sensitive_and_categorical_takes_precedence():
    role_entries = (
        ("a", "Numerical"),
        ("b", "Numerical"),
        ("b", "Categorical"),
        ("c", "numerical"),
        ("d", None),
    )
    assert [Manifest((), role_entries).role(name) for name in "abcde"] == [
        "Numerical",
        "Categorical",
        *["Others"] * 3,
    ]


def test_inputs_are_cleaned_by_role(spark):
    df = create_small_df(
        spark,
        [("x", "x", "abc"), ("1", "2", "--")],
        "typed string, untyped string, kind string",
    )
    manifest = Manifest(
        ("kind", "untyped", "typed"), (("typed", "Numerical"), ("kind", "Categorical"))
    )
    assert collect_sorted(cleaning.clean_by_role(df, manifest)) == [
        (-99999, None, "abc"),
        (1, 2, "missing"),
    ]
    assert collect_sorted(
        cleaning.clean_by_role(df, manifest, coerce_all=True), "kind"
    ) == [("missing",), ("missing",)]
    vectors = df.select(
        cleaning.input_vector(df, manifest), cleaning.count_imputed(df, manifest)
    ).collect()
    assert vectors == [([None, None, -99999], 1), ([None, 2, 1], 0)]


def test_cleaned_snapshot_matches_per_cell_sql_reference(spark, awkward_dir):
    cleaned_cells = run_sql(
        f"""WITH {unpivot_snapshot()}
        SELECT feature, feature_role, list(coalesce(value, -99999) ORDER BY row_id) AS "Numerical",
               list({impute_category("text")} ORDER BY row_id) AS "Categorical"
        FROM cells JOIN {FEATURE_ROLES} USING (feature) WHERE feature_role <> 'Others' GROUP BY ALL""",
        awkward_dir,
    )
    expected = run_sql("SELECT loan_id, full_date FROM feature_base", awkward_dir)
    for feature in cleaned_cells.to_pylist():
        expected = expected.append_column(
            feature["feature"], [feature[feature["feature_role"]]]
        )
    cleaned_df = clean_typed_features(spark, awkward_dir)
    assert sorted(cleaned_df.columns) == sorted(expected.column_names)
    assert_same_rows(cleaned_df, expected.select(cleaned_df.columns))


def test_input_vector_rejects_missing_columns(spark):
    with pytest.raises(ValueError, match=r"\['X', 'y'\]"):
        cleaning.input_vector(make_strings_df(spark, []), Manifest(("x", "X", "y")))


def test_category_codes_follow_code_point_order_and_unseen_values_share_a_code(spark):
    levels = fit_levels(
        make_strings_df(spark, ["b", "B", None, "--", "😀", "Ａ"]), ["x"]
    )
    encoded_df = with_codes(
        make_strings_df(spark, ["B", "b", "--", "Ａ", "😀", "new"]), levels, ["x"]
    )
    assert dict(encoded_df.collect()) == {
        "B": 0,
        "b": 1,
        "--": 2,
        "Ａ": 3,
        "😀": 4,
        "new": 5,
    }


def test_lifts_are_smoothed_and_zero_for_unseen_levels(spark):
    train_df = create_small_df(
        spark, [("a", 1)] * 50 + [("b", 0)] * 50 + [("a", None)], "x string, label int"
    )
    encoded_df = with_lifts(
        make_strings_df(spark, ["a", "b", "c"]),
        fit_lifts(train_df, ["x"], "label"),
        ["x"],
    )
    assert dict(encoded_df.collect()) == {"a": 0.25, "b": -0.25, "c": 0}


def test_date_window_uses_calendar_days_and_out_of_time_split_uses_midnight(spark):
    timestamps = [
        datetime(2023, 5, 14, 23),
        datetime(2023, 5, 15),
        datetime(2023, 5, 15, 10),
        datetime(2023, 5, 16),
        None,
    ]
    df = create_small_df(spark, enumerate(timestamps), "n int, full_date timestamp_ntz")
    assert collect_sorted(
        df.filter(in_window("full_date", "2023-05-15", "2023-05-16")), "n"
    ) == [(1,), (2,)]
    train_df, out_of_time_df = periods.split_out_of_time(df, "2023-05-15")
    assert (collect_sorted(train_df, "n"), collect_sorted(out_of_time_df, "n")) == (
        [(0,), (1,)],
        [(2,), (3,)],
    )


def test_date_window_filter_is_pushed_down_to_parquet_scan(lake):
    filtered_df = (
        lake["feature_base"]
        .filter(in_window("full_date", "2023-06-02", "2023-06-03"))
        .select("loan_id")
    )
    assert "GreaterThanOrEqual(full_date,2023-06-02" in get_physical_plan(filtered_df)
    assert (
        "ReadSchema: struct<loan_id:bigint,full_date:timestamp_ntz>"
        in get_physical_plan(filtered_df)
    )


@pytest.mark.parametrize(
    "text",
    ["2023-02-30", "2023-5-1", "20230501", "02/06/2023", "2023-05-01 ", "0000-01-01"],
)
def test_parse_day_rejects_malformed_dates(text):
    with pytest.raises(ValueError, match="date"):
        parse_day(text)


def test_sample_period_dates_must_be_ascending():
    with pytest.raises(ValueError, match="ascend"):
        SamplePeriods(train_end=date(2023, 1, 1))
