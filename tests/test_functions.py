"""Edge-case tests for column expressions."""

import csv
import io
import random
import re
from datetime import date
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, transform

from pinwatch import AuditConfig
from pinwatch.functions import aggregates, csv_text, dates, numbers
from pinwatch.functions.columns import lookup
from pinwatch.functions.tiers import tier
from tests.builders import BAD_DATES, frame, month, make_scored_panel


def apply(spark, column_fn, data_type, values):
    df = frame(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


def day_by_rule(text):
    text = (text or "").strip(" ")
    if match := re.fullmatch(r"(\d\d?)([-/])(\d\d?)\2(\d{4})", text, re.ASCII):
        parts = match[4], match[3], match[1]
    elif match := re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)", text, re.ASCII):
        parts = match.groups()
    else:
        return None
    try:
        return date(*map(int, parts)) if int(parts[0]) >= 1000 else None
    except ValueError:
        return None


def test_parse_day_accepts_all_supported_formats(spark):
    texts = ["01-03-2025", "1/3/2025", "1-03-2025", "2025-03-01", "  01/03/2025 "]
    assert set(apply(spark, dates.parse_day, "string", texts)) == {date(2025, 3, 1)}


def test_parse_day_returns_null_for_invalid_dates(spark):
    assert set(apply(spark, dates.parse_day, "string", BAD_DATES)) == {None}


def test_parse_day_matches_reference_on_fuzzed_dates(spark):
    rng, texts = random.Random(1), []
    for _ in range(20_000):
        text = list(rng.choice(["28-02-2024", "9/1/1000", "9999-12-31", " 5-10-1582 "]))
        for _ in range(rng.randrange(3)):
            text[rng.randrange(len(text))] = rng.choice(
                [*"0123456789-/ T+\né", "", "11"]
            )
        texts.append("".join(text))
    assert apply(spark, dates.parse_day, "string", texts) == list(
        map(day_by_rule, texts)
    )


def test_parse_day_matches_reference_on_two_character_substitutions(spark):
    texts = []
    for positions in combinations(range(10), 2):
        for chars in product("019-/ T+:\t\x7f", repeat=2):
            substitutions = dict(zip(positions, chars, strict=True))
            texts.append(
                "".join(
                    substitutions.get(*indexed_char)
                    for indexed_char in enumerate("21-11-2025")
                )
            )
    assert apply(spark, dates.parse_day, "string", texts) == list(
        map(day_by_rule, texts)
    )


def test_months_round_trip_and_are_consecutive_across_years(spark):
    months = ["1000-01", "1582-10", "2025-12", "2026-01", "9999-12"]
    month_numbers = apply(spark, dates.month_number, "string", months)
    assert month_numbers[3] - month_numbers[2] == 1
    assert apply(spark, dates.numbered_month, "bigint", month_numbers) == months
    month_starts = apply(spark, dates.parse_month, "string", months)
    assert apply(spark, dates.format_month, "date", month_starts) == months


def test_parse_count_accepts_only_digits_with_optional_zero_fraction(spark):
    valid = {"12": 12, "12.0": 12, "007": 7, "9" * 15: 10**15 - 1}
    invalid = ["", "-1", "+1", "1.5", "1.00", "1.", ".0", "1e3", "1,000", "9" * 16]
    invalid += ["１２", "1\n", None]
    assert apply(spark, numbers.parse_count, "string", valid) == list(valid.values())
    assert set(apply(spark, numbers.parse_count, "string", invalid)) == {None}


@pytest.mark.parametrize("places", [2, 3, 4])
def test_round_even_matches_numpy(spark, places):
    values = [
        0.025,
        *(
            numerator / denominator
            for denominator in range(1, 81)
            for numerator in range(denominator)
        ),
    ]
    rounded = apply(spark, lambda x: numbers.round_even(x, places), "double", values)
    assert rounded == np.round(values, places).tolist()


def test_truncation_tolerates_floating_point_error(spark):
    values = [2.9, 2.9999999, 3.0000001, 0.5]
    assert apply(spark, numbers.whole_number, "double", values) == [2, 3, 3, 0]


def test_clip_upper_preserves_nulls(spark):
    clipped = apply(
        spark, lambda x: numbers.clip_upper(x, lit(5.0)), "double", [None, 1.0, 9.0]
    )
    assert clipped == [None, 1.0, 5.0]


def test_lookup_returns_null_for_unknown_keys(spark):
    result = apply(spark, lambda x: lookup(x, {"a": 1}), "string", ["a", "b", None])
    assert result == [1, None, None]


def test_csv_parsing_round_trips_csv_writer_output(spark):
    rng = random.Random(2)
    records = [
        ["".join(rng.choices('a1 ,"é', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(2000)
    ]
    text = io.StringIO()
    csv.writer(text).writerows(records)

    def parse(content):
        fields = transform(csv_text.split_lines(content), csv_text.split_fields)
        return transform(fields, lambda line: transform(line, csv_text.unquote))

    assert apply(spark, parse, "string", [text.getvalue()]) == [records]


@pytest.mark.parametrize(
    ("values", "median", "mean"),
    [
        ([None], None, None),
        ([3.0, None], 3, 3),
        ([4.0, 1.0, 2.0, 9.0], 3, 4),
        ([1.0, 7.0, 1.0], 1, 3),
    ],
)
def test_monthly_statistics_skip_nulls(spark, values, median, mean):
    df = frame(spark, "x double", [(value,) for value in values])
    result_df = df.agg(aggregates.median_of_months("x"), aggregates.mean_of_months("x"))
    assert tuple(result_df.first()) == (median, mean)


def test_tier_boundary_values(spark):
    expected = {
        (501, 0, 0): "critical",
        (500, 0, 0): "watchlist",
        (200, 0, 0): "watchlist",
        (199, 0, 0): "low_volume",
        (904, 100, 0): "healthy",
        (905, 100, 0): "critical",
        (0, 600, 0): "critical",
        (0, 0, 900): "healthy",
        (5, 0, 600): "critical",
        (0, 0, 0): "healthy",
    }
    months = [
        month(1, bio_adult=b, demo_child=d, enrol_infant=e) for b, d, e in expected
    ]
    rows = (
        make_scored_panel(spark, months)
        .select("bio_total", "demo_total", "enrol_total", tier())
        .collect()
    )
    assert {row[:3]: row[3] for row in rows} == expected


@pytest.mark.parametrize(
    "change", [{"sync_gap": 80}, {"starts": 0}, {"watchlist_volume": 501}]
)
def test_config_rejects_invalid_thresholds(change):
    with pytest.raises(ValueError, match=next(iter(change))):
        AuditConfig(**change)
