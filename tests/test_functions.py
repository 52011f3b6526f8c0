"""Test column expressions on dirty data. Results must be identical with ANSI mode on and off."""

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tracklake.functions.bits import set_bits
from tracklake.functions.dates import leading_year, partial_date, utc_date, week_start
from tracklake.functions.json_values import is_json_object
from tracklake.functions.lists import distinct_entries, first_where, tallest_image
from tracklake.functions.measures import dual_score, minutes, whole_number
from tracklake.functions.names import (
    clean_isrc,
    is_blank,
    loose_name,
    loose_title,
    name_key,
    song_title,
    stable_id,
    valid_isrc,
)
from tracklake.operators.documents import explode_json_entries
from tracklake.sources.small_tables import create_local_df

LONG_MAX = 2**63 - 1


@pytest.fixture(params=["ansi", "legacy"])
def evaluate(request, spark, configure):
    configure("spark.sql.ansi.enabled", request.param == "ansi")

    def evaluate_function(function, sql_type: str, values) -> list:
        df = create_local_df(spark, [(value,) for value in values], f"value {sql_type}")
        return [result for (result,) in df.select(function(col("value"))).collect()]

    return evaluate_function


@pytest.mark.parametrize(
    ("function", "sql_type", "expected"),
    [
        (
            whole_number,
            "string",
            {" 12 ": 12, "+12": 12, "\t-1\n": -1, "007": 7, str(LONG_MAX): LONG_MAX},
        ),
        (
            whole_number,
            "string",
            dict.fromkeys(
                ["", "n/a", "12.7", "1,234", "9" * 20, "\x0012", "１２", "12L", None]
            ),
        ),
        (
            minutes,
            "bigint",
            {150300: 2.51, 302700: 5.05, 8700: 0.15, -8700: -0.15, None: None},
        ),
        (
            lambda plays: dual_score(plays, lit(2)),
            "bigint",
            {21: 42, LONG_MAX: None, None: None},
        ),
        (
            name_key,
            "string",
            {
                "  A\tB\t ": "a\tb\t",
                "\xa0X": "\xa0x",
                "   ": "",
                "İ": "i̇",
                "ΟΔΟΣ": "οδος",
            },
        ),
        (
            is_blank,
            "string",
            {None: True, "": True, "  ": True, "\t": False, "a": False},
        ),
        (
            loose_name,
            "string",
            {
                "Beyoncé": "beyonce",
                "Beyonce\u0301": "beyonce",
                "ﬁ ①!": "fi1",
                "🌙": "",
                None: None,
            },
        ),
        (
            loose_title,
            "string",
            {
                "A (Live) B": "a",
                "A - B [C]": "a",
                "A-B": "ab",
                "(A)": "a",
                "A [\nB]": "a",
            },
        ),
        (
            song_title,
            "string",
            {
                "A (Live)": "a",
                "A - II. B - 2011 Remaster": "aiib",
                "A (Alive)": "aalive",
            },
        ),
        (
            valid_isrc,
            "string",
            {
                "xx-a1b-24-00001": "XXA1B2400001",
                "n/a": None,
                "XX0000000000": None,
                None: None,
            },
        ),
        (clean_isrc, "string", {"us-ab1 23": "USAB123", "- ": None, None: None}),
        (
            partial_date,
            "string",
            {"2020": date(2020, 1, 1), "2020-02": date(2020, 2, 1)},
        ),
        (
            partial_date,
            "string",
            dict.fromkeys(
                ["2021-02-29", "0000", "2020-1-1", "2020-01-01x", " 2020", "", None]
            ),
        ),
        (
            leading_year,
            "string",
            {"1999-13": 1999, "0000": None, "99": None, None: None},
        ),
        (
            week_start,
            "date",
            {
                date(2025, 2, 23): date(2025, 2, 17),
                date(2025, 2, 24): date(2025, 2, 24),
            },
        ),
        (
            utc_date,
            "timestamp",
            {datetime(2025, 2, 17, 23, 59, tzinfo=UTC): date(2025, 2, 17)},
        ),
        (set_bits, "bigint", {0: [], 8: [3], 5: [0, 2], -(2**63): [63]}),
    ],
)
def test_scalar_functions(evaluate, function, sql_type, expected):
    assert evaluate(function, sql_type, expected) == list(expected.values())


def test_first_where_returns_first_matching_element(evaluate):
    arrays = [[64], None, [], [None, 300, 640]]
    results = evaluate(
        lambda heights: first_where(heights, lambda height: height >= 300),
        "array<int>",
        arrays,
    )
    assert results == [None, None, None, 300]


def test_distinct_entries_removes_nulls_and_duplicates(evaluate):
    assert evaluate(
        distinct_entries, "array<string>", [["a", None, "A", "a"], [], None]
    ) == [["a", "A"], [], None]


def test_tallest_image_breaks_ties_by_url(evaluate):
    arrays = [
        [(64, "z"), (640, "a"), (640, "b"), (640, None)],
        [None, (None, "a")],
        None,
    ]
    assert evaluate(
        tallest_image, "array<struct<height: bigint, url: string>>", arrays
    ) == [(640, "b"), None, None]


def test_stable_id_distinguishes_null_from_empty_and_preserves_field_boundaries(
    evaluate,
):
    pairs = [[None, ""], ["", None], ["", ""], ["a", "b"], ["ab", ""], ["null", ""]]
    assert len(
        set(evaluate(lambda pair: stable_id(pair[0], pair[1]), "array<string>", pairs))
    ) == len(pairs)


def test_is_json_object_accepts_only_a_single_well_formed_object(evaluate):
    # Synthetic inputs; the second list is deliberately invalid.
    valid = ["{}", ' {"a": [1]}\n', '{"a": 1, "a": 2}', '{"seal": "wax"}']
    invalid = [
        None,
        "",
        "[]",
        "null",
        "{",
        "{} x",
        "{} {}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
    ]
    results = evaluate(is_json_object, "string", valid + invalid)
    assert [bool(result) for result in results] == [True] * len(valid) + [False] * len(
        invalid
    )


@pytest.mark.parametrize(
    "entries",
    [[{"a": 1.5, "b": 'é\n🌙 " \\'}, None], ["7", 7, [True], None, {"a": {}}], []],
)
def test_explode_json_entries_emits_single_line_json_and_preserves_values(
    spark, entries
):
    df = create_local_df(
        spark, [(1, json.dumps(entries, indent=2))], "file int, text string"
    )
    lines = [row.record for row in explode_json_entries(df, "text", ["file"]).collect()]
    assert [json.loads(line) for line in lines] == entries
    assert not any("\n" in line for line in lines)
