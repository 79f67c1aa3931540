"""Test parsing, type compatibility and inference against a Python reference that uses parsed values, not raw text."""

import re
from datetime import datetime, time
from decimal import ROUND_HALF_UP, Context, Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from dayfold.functions import spelling
from dayfold.functions.column_types import ColumnType
from dayfold.operators.inference import profile_deliveries
from dayfold.session import create_local_df
from dayfold.sources.delimited import (
    LINES_SCHEMA,
    parse_records_by_name,
    with_positions,
)
from dayfold.sources.stage import Delivery
from tests.helpers import MON, row_multiset, type_names

TYPES = [
    ColumnType.parse(name)
    for name in "boolean date timestamp_ntz string varchar(3) bigint decimal(2,2) decimal(3,1) decimal(38,0)".split()
]

EDGE_CASE_TEXTS = [
    *"7 -7.50 .00 -.5 0 -0 007 -007.0 0.995 .994 99.94 99.95 -99.951 099.949 100 7. +7 1e3 1,5 - . -. 1.2.3".split(),
    *"true FALSE tRuE yes t 1 null NaN Infinity ٣ é😀x é😀xy".split(),
    *"2025-02-28 2025-02-29 2024-02-29 2025-2-28 1900-01-01 2025-02-28T10:00:00 2025-02 1234-5".split(),
    *(
        " ",
        " 7",
        "7 ",
        "true ",
        "9" * 18,
        "9" * 18 + ".5",
        "9" * 38 + ".4",
        "9" * 39,
        "0" * 50 + "1",
        "1." + "0" * 50,
    ),
    *(
        f"2025-02-28 {time_text}"
        for time_text in "00:00:00 00:00:00.000001 23:59:59.1234567 24:00:00 10:00:60 10:00".split()
    ),
]

NUMBER_LIKE = st.text("-.0459", min_size=1, max_size=7)


def read(text: str):
    """Parse text as a boolean, decimal or datetime, or return it unchanged if it cannot be parsed."""
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    if re.fullmatch(r"-?\d*\.?\d+", text, re.ASCII):
        return Decimal(text)
    if (
        re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.\d{1,6})?)?", text)
        and " 24" not in text
    ):
        try:
            return datetime.fromisoformat(text)
        except ValueError:
            return text
    return text


def expected_problem(text: str, target_type: ColumnType) -> str | None:
    value = read(text)
    if target_type.family == "text":
        return (
            "overflowing"
            if target_type.length and len(text) > target_type.length
            else None
        )
    if not isinstance(
        value, {"boolean": bool, "number": Decimal}.get(target_type.family, datetime)
    ):
        return "unreadable"
    if target_type.family == "number":
        rounded = value.quantize(
            Decimal(1).scaleb(-target_type.scale), ROUND_HALF_UP, Context(prec=200)
        )
        if rounded.copy_abs() >= 10**target_type.integer_digits:
            return "overflowing"
        return "truncated" if rounded != value else None
    return (
        "truncated" if target_type.family == "date" and value.time() != time() else None
    )


def make_lines(spark, columns: dict[str, list[str]]):
    lines = [
        "|".join(columns),
        *("|".join(record) for record in zip(*columns.values())),
    ]
    rows = [
        ("f", "FEED", MON, list(columns), 0, line_no, line)
        for line_no, line in enumerate(lines, 1)
    ]
    return create_local_df(spark, rows, LINES_SCHEMA)


@settings(max_examples=3, deadline=None, database=None)
@example(texts=EDGE_CASE_TEXTS)
@given(texts=st.lists(NUMBER_LIKE, min_size=60, max_size=120, unique=True))
def test_conversion_errors_and_profiles_match_python_reference(spark, texts):
    cases = [
        (text, target_type.name, spelling.get_type_limits(target_type))
        for text in texts
        for target_type in TYPES
    ]
    cases_df = create_local_df(
        spark, cases, f"text string, name string, target {spelling.LIMITS_TYPE}"
    )
    conversion_error = spelling.classify_conversion_error(
        col("text"), spelling.infer_type_family(col("text")), col("target")
    )
    expected = [
        (text, target_type.name, expected_problem(text, target_type))
        for text in texts
        for target_type in TYPES
    ]
    assert row_multiset(
        cases_df.select("text", "name", conversion_error)
    ) == row_multiset(expected)

    columns = {f"c{i}": [text] for i, text in enumerate(texts)}
    profile = profile_deliveries(make_lines(spark, columns))[Delivery("FEED", MON)]
    for target_type in TYPES:
        incompatible_values = {
            columns[name][0]
            for name in profile.misfit_columns(dict.fromkeys(columns, target_type))
        }
        assert incompatible_values == {
            text
            for text in texts
            if expected_problem(text, target_type) not in (None, "truncated")
        }


def test_infers_narrowest_types(spark):
    cases = {
        "flags": (["TRUE", "false", ""], "boolean"),
        "money": ([".00", "-12.5", ""], "decimal(4,2)"),
        "fractions": ([".5", "-.25", "0"], "decimal(3,2)"),
        "widest": (["9" * 37, "1.5", "1"], "decimal(38,1)"),
        "too_wide": (["9" * 38, "1.5", "1"], "string"),
        "padded": (["7", "007", "8"], "string"),
        "padded_credit": (["7", "-01", "8"], "string"),
        "days": (["2024-02-29", "1900-01-01", ""], "date"),
        "no_such_day": (["2025-02-29", "2025-02-28", ""], "string"),
        "moments": (["2025-01-01", "2025-01-01 10:00:00.25", ""], "timestamp_ntz"),
        "spaced": (["1", " ", "2"], "string"),
        "mixed": (["1", "true", ""], "string"),
        "empty": (["", "", ""], "string"),
    }
    lines_df = make_lines(spark, {name: values for name, (values, _) in cases.items()})
    inferred_types = type_names(
        profile_deliveries(lines_df)[Delivery("FEED", MON)].types
    )
    assert list(inferred_types.items()) == [
        (name, type_name) for name, (_, type_name) in cases.items()
    ]


def test_parsing_preserves_text_and_rounds_half_away_from_zero(spark):
    lines_df = make_lines(
        spark,
        {
            "whole": ["2.5", "-2.5"],
            "money": [".005", "-1.004"],
            "day": ["2025-06-02 14:06:00", ""],
            "text": [" ", '"0,07"'],
        },
    )
    schema = {
        "text": "string",
        "day": "date",
        "money": "decimal(4,2)",
        "whole": "bigint",
        "absent": "date",
    }
    parsed_df = parse_records_by_name(
        with_positions(lines_df, schema),
        {name: ColumnType.parse(type_name) for name, type_name in schema.items()},
    )
    assert row_multiset(parsed_df) == row_multiset(
        [
            (" ", MON, Decimal("0.01"), 3, None),
            ('"0,07"', None, Decimal("-1.00"), -3, None),
        ]
    )
