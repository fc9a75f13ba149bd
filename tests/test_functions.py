"""Test column expressions against Python reference results. The malformed JSON is synthetic test data."""

import hashlib
import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, VariantType

from playtally import adhoc
from playtally.functions import payload
from playtally.functions.distributions import chi_square_p_value, t_test_p_value
from playtally.functions.events import variant_of
from playtally.functions.hashing import md5_mod, deterministic_uniform
from playtally.functions.json_values import json_type, parse_object
from playtally.functions.numbers import rounded_ratio
from playtally.sources.tables import read_events
from tests.support import chi_square_tail, t_tails

# Each case is a payload followed by the expected value of field "x" as text, integer, money and flag.
JSON_EXTRACTION_CASES = [
    ('{"x": "gold"}', "gold", None, None, None),
    ('{"x": "\\u00e9"}', "é", None, None, None),
    ('{"x": 7}', None, 7, Decimal(7), None),
    ('{"x": "7"}', "7", 7, Decimal(7), None),
    ('{"x": 4.99}', None, None, Decimal("4.99"), None),
    ('{"x": false}', None, None, None, False),
    ('{"\\u0078": "\\u0074rue"}', "true", None, None, True),
    ('{"y": {"x": 1}, "x": true}', None, None, None, True),
    *[
        (text, None, None, None, None)
        for text in (
            '{"x": null}',
            '{"x": [1]}',
            '{"X": 1}',
            '{"y": {"x": 1}}',
            '{"x": 1',
            '{"x": 1} z',
            "",
        )
    ],
    *[
        (text, None, None, None, None)
        for text in ('[{"x": 1}]', '"{\\"x\\": 1}"', "{'x': 1}")
    ],
]


def evaluate_expression(spark, expression, **columns) -> list:
    return [
        value
        for (value,) in spark.createDataFrame(pa.table(columns))
        .select(expression)
        .collect()
    ]


def test_payload_fields_are_extracted_by_type(spark):
    payloads, *expected = zip(*JSON_EXTRACTION_CASES)
    for field_type, values in zip(
        (payload.TEXT, payload.INTEGER, payload.MONEY, payload.FLAG), expected
    ):
        assert evaluate_expression(
            spark, payload.field("x", field_type), event_properties=payloads
        ) == list(values)
    assert evaluate_expression(
        spark, payload.payload_flag("x"), event_properties=payloads
    ) == list(map(bool, expected[-1]))


def test_sql_json_functions_match_payload_expressions(spark, messy_dir):
    events_df = read_events(spark, messy_dir)
    adhoc.register_views_and_functions(events_df)
    cases = [
        ("json_text", "currency", payload.TEXT_OR_EMPTY),
        ("json_int", "amount", payload.INTEGER_OR_ZERO),
        ("json_number", "price_usd", payload.MONEY_OR_ZERO),
        ("json_flag", "is_first_session", payload.FLAG_OR_FALSE),
    ]
    for sql_fn, field_name, field_type in cases:
        sql_df = spark.sql(
            f"SELECT {sql_fn}(event_properties, '{field_name}'), count(*) FROM events GROUP BY 1"
        )
        assert dict(sql_df.collect()) == dict(
            events_df.groupBy(payload.field(field_name, field_type)).count().collect()
        )
    assert (
        spark.sql(
            "SELECT * FROM players JOIN player_variants USING (run_id, user_id)"
        ).count()
        > 0
    )


def test_json_type_distinguishes_integers_from_other_numbers(spark):
    expected_types = {
        "-3": "integer",
        "123456789012345678901234": "integer",
        "3.0": "number",
        "1e2": "number",
        '"3"': "string",
        "true": "boolean",
        "null": "null",
        "[]": "array",
        '{"<": 1}': "object",
    }
    payloads = [f'{{"x": {value}}}' for value in expected_types]
    members = parse_object(F.col("text"), MapType(StringType(), VariantType()))
    assert evaluate_expression(spark, json_type(members["x"]), text=payloads) == list(
        expected_types.values()
    )


def test_variant_must_be_non_empty_string(spark):
    payloads = [
        '{"a.b c": "x"}',
        '{"a.b c": ""}',
        '{"a.b c": 1}',
        '{"a": {"b c": "x"}}',
        "[]",
    ]
    assert evaluate_expression(spark, variant_of("a.b c"), ab_tests=payloads) == [
        "x",
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("digits", [0, 2, 4])
def test_rounded_ratio_rounds_half_up(spark, digits):
    pairs = [
        (Decimal(cents) / 100, divisor)
        for cents in range(-305, 2000, 7)
        for divisor in (1, 2, 3, 8, 40, 200)
    ]
    pairs.append((Decimal("123456789012.35"), 2))
    expected = [
        float((amount / divisor).quantize(Decimal(10) ** -digits, ROUND_HALF_UP))
        for amount, divisor in pairs
    ]
    amounts, divisors = zip(*pairs, (Decimal(1), 0))
    assert evaluate_expression(
        spark, rounded_ratio("a", "b", digits), a=amounts, b=divisors
    ) == [*expected, None]


def test_md5_mod_matches_hashlib(spark):
    texts = ["", "ü:α", *[f"42:test:u_{i:06d}" for i in range(2000)]]
    expected = [
        int(hashlib.md5(text.encode()).hexdigest(), 16) % 10_000 for text in texts
    ]
    assert (
        evaluate_expression(spark, md5_mod(F.col("text"), 10_000), text=texts)
        == expected
    )


def test_draws_are_uniform_and_independent(spark):
    draws = F.array(
        *[deterministic_uniform(2.0, 4.0, F.col("n"), F.lit(salt)) for salt in "ab"]
    )
    samples_a, samples_b = np.array(
        evaluate_expression(spark, draws, n=range(20_000))
    ).T
    assert np.quantile(samples_a, [0, 0.25, 0.5, 1]) == pytest.approx(
        [2, 2.5, 3, 4], abs=0.03
    )
    assert abs(np.corrcoef(samples_a, samples_b)[0, 1]) < 0.03


def test_p_values_match_numerical_integration(spark):
    cases = [
        (statistic, dof)
        for statistic in (0.0, 0.1, 1.96, 5.0, 30.0, 200.0)
        for dof in (1, 2, 7, 150)
    ]
    statistics, dofs = zip(*cases)
    for p_value_fn, reference_fn in (
        (chi_square_p_value, chi_square_tail),
        (t_test_p_value, t_tails),
    ):
        actual = evaluate_expression(
            spark,
            p_value_fn(F.col("x"), F.col("dof")),
            x=[*statistics, None, 1.0],
            dof=[*dofs, 1, 0],
        )
        assert actual[:-2] == pytest.approx(
            [reference_fn(*case) for case in cases], abs=1e-7
        )
        assert actual[-2:] == [None, None]
    assert chi_square_tail(3.0, 2) == pytest.approx(math.exp(-1.5))
    assert t_tails(1.0, 1) == pytest.approx(0.5)
