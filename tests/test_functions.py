"""Test column functions against plain Python. All malformed inputs, secrets and API keys are synthetic."""

import json
import math
import sys
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.rows import make_df, sign
from tillbridge.functions import documents, metadata, money, text, times
from tillbridge.functions.signatures import compute_signature
from tillbridge.schemas import METADATA

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, inputs, data_type="STRING"):
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(expression).collect()]


def parse_strict_json(source):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(source, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None


def generate_corrupted_variants(source):
    """Yield every prefix and suffix of `source`, plus variants with one character deleted or replaced."""
    for index in range(len(source) + 1):
        yield from (source[:index], source[index:])
        for replacement in ("", '"', "]", "}", ",", "\x02", "\\"):
            yield source[:index] + replacement + source[index + 1 :]


JSON_EDGE_CASES = [
    None,
    *(
        "null",
        "1",
        '"x"',
        "{'id':1}",
        '{"id":NaN}',
        '{"id":01}',
        '{"id":1,}',
        "[1,]",
        '{"id":1,"id":2}',
        "{id:1}",
    ),
    *(
        '{"id":1} x',
        '{"id":1}{"id":2}',
        '{"id":1},{"id":2}',
        '{"id":1},null',
        '{"id":1},"b":2',
        '[1],"b":2',
        "[1],[2]",
    ),
    *(
        ' \r\n\t{"id":1}\n',
        '{"id":1}\xa0',
        '{"id":1}\f',
        '{"id":1} // note',
        "[[]]",
        "[]",
        "{}",
    ),
    *generate_corrupted_variants(
        '{"id":7,"name":"a b","tags":[{"id":1}],"more":{"k":[null]}}'
    ),
    *generate_corrupted_variants('[{"id":7,"name":"a"},{"tags":[{"id":1}],"id":8}]'),
]
FIELDS_SCHEMA = "id BIGINT, name STRING, tags ARRAY<STRUCT<id BIGINT>>"


def test_json_validation_matches_strict_parser(spark):
    checks = F.struct(
        documents.is_json_object("x"),
        documents.parse_object("x", FIELDS_SCHEMA).isNotNull(),
        F.array_size(documents.parse_array("x", FIELDS_SCHEMA)),
    )
    for source, actual in zip(
        JSON_EDGE_CASES, evaluate(spark, checks, JSON_EDGE_CASES)
    ):
        value = parse_strict_json(source)
        expected = (
            isinstance(value, dict),
            isinstance(value, dict),
            len(value) if isinstance(value, list) else None,
        )
        assert tuple(actual) == expected, source


def test_type_mismatch_nulls_only_the_affected_field(spark):
    sources = [
        f'{{"id":{invalid_id},"name":"a"}}'
        for invalid_id in ('"7"', "7.0", "9" * 20, "[7]", '{"id":7}', "true")
    ]
    parsed = evaluate(spark, documents.parse_object("x", FIELDS_SCHEMA), sources)
    assert {(row.id, row.name) for row in parsed} == {(None, "a")}


def test_non_object_element_does_not_invalidate_array(spark):
    (ids,) = evaluate(
        spark,
        documents.parse_array("x", FIELDS_SCHEMA)["id"],
        ['[1,null,{"id":2},[{"id":3}],{"id":4}]'],
    )
    assert ids == [None, None, 2, None, 4]


def test_trim_and_is_blank_use_same_whitespace_definition(spark):
    candidates = [
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    ] + [chr(0x200B), chr(0xFEFF), "\0"]
    actual = evaluate(
        spark,
        F.struct(
            text.is_blank("x"), text.trim_whitespace(F.concat("x", F.lit("a b"), "x"))
        ),
        candidates,
    )
    for character, (is_blank, trimmed) in zip(candidates, actual):
        assert is_blank == (trimmed == "a b") == (character in text.WHITE_SPACE), hex(
            ord(character)
        )


def test_skus_sort_numerically(spark):
    skus = make_df(spark, "sku STRING", [("10000",), ("9999",), ("2",)]).orderBy(
        text.sku_sort_keys()
    )
    assert [row.sku for row in skus.collect()] == ["2", "9999", "10000"]


def test_masking_affects_only_api_keys_and_is_idempotent(spark):
    message = "k=ck_madeup1&s=cs_made_up\nstock_quantity CK_A cs_ ñck_b"
    mask_expr = text.mask_api_keys("x")
    ((masked, masked_twice, count),) = evaluate(
        spark,
        F.struct(mask_expr, text.mask_api_keys(mask_expr), text.count_api_keys("x")),
        [message],
    )
    assert (
        masked
        == masked_twice
        == "k=ck_XXXXX&s=cs_XXXXX\nstock_quantity CK_A cs_ ñck_XXXXX"
    )
    assert count == 3


def test_known_signature(spark):
    actual = evaluate(
        spark,
        compute_signature(spark, F.col("x"), "test-secret"),
        ['{"id":17111}', '{"id": 17111}'],
    )
    assert actual[0] == "pBU+zZlDIsRiLlUke8ev6K/IujULyneiJw/7qUp4+bk=" != actual[1]


@pytest.mark.parametrize("secret", ["s", "ñ" * 32, "k" * 65])
@few_examples
@given(bodies=st.lists(st.text(), min_size=10, max_size=30))
def test_signatures_match_hmac_module(spark, secret, bodies):
    assert evaluate(spark, compute_signature(spark, F.col("x"), secret), bodies) == [
        sign(body, secret) for body in bodies
    ]


def test_parse_amount_accepts_only_plain_decimals(spark):
    expected = {
        "33.30": "33.30",
        "7": "7.00",
        "0.005": "0.01",
        "-0.005": "-0.01",
        "1." + "4" * 60: "1.44",
    }
    invalid_inputs = [
        "",
        "18abc",
        "12,50",
        "1e3",
        "NaN",
        " 5",
        "5\n",
        "5.",
        ".5",
        "+5",
        "٥",
        "1" * 16,
        None,
    ]
    actual = evaluate(
        spark, money.parse_amount(F.col("x")), [*expected, *invalid_inputs]
    )
    assert actual == [*map(Decimal, expected.values()), *[None] * len(invalid_inputs)]


@pytest.mark.parametrize("rate", ["0", "18", "20", "10.55", "100", "999.99"])
def test_tax_split_equals_exact_fractions_rounded_half_up(spark, rate):
    def round_to_cents(amount):
        return (
            Decimal(
                math.floor(abs(amount) * 100 + Fraction(1, 2))
                * (1 if amount >= 0 else -1)
            )
            / 100
        )

    gross_amounts = [
        Decimal(cents) / 100
        for cents in (*range(-300, 3000), *range(10**18 - 500, 10**18))
    ]
    split_expr = F.struct(*money.split_tax(F.col("x"), money.percent(Decimal(rate))))
    for gross, actual in zip(
        gross_amounts, evaluate(spark, split_expr, gross_amounts, "DECIMAL(18,2)")
    ):
        net = Fraction(gross) / (1 + Fraction(rate) / 100)
        assert tuple(actual) == (
            round_to_cents(net),
            round_to_cents(Fraction(gross) - net),
        )


def test_timestamp_conversions_are_independent_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Madrid"})
    invalid_inputs = [
        "2024-06-31T10:15:00",
        "2024-06-05T24:00:00",
        "2024-06-05 18:36:48",
        "2024-06-05T18:36:48Z",
        "",
        None,
    ]
    utc = times.to_utc(times.parse_shop_time(F.col("x")), "America/Lima")
    madrid_dst_gap_ts = datetime(2024, 3, 31, 2, 30)
    assert evaluate(spark, utc, ["2024-03-30T21:30:00", *invalid_inputs]) == [
        madrid_dst_gap_ts,
        *[None] * len(invalid_inputs),
    ]

    timestamps = [madrid_dst_gap_ts, datetime(2024, 10, 27, 2, 30, 0, 123456)]
    instant = times.to_instant(F.col("x"))
    actual = evaluate(
        spark,
        F.struct(F.unix_seconds(instant), times.from_instant(instant)),
        timestamps,
        "TIMESTAMP_NTZ",
    )
    assert list(map(tuple, actual)) == [
        (int(ts.replace(tzinfo=UTC).timestamp()), ts) for ts in timestamps
    ]

    lima_ts = datetime(2024, 3, 30, 21, 30, tzinfo=timezone(timedelta(hours=-5)))
    assert evaluate(spark, times.utc_literal(lima_ts), [""]) == [madrid_dst_gap_ts]


def test_metadata_lookup_and_upsert_use_first_matching_entry(spark):
    def make_entry(entry_id, key, value):
        return {"id": entry_id, "key": key, "value": value}

    inputs = [
        None,
        [],
        [
            make_entry(1, "_k", "a"),
            None,
            make_entry(2, "k", "b"),
            make_entry(3, "k", "c"),
        ],
        [make_entry(1, "k", None)],
    ]
    assert evaluate(
        spark, metadata.get_meta_value(F.col("x"), "k"), inputs, METADATA
    ) == ["", "", "b", ""]

    upsert_expr = metadata.upsert_meta(F.col("x"), "k", F.lit("new"), 9)
    updated = evaluate(spark, upsert_expr, inputs, METADATA)
    assert [[item and tuple(item) for item in items] for items in updated] == [
        [(9, "k", "new")],
        [(9, "k", "new")],
        [(1, "_k", "a"), None, (2, "k", "new"), (3, "k", "c")],
        [(1, "k", "new")],
    ]
    assert (
        evaluate(
            spark,
            metadata.upsert_meta(upsert_expr, "k", F.lit("new"), 9),
            inputs,
            METADATA,
        )
        == updated
    )
