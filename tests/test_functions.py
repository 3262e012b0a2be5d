"""Edge case tests for column expressions."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    from_json,
    transform,
    unix_millis,
)

from tapehouse.functions import payloads, text, times
from tapehouse.functions.statistics import array_median
from tests.building import make_df, rows


def assert_expression_results(spark, data_type, expression, cases):
    """Assert that an expression over column ``value`` maps each input to its expected result."""
    input_df = make_df(spark, f"place int, value {data_type}", list(enumerate(cases)))
    actual = [
        result
        for _, result in rows(input_df.select("place", expression.alias("result")))
    ]
    assert dict(zip(cases, actual, strict=True)) == cases


def test_iso_timestamps_without_offset_default_to_utc(spark):
    noon = datetime(2024, 2, 29, 12, tzinfo=UTC)
    valid_cases = {
        "2024-02-29T12:00:00Z": noon,
        "  2024-02-29T12:00:00 ": noon,
        "2024-02-29T21:00:00+09:00": noon,
        "2024-02-29T06:30:00-0530": noon,
        "2024-02-29T13:00+01": noon,
        "2024-02-29T12:00": noon,
        "2024-02-29T12:00:00.123456789Z": noon + timedelta(microseconds=123456),
        "2024-02-29": noon.replace(hour=0),
    }
    out_of_range = ["2023-02-29T12:00:00Z", "2024-02-29T25:00:00Z"]
    invalid = [*out_of_range, "2024-2-9", "2024", "now", "", None]
    assert_expression_results(
        spark,
        "string",
        times.iso_to_timestamp("value"),
        valid_cases | dict.fromkeys(invalid),
    )


def test_out_of_range_epoch_millis_return_null(spark):
    millis = unix_millis(expr(times.millis_to_timestamp_sql("value")))
    in_range = [-62135596800000, -1, 253402300799999]
    out_of_range = [-62135596800001, 253402300800000, 2**63 - 1, None]
    assert_expression_results(
        spark,
        "bigint",
        millis,
        {ms: ms for ms in in_range} | dict.fromkeys(out_of_range),
    )


def test_periods_are_epoch_aligned_across_epoch_boundary(spark):
    pre_epoch = times.EPOCH - timedelta(microseconds=1)
    floor = times.floor_time("value", times.HOUR)
    ceiling = times.ceil_time("value", times.HOUR)
    assert_expression_results(
        spark, "timestamp", floor, {pre_epoch: times.EPOCH - times.HOUR}
    )
    assert_expression_results(
        spark, "timestamp", ceiling, {pre_epoch: times.EPOCH, times.EPOCH: times.EPOCH}
    )
    assert_expression_results(
        spark, "timestamp", times.to_utc_date("value"), {pre_epoch: date(1969, 12, 31)}
    )


@pytest.mark.parametrize(
    "unit, cases",
    [
        (
            "s",
            {
                "1704067207.1795754": 1704067207179,
                "1704067207.1799999999999": 1704067207179,
                "1.70406720718e9": 1704067207180,
                "9999999999.999999": 9999999999999,
                "0": 0,
                "-0.0001": None,
                "10000000000": None,
                "1704067207179": None,
                '"1704067207"': None,
                "true": None,
                "[1]": None,
            },
        ),
        ("ms", {"1704067207179": 1704067207179, "1.9": 1, "-1": None, "1e13": None}),
    ],
)
def test_payload_timestamps_are_floored_exactly_without_unit_inference(
    spark, unit, cases
):
    timestamp = payloads.parse_json("value", "variant")
    assert_expression_results(
        spark, "string", payloads.parse_epoch_millis(timestamp, unit), cases
    )


def test_parse_json_requires_exactly_one_complete_value(spark):
    # Intentionally malformed payloads.
    invalid = [
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1',
        "{'a':1}",
        '{"a":NaN}',
        '[{"a":1}]',
        "null",
        "",
    ]
    invalid += ['{"a":1},"x":1', '{"a":1},"complete":true} junk', '1,"value":{"a":1}']
    valid_cases = {
        ' {"a":1,"b":"x"}\n': {"a": 1.0, "b": "x"},
        '{"a":"1","b":{"c": [1.5, true]}}': {"a": None, "b": '{"c":[1.5,true]}'},
        '{"a":1,"a":2}': {"a": 2.0, "b": None},
        "{}": {"a": None, "b": None},
    }
    parsed_struct = payloads.parse_json("value", "struct<a:double,b:string>")
    assert_expression_results(
        spark, "string", parsed_struct, valid_cases | dict.fromkeys(invalid)
    )
    parsed_array = payloads.parse_json("value", "array<int>")
    assert_expression_results(
        spark,
        "string",
        parsed_array,
        {"[1]": [1], '[1],"x":1': None, '[1]],"x":[[1]': None},
    )


def test_numbers_must_use_json_syntax(spark):
    valid_cases = {"140.02000": 140.02, "-1": -1.0, "1E3": 1000.0}
    invalid = [
        "n/a",
        "",
        "1,204.50",
        "1d",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
        "1\n",
        None,
    ]
    parsed_number = payloads.parse_json_number(col("value"))
    assert_expression_results(
        spark, "string", parsed_number, valid_cases | dict.fromkeys(invalid)
    )


def test_field_types_are_inferred_from_syntax_of_last_occurrence(spark):
    fields = transform(payloads.parse_object_fields("value"), payloads.describe_field)
    field_types = transform(
        fields, lambda f: concat_ws("=", f["field_name"], f["json_type"])
    )
    cases = {
        '{"a":5,"b":5.0,"c":5e0,"d":"5"}': [
            "a=integer",
            "b=float",
            "c=float",
            "d=string",
        ],
        '{"a":1,"":null,"a":[1]}': ["a=array", "=null"],
        '{"big":' + "9" * 60 + ',"huge":1e999}': ["big=integer", "huge=float"],
        r'{"q\"":"{\\","o":{"x":"true"},"t":true}': [
            'q"=string',
            "o=object",
            "t=boolean",
        ],
        '{"long":"' + r"ab\n" * 50_000 + '"}': ["long=string"],
        "[1]": None,
    }
    assert_expression_results(spark, "string", field_types, cases)


def test_surrogate_keys_distinguish_null_from_empty_string(spark):
    key = expr(text.surrogate_key_sql(["value", "1704067200000"]))
    assert_expression_results(
        spark, "string", key, {"GOOGL": "facb8a87bd004dd0a537fbfcd4f9ef21"}
    )
    assert (
        make_df(spark, "value string", [(None,), ("",)]).select(key).distinct().count()
        == 2
    )


def test_sql_quoting_escapes_quotes_and_backslashes(spark):
    raw_text = "it's a `back\\slash`"
    result_df = spark.sql(
        f"SELECT {text.to_sql_literal(raw_text)} AS {text.sql_name(raw_text)}"
    )
    assert result_df.first().asDict() == {raw_text: raw_text}


def test_median_of_even_length_array_averages_middle_values(spark):
    median = array_median(from_json("value", "array<double>"))
    assert_expression_results(
        spark, "string", median, {"[9,1,2]": 2.0, "[9,1,2,4]": 3.0, "[]": None}
    )
