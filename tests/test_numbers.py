from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

from pyspark.sql import functions as F

from tallyhouse.functions.numbers import (
    parse_amount,
    cast_decimals_for_report,
    safe_ratio,
)
from tallyhouse.sources.tables import create_local_df


def test_safe_ratio_matches_exact_decimal_division(spark):
    rng = Random(0)
    pairs = [(57, 800), (-57, 800), (1_234_496, 10**7), (2**63 - 1, 1), (1, -20_000)]
    pairs += [
        (rng.randint(-(10**6), 10**6), divisor) for divisor in [800, 20_000, 7] * 200
    ]
    # The numerator is one below a rounding tie, with a divisor large enough to expose double rounding.
    pairs += [(1425 * 10**9 - 1, 2 * 10**13)]
    ratios_df = create_local_df(spark, pairs, "a bigint, b bigint").select(
        "*", safe_ratio("a", "b")
    )

    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        for a, b, ratio in ratios_df.collect():
            assert ratio == (Decimal(a) / b).quantize(Decimal("0.0001")), (a, b)


def test_safe_ratio_returns_null_for_null_operand_or_zero_divisor(spark):
    df = create_local_df(
        spark, [(1, 0), (None, 1), (1, None), (0, 0)], "a bigint, b bigint"
    )
    assert [ratio for (ratio,) in df.select(safe_ratio("a", "b")).collect()] == [
        None
    ] * 4


def test_parse_amount_accepts_only_in_range_decimal_and_scientific_notation(spark):
    valid_inputs = {
        "12": "12",
        "  -1.5 ": "-1.5",
        "+007": "7",
        "1.2E+3": "1200",
        "0.00000000005": "0.0000000001",
        "-5e-11": "-0.0000000001",
        "0e400": "0",
        "1e-99999999": "0",
        "9" * 28 + ".9999999999": "9" * 28 + ".9999999999",
    }
    invalid_inputs = [
        "",
        " ",
        "1,5",
        "12 400",
        "n/a",
        "1.",
        ".5",
        "1e",
        "NaN",
        "Infinity",
        "0x1F",
        "1d",
    ]
    invalid_inputs += [
        "١٢",
        "12\n",
        "\t12",
        "1e28",
        "1e99999999999",
        "9" * 28 + ".99999999995",
    ]
    df = create_local_df(spark, zip([*valid_inputs, *invalid_inputs]), "text string")

    parsed = dict(df.select("text", parse_amount(F.col("text"))).collect())

    expected_amounts = {text: Decimal(value) for text, value in valid_inputs.items()}
    assert parsed == expected_amounts | dict.fromkeys(invalid_inputs)


def test_report_decimals_are_cast_to_bigint_or_double(spark):
    df = spark.sql(
        "SELECT 1::decimal(29,0) AS total, 0.25::decimal(24,4) AS rate, 'x' AS name"
    )
    assert [dtype for _, dtype in cast_decimals_for_report(df).dtypes] == [
        "bigint",
        "double",
        "string",
    ]
