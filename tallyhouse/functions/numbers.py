"""Exact arithmetic on counts. Ties always round away from zero (HALF_UP)."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyhouse.schema import MEASURE_TYPE

# Fits any bigint, with precision low enough for Spark to keep a scale of 19 when dividing.
# Higher precision can cut the scale to six, which would double-round a four-place ratio.
COUNT_DECIMAL_TYPE = "decimal(19,0)"

_PLAIN_NUMBER = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_SCIENTIFIC_NUMBER = r"\A *[+-]?[0-9]+(?:\.[0-9]+)?[eE][+-]?[0-9]+ *\z"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def whole(col_name: str) -> Column:
    """Round a decimal column to a bigint. A plain cast would truncate."""
    return F.expr(f"CAST(round(`{col_name}`) AS BIGINT)")


def checked_cast(col_name: str, sql_type: str, *, rounded: bool = False) -> Column:
    """Cast a column to ``sql_type``, first rounding to an integer if ``rounded`` is set.

    An invalid cast raises an error that includes the value, regardless of ANSI mode.
    """
    value_sql = f"round(`{col_name}`)" if rounded else f"`{col_name}`"
    error_sql = (
        f"concat('{col_name} is malformed or does not fit {sql_type}: ', `{col_name}`)"
    )
    return F.expr(
        f"CASE WHEN `{col_name}` IS NOT NULL"
        f" THEN coalesce(try_cast({value_sql} AS {sql_type}), raise_error({error_sql})) END AS `{col_name}`"
    )


def to_decimal_count(count: Column | str) -> Column:
    """Cast a count to decimal so that sums and products widen instead of overflowing."""
    return _to_column(count).cast(COUNT_DECIMAL_TYPE)


def safe_ratio(
    numerator: Column | str, denominator: Column | str, places: int = 4
) -> Column:
    """Return the decimal ratio of two counts, or null for a null operand or a zero divisor."""
    dividend = _to_column(numerator)
    divisor = F.nullif(_to_column(denominator), F.lit(0))
    # Rounding needs only one extra digit, which is much cheaper to get with integer division.
    scaled = F.try_multiply(dividend.try_cast("bigint"), F.lit(10 ** (places + 1)))
    truncated = to_decimal_count(F.call_function("div", scaled, divisor)) * Decimal(
        1
    ).scaleb(-places - 1)
    full_precision = to_decimal_count(dividend) / to_decimal_count(divisor)
    rounded = F.coalesce(F.round(truncated, places), F.round(full_precision, places))
    return rounded.cast(DecimalType(20 + places, places))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to a range. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def parse_amount(text: Column) -> Column:
    """Parse a numeric string as ``MEASURE_TYPE``, returning null if malformed or out of range.

    A cast alone is too permissive: it accepts ``1.``, ``.5`` and non-ASCII digits.
    """
    amount = text.try_cast(MEASURE_TYPE)
    # Detect near-zero values as doubles so that an exponent like e-99999999 cannot stall a task.
    is_negligible = F.abs(text.try_cast("double")) < 1e-11
    return F.when(text.rlike(_PLAIN_NUMBER), amount).when(
        text.rlike(_SCIENTIFIC_NUMBER), F.when(is_negligible, 0).otherwise(amount)
    )


def cast_decimals_for_report(df: DataFrame) -> DataFrame:
    """Cast decimal columns to bigint if their scale is zero, and to double otherwise."""

    def to_select_expr(col_name: str, data_type: object) -> str:
        if not isinstance(data_type, DecimalType):
            return f"`{col_name}`"
        return f"CAST(`{col_name}` AS {'DOUBLE' if data_type.scale else 'BIGINT'}) AS `{col_name}`"

    return df.selectExpr(
        [to_select_expr(field.name, field.dataType) for field in df.schema]
    )
