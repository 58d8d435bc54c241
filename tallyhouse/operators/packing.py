"""Packing of integer and decimal columns to roughly halve the shuffle size of wide rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField


def shuffle_with_packing(
    df: DataFrame,
    numeric_cols: Sequence[str],
    shuffle: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``shuffle(df)``, packing the integer or decimal ``numeric_cols`` during the shuffle.

    A high-precision decimal takes 24 bytes in a shuffled row regardless of its value, and
    compresses poorly. The columns are instead encoded as one binary value with two digits per byte,
    using the hex digits A, B and C for the separator, decimal point and minus sign. The encoding is
    lossless and preserves nulls. ``shuffle`` can only reference the other columns.
    """
    fields = [df.schema[name] for name in numeric_cols]
    # The empty first field absorbs the leading zero that unhex adds to an odd number of digits.
    concat_sql = (
        f"concat_ws('A', '', array({', '.join(map(_encode_number_sql, fields))}))"
    )
    packed = F.expr(f"unhex(replace(replace({concat_sql}, '.', 'B'), '-', 'C'))")
    shuffled_df = shuffle(df.withColumn("_packed", packed).drop(*numeric_cols))

    unpacked = F.expr("split(replace(replace(hex(_packed), 'B', '.'), 'C', '-'), 'A')")
    cast_exprs = {
        field.name: f"CAST(nullif(_texts[{index}], '') AS {field.dataType.simpleString()})"
        for index, field in enumerate(fields, 1)
    }
    return shuffled_df.withColumn("_texts", unpacked).selectExpr(
        [f"{cast_exprs.get(name, f'`{name}`')} AS `{name}`" for name in df.columns]
    )


def _encode_number_sql(field: StructField) -> str:
    # Unlike a plain cast, try_cast avoids scientific notation in every SQL mode.
    string_sql = f"try_cast(`{field.name}` AS STRING)"
    if isinstance(field.dataType, DecimalType) and field.dataType.scale:
        string_sql = f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM {string_sql}))"
    return f"coalesce({string_sql}, '')"
