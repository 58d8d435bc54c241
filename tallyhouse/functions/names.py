"""Name normalization for matching inconsistently formatted names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _normalize_nfc(names: pd.Series) -> pd.Series:
    """Apply Unicode NFC normalization, which has no built-in Spark function."""
    return names.str.normalize("NFC")


def normal_name(name: Column) -> Column:
    """Normalize a name to NFC, lowercase, trim and collapse spaces. Accents are preserved."""
    return F.regexp_replace(F.trim(F.lower(_normalize_nfc(name))), " {2,}", " ")
