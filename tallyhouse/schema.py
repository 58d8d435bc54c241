"""Column names and schemas of the warehouse's input tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MEASURE_TYPE = DecimalType(38, 10)

# Maps each measure column, in table order, to its field name in the source JSON.
MEASURE_FIELDS = {
    "cases": "cases",
    "deaths": "deaths",
    "recovered": "recovered",
    "active": "active",
    "critical": "critical",
    "cases_per_one_million": "casesPerOneMillion",
    "deaths_per_one_million": "deathsPerOneMillion",
    "tests": "tests",
    "tests_per_one_million": "testsPerOneMillion",
    "population": "population",
    "one_case_per_people": "oneCasePerPeople",
    "one_death_per_people": "oneDeathPerPeople",
    "one_test_per_people": "oneTestPerPeople",
    "active_per_one_million": "activePerOneMillion",
    "recovered_per_one_million": "recoveredPerOneMillion",
}

MEASURES = tuple(MEASURE_FIELDS)
RAW_COLUMNS = ("snapshot_date", "country", *MEASURES)
SOURCE_FIELDS = ("country", *MEASURE_FIELDS.values())

COUNTS = ("cases", "deaths", "recovered", "active", "critical", "tests", "population")
# Cumulative counts. The others are point-in-time values, so their deltas are not meaningful.
COUNTERS = ("cases", "deaths", "recovered", "tests")
RATES = tuple(name for name in MEASURES if name.endswith("_per_one_million"))
PEOPLE_PER_EVENT = tuple(name for name in MEASURES if name.endswith("_per_people"))


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_RAW_TYPES = {
    "snapshot_date": DateType(),
    "country": StringType(),
    **dict.fromkeys(MEASURES, MEASURE_TYPE),
}

RAW_SNAPSHOTS = struct_of(**_RAW_TYPES)
WATCHLIST = struct_of(country=StringType())
API_RESPONSES = struct_of(
    requested_country=StringType(),
    snapshot_date=DateType(),
    attempt=IntegerType(),
    fetched_at=TimestampType(),
    http_status=IntegerType(),
    body=StringType(),
)
LANDING_LINES = struct_of(
    file_id=LongType(),
    landing_date=DateType(),
    line_no=IntegerType(),
    line_text=StringType(),
)
LOAD_RUNS = struct_of(
    load_id=LongType(), load_date=DateType(), loaded_at=TimestampType()
)
LOAD_ROWS = struct_of(load_id=LongType(), **_RAW_TYPES)

# Deduplication key for API responses.
RESPONSE_KEY = ("requested_country", "snapshot_date", "attempt")

INPUT_TABLES = {
    "raw_snapshots": RAW_SNAPSHOTS,
    "watchlist": WATCHLIST,
    "api_responses": API_RESPONSES,
    "landing_lines": LANDING_LINES,
    "load_runs": LOAD_RUNS,
    "load_rows": LOAD_ROWS,
}
