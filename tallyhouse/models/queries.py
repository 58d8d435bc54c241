"""The warehouse models as queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.numbers import cast_decimals_for_report
from tallyhouse.operators.ordering import nulls_last, with_row_number
from tallyhouse.sources.scratch import create_scratch_dir
from tallyhouse.sources.tables import read_history
from tallyhouse.sources.warehouse import Warehouse, publish_view
