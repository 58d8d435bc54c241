"""Data quality reports exposed as queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.numbers import cast_decimals_for_report
from tallyhouse.models import star
from tallyhouse.models.snapshots import read_snapshots
from tallyhouse.models.staging import stage_snapshots
from tallyhouse.quality import anomalies, coverage, keys, measures
from tallyhouse.sources.tables import read_history, read_table


def null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history rows with a null date or country."""
    return cast_decimals_for_report(
        keys.find_null_key_rows(read_history(spark, data_dir))
    )


def repeated_latest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries that would be duplicated in the latest mart."""
    return keys.find_duplicate_latest_countries(read_history(spark, data_dir))


def repeated_snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (date, country) keys and whether their rows conflict."""
    return keys.find_duplicate_keys(read_history(spark, data_dir))


def watchlist_relationship_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries that appear in the history or the watchlist, but not both."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return keys.find_watchlist_mismatches(read_history(spark, data_dir), watchlist)


def country_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return variants of the same country name, with the preferred spelling."""
    return keys.find_name_variants(read_history(spark, data_dir))


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, zeros, fractional values, overflows and range of each raw measure."""
    history = read_table(spark, data_dir, "raw_snapshots", spread=True)
    return cast_decimals_for_report(measures.profile_measures(history))


def measure_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per date whose measures are inconsistent with each other or the source's rates."""
    return measures.rule_report(read_history(spark, data_dir))


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing date ranges within each country's history."""
    return coverage.snapshot_gaps(read_snapshots(spark, data_dir))


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reporting and missing countries, and first and last reports, per calendar date."""
    return coverage.daily_coverage(read_snapshots(spark, data_dir))


def downward_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decrease in a cumulative counter and the date it regained its previous value."""
    return anomalies.downward_revisions(read_snapshots(spark, data_dir))


def stale_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each country has gone without a snapshot or a change in cases."""
    return anomalies.compute_staleness(read_snapshots(spark, data_dir))


def reporting_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in new cases, such as a backlog reported all at once."""
    return anomalies.detect_reporting_spikes(read_snapshots(spark, data_dir))
