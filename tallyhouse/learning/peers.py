"""Countries that resemble each other, by the shape of their curves or by their current rates."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import week_start
from tallyhouse.functions.literals import array_literal
from tallyhouse.learning.training import vectorize_features
from tallyhouse.models.snapshots import get_latest_snapshots, with_count_deltas
from tallyhouse.operators.neighbours import nearest_neighbours
from tallyhouse.sources.day_table import collect_distinct_dates
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import create_local_df
from tallyhouse.sources.warehouse import Warehouse

_PROFILE_FEATURES = {
    "log_cases": "cases_per_one_million",
    "log_deaths": "deaths_per_one_million",
    "log_tests": "tests_per_one_million",
}
_POINTS_PER_TASK = 250_000


def find_similar_countries(
    snapshots: DataFrame, count: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """For each country, the ``count`` others whose weekly increases in cases have the same shape.

    Countries whose cases never rose have no shape and are left out.
    """
    weekly = materialize(
        with_count_deltas(snapshots, "cases")
        .filter("new_cases > 0")
        .groupBy(
            F.col("country_id").alias("id"), week_start("snapshot_date").alias("week")
        )
        .agg(F.sum("new_cases").cast("double").alias("gain")),
        "weekly-gains",
    )
    weeks = array_literal(collect_distinct_dates(weekly, "week"), "date")
    gains = F.map_from_entries(F.collect_list(F.struct("week", "gain")))
    curve = F.transform(
        weeks, lambda week: F.coalesce(F.col("gains")[week], F.lit(0.0))
    )
    curves = (
        weekly.groupBy("id")
        .agg(gains.alias("gains"))
        .select("id", curve.alias("vector"))
    )
    return nearest_neighbours(curves, count, tolerance).toDF(
        "country_id", "neighbour_id", "similarity"
    )


def cluster_countries(
    rows: DataFrame, warehouse: Warehouse, clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Group countries with k-means on the logarithms of their newest case, death and test rates.

    ``rows`` are snapshots, or the keyed rows that they would be merged from. The centres are
    published as ``cluster_centres``, and numbered from the lowest case rate up.
    """
    complete = " AND ".join(f"{rate} >= 0" for rate in _PROFILE_FEATURES.values())
    points = materialize(
        get_latest_snapshots(rows, *_PROFILE_FEATURES.values())
        .filter(complete)
        .select(
            "country_id",
            *(F.log1p(rate).alias(name) for name, rate in _PROFILE_FEATURES.items()),
        ),
        "profiles",
    )
    centres = _fit_centroids(points, clusters, seed)
    warehouse.publish_table(
        "cluster_centres",
        create_local_df(
            points.sparkSession,
            ((cluster, *centre) for cluster, centre in enumerate(centres)),
            ", ".join(
                ["cluster_id int", *(f"{name} double" for name in _PROFILE_FEATURES)]
            ),
        ),
    )
    distances = F.transform(
        array_literal(centres, "array<double>"),
        lambda centre: sum(
            (F.col(name) - centre[axis]) ** 2
            for axis, name in enumerate(_PROFILE_FEATURES)
        ),
    )
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return points.withColumn("cluster_id", nearest.cast("int"))


def _fit_centroids(points: DataFrame, clusters: int, seed: int) -> list[list[float]]:
    total = points.count()
    if not total:
        return []
    # The seeded start depends on how the points are laid out, so the layout depends on the data
    # alone. Reruns then agree, even on a cluster of another size.
    laid_out = points.repartition(1 + total // _POINTS_PER_TASK, "country_id")
    features = laid_out.sortWithinPartitions("country_id").select(
        F.array(*_PROFILE_FEATURES).alias("features")
    )
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=clusters, seed=seed, tol=1e-3, solver="row").fit(
        vectorize_features(features)
    )
    return sorted(centre.tolist() for centre in model.clusterCenters())
