"""Weighted k-means on map squares, with farthest-first initialisation.

MLlib's k-means does not accept initial centroids from Python. Farthest-first initialisation matters
here: it ensures remote towns are covered, and later iterations can only improve on the initial sites.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline

from fleetgrid.functions.columns import double
from fleetgrid.sources.scratch import stage

Site = tuple[float, float]


def cluster_sites(
    squares: DataFrame, weight: str, sites: int, tolerance: float = 0.002
) -> DataFrame:
    """Assign each distinct ``x``, ``y`` a cluster ``site_no`` and its weighted centroid ``site_x``, ``site_y``.

    No cluster is empty. Iteration stops when reassigning every square to its nearest site would reduce the
    weighted sum of squared distances by no more than the fraction ``tolerance``.
    """
    staged = stage(squares)
    squares = staged.frame
    sites = min(sites, staged.rows)
    assignment_centroids = centroids = _add_farthest_sites(squares, weight, [], sites)
    cost = None
    while sites:
        new_centroids, assignment_cost, updated_cost = _lloyd_step(
            squares, weight, centroids
        )
        if cost is not None and assignment_cost >= cost * (1 - tolerance):
            break
        cost = updated_cost if len(new_centroids) == sites else None
        assignment_centroids = centroids
        centroids = _add_farthest_sites(squares, weight, new_centroids, sites)
    centroid_sql = f"get({_sites_array_sql(centroids)}, site_no)"
    assigned = squares.withColumn(
        "site_no", _nearest_site(assignment_centroids)["site_no"]
    )
    return assigned.selectExpr(
        "*", f"{centroid_sql}.x AS site_x", f"{centroid_sql}.y AS site_y"
    )


def _sites_array_sql(sites: list[Site]) -> str:
    structs_sql = ", ".join(f"struct({double(x)}, {double(y)})" for x, y in sites)
    return f"CAST(array({structs_sql}) AS array<struct<x: double, y: double>>)"


def _nearest_site(sites: list[Site]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest site and its ``site_no``."""
    candidate_sql = (
        "struct(pow(x - site.x, 2) + pow(y - site.y, 2) AS distance, number AS site_no)"
    )
    return expr(
        f"array_min(transform({_sites_array_sql(sites)}, (site, number) -> {candidate_sql}))"
    )


def _add_farthest_sites(
    squares: DataFrame, weight: str, centroids: list[Site], sites: int
) -> list[Site]:
    """Extend ``centroids`` to length ``sites`` farthest-first, seeding an empty list with the highest-weight square."""
    centroids = list(centroids)
    while len(centroids) < sites:
        score = _nearest_site(centroids)["distance"] if centroids else col(weight)
        best_square = squares.orderBy(score.desc(), "x", "y").first()
        centroids.append((float(best_square.x), float(best_square.y)))
    return centroids


def _lloyd_step(
    squares: DataFrame, weight: str, sites: list[Site]
) -> tuple[list[Site], float, float]:
    """Run one Lloyd iteration; return the non-empty clusters' centroids and the costs before and after updating them."""
    total_weight = F.sum(weight)
    clusters = (
        squares.select("*", inline(array(_nearest_site(sites))))
        .groupBy("site_no")
        .agg(
            total_weight.alias("weight"),
            F.sum(col(weight) * col("distance")).alias("cost"),
            *[
                (F.sum(col(weight) * col(axis)) / total_weight).alias(axis)
                for axis in "xy"
            ],
        )
        .collect()
    )
    clusters.sort(key=lambda cluster: cluster.site_no)
    cost = sum(cluster.cost for cluster in clusters)
    cost_reduction = sum(
        c.weight * ((c.x - sites[c.site_no][0]) ** 2 + (c.y - sites[c.site_no][1]) ** 2)
        for c in clusters
    )
    return [(cluster.x, cluster.y) for cluster in clusters], cost, cost - cost_reduction
