"""Exact k-nearest-neighbour search for low-dimensional points using spatial partitioning.

Points are partitioned into similarly sized regions, with split planes chosen from a bounded sample.
A local search within each point's own region gives an upper bound on its neighbour distances. The
point is then replicated to the regions within that radius, and the nearest candidates are kept.

Regions hold about 1,000 points each until there are 16,000 regions, after which they grow evenly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cohortsmith.functions.randomness import DEFAULT_SEED, random_fraction
from cohortsmith.operators.points import squared_distances
from cohortsmith.runtime import choose_num_partitions

REGION_POINTS = 1024
MAX_SAMPLE = 2**18
_SAMPLE_PER_REGION = 16
_QUERY_BATCH_SIZE = 64
_MAX_LEVELS = 60

# Split planes as (axis, threshold), keyed by region ID. Region n splits into 2n and 2n + 1.
Planes = dict[int, tuple[int, float]]


def _choose_planes(sample: np.ndarray, region: int = 1) -> Planes:
    """Build k-d tree planes by recursively splitting the sample at its widest axis's median."""
    spans = np.ptp(sample, axis=0)
    if len(sample) <= _SAMPLE_PER_REGION or not spans.any() or region >> _MAX_LEVELS:
        return {}
    axis = int(spans.argmax())
    values = sample[:, axis]
    threshold = min(np.median(values), values[values < values.max()].max())
    return {
        region: (axis, float(threshold)),
        **_choose_planes(sample[values <= threshold], 2 * region),
        **_choose_planes(sample[values > threshold], 2 * region + 1),
    }


def _replicate_to_regions(
    points: pd.DataFrame, coord_cols: list[str], planes: Planes, radii: np.ndarray
) -> pd.DataFrame:
    """Replicate each point to every ``region`` within its radius, or only its own at radius 0."""
    coordinates = points[coord_cols].to_numpy()
    stack = [(1, np.arange(len(points)))]
    rows_by_region = {}
    while stack:
        region, rows = stack.pop()
        if region not in planes:
            rows_by_region[region] = rows
        elif len(rows):
            axis, threshold = planes[region]
            offset = coordinates[rows, axis] - threshold
            stack.append((2 * region, rows[offset <= radii[rows]]))
            stack.append((2 * region + 1, rows[offset > -radii[rows]]))
    regions = np.repeat(
        list(rows_by_region), [len(rows) for rows in rows_by_region.values()]
    )
    return points.iloc[np.concatenate(list(rows_by_region.values()))].assign(
        region=regions
    )


def _search_knn(
    queries: pd.DataFrame, candidates: pd.DataFrame, coord_cols: list[str], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return IDs and squared distances of each query's ``k`` nearest candidates, excluding itself.

    Results are sorted by distance, then ID. Missing neighbours have infinite distance.
    """
    candidates = candidates.sort_values("point")
    candidate_ids = np.r_[candidates.point, np.zeros(k, dtype="int64")]
    candidate_coords = np.asfortranarray(
        np.vstack([candidates[coord_cols], np.full((k, len(coord_cols)), np.inf)])
    )
    query_ids = queries.point.to_numpy()
    query_coords = queries[coord_cols].to_numpy()
    neighbour_ids = np.empty((len(queries), k), dtype="int64")
    sq_distances = np.empty((len(queries), k))
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        rows = slice(start, start + _QUERY_BATCH_SIZE)
        batch_distances = squared_distances(query_coords[rows], candidate_coords)
        batch_distances[query_ids[rows, None] == candidate_ids] = np.inf
        for rank in range(k):
            nearest = np.arange(len(batch_distances)), batch_distances.argmin(axis=1)
            neighbour_ids[rows, rank], sq_distances[rows, rank] = (
                candidate_ids[nearest[1]],
                batch_distances[nearest],
            )
            batch_distances[nearest] = np.inf
    return neighbour_ids, sq_distances


def nearest_neighbours(
    df: DataFrame,
    key_col: str,
    feature_cols: Sequence[str],
    group_col: str,
    k: int,
    points_per_region: int = REGION_POINTS,
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours in its group as ``(point, neighbour, place)``.

    ``place`` is the 1-based rank, with ties broken by the lower key. ``key_col`` and ``group_col``
    must hold non-null integers. Checkpoint ``df`` and deduplicate points first, since no split plane
    can separate identical points.
    """
    coord_cols = [f"x{axis}" for axis in range(len(feature_cols))]
    points_df = df.select(
        F.col(key_col).cast("long").alias("point"),
        F.col(group_col).cast("long").alias("group"),
        *(
            F.col(name).cast("double").alias(coord_col)
            for name, coord_col in zip(feature_cols, coord_cols)
        ),
    )
    num_points = max(1, points_df.count())
    sample_fraction = min(
        _SAMPLE_PER_REGION / points_per_region, MAX_SAMPLE / num_points
    )
    sample_df = points_df.where(
        random_fraction(DEFAULT_SEED, "regions", "point") < sample_fraction
    )
    planes_by_group = {
        group_id: _choose_planes(rows[coord_cols].to_numpy())
        for group_id, rows in sample_df.toArrow().to_pandas().groupby("group")
    }

    def assign_regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group_id, rows in batch.groupby("group"):
                yield _replicate_to_regions(
                    rows,
                    coord_cols,
                    planes_by_group.get(group_id, {}),
                    np.zeros(len(rows)),
                )

    def replicate_queries(region_pdf: pd.DataFrame) -> pd.DataFrame:
        _, sq_distances = _search_knn(region_pdf, region_pdf, coord_cols, k)
        radii = np.nextafter(np.sqrt(sq_distances[:, -1]), np.inf)
        planes = planes_by_group.get(region_pdf.group.iloc[0], {})
        return _replicate_to_regions(
            region_pdf.assign(home=region_pdf.region), coord_cols, planes, radii
        )

    def search_region(region_pdf: pd.DataFrame) -> pd.DataFrame:
        neighbour_ids, sq_distances = _search_knn(
            region_pdf, region_pdf[region_pdf.home == region_pdf.region], coord_cols, k
        )
        row, rank = np.nonzero(np.isfinite(sq_distances))
        matches = (
            region_pdf.point.to_numpy()[row],
            neighbour_ids[row, rank],
            sq_distances[row, rank],
        )
        return pd.DataFrame(
            dict(zip(("point", "neighbour", "squared_distance"), matches))
        )

    def group_by_region(input_df: DataFrame) -> GroupedData:
        # The search is compute-heavy relative to data size, so use more partitions than usual.
        return input_df.repartition(
            2 * choose_num_partitions(num_points), "group", "region"
        ).groupBy("group", "region")

    region_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*points_df.dtypes, ("region", "bigint")]
    )
    points_by_region = group_by_region(
        points_df.mapInPandas(assign_regions, region_schema)
    )
    queries_by_region = group_by_region(
        points_by_region.applyInPandas(
            replicate_queries, f"{region_schema}, home bigint"
        )
    )
    candidates_df = queries_by_region.applyInPandas(
        search_region, "point bigint, neighbour bigint, squared_distance double"
    )
    distance_window = Window.partitionBy("point").orderBy(
        "squared_distance", "neighbour"
    )
    ranked_df = candidates_df.select(
        "point", "neighbour", F.row_number().over(distance_window).alias("place")
    )
    return ranked_df.where(F.col("place") <= k)
