"""Brute-force, single-machine reference implementations for validating the Spark jobs."""

import math
from statistics import NormalDist

import numpy as np


def pairwise_distances(left, right):
    return np.linalg.norm(left[:, None] - right[None], axis=2)


def wcss(points, labels):
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def best_kmeans_cost(points, k, starts=40):
    """Return the lowest WCSS over ``starts`` runs of Lloyd's algorithm with k-means++ seeding."""
    if len(np.unique(points, axis=0)) <= k:
        return 0.0
    rng, best_cost = np.random.default_rng(0), np.inf
    for _ in range(starts):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            cost = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack([centroids, rng.choice(points, p=cost / cost.sum())])
        labels = None
        while not np.array_equal(
            labels, labels := pairwise_distances(points, centroids).argmin(axis=1)
        ):
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        best_cost = min(best_cost, wcss(points, labels))
    return best_cost


def assert_near_optimal_kmeans(points, labels, k):
    """Assert that clusters have converged, are near-optimal and are numbered by ascending mean."""
    points, labels = np.asarray(points, dtype=float), np.asarray(labels)
    num_clusters = min(k, len(np.unique(points, axis=0)))
    assert sorted(set(labels)) == list(range(num_clusters))
    if not num_clusters:
        return
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(num_clusters)]
    )
    distances = pairwise_distances(points, centroids)
    assert (
        distances[np.arange(len(points)), labels] <= distances.min(axis=1) + 1e-12
    ).mean() >= 0.99
    assert wcss(points, labels) <= 1.05 * best_kmeans_cost(points, k) + 1e-9
    assert centroids.round(9).tolist() == sorted(centroids.round(9).tolist())


def optimal_groups(values, k):
    """Return the optimal 1-D k-means clusters, using dynamic programming over distinct values."""
    values = np.sort(values)
    boundaries = (
        [0, *(np.flatnonzero(np.diff(values)) + 1), len(values)] if len(values) else [0]
    )
    centred = values - values.mean() if len(values) else values
    prefix_sums, prefix_squares = (
        np.r_[0, np.cumsum(centred**power)][boundaries] for power in (1, 2)
    )
    sizes = np.subtract.outer(boundaries, boundaries)
    explained = np.subtract.outer(prefix_sums, prefix_sums) ** 2 / sizes.clip(1)
    cost = np.subtract.outer(prefix_squares, prefix_squares) - explained
    cost[sizes <= 0] = np.inf
    best_costs = np.r_[0, np.full(len(boundaries) - 1, np.inf)]
    backpointers = []
    for _ in range(min(k, len(boundaries) - 1)):
        backpointers.append((cost + best_costs).argmin(axis=1))
        best_costs = (cost + best_costs).min(axis=1)
    splits = [len(boundaries) - 1]
    for predecessors in reversed(backpointers):
        splits.insert(0, predecessors[splits[0]])
    return [
        values[boundaries[start] : boundaries[end]]
        for start, end in zip(splits, splits[1:])
    ]


def optimal_cost(values, k):
    return sum(cluster.var() * len(cluster) for cluster in optimal_groups(values, k))


def silhouette_scores(points, labels):
    points, labels = np.asarray(points, dtype=float), np.asarray(labels)
    if len(set(labels)) < 2:
        return np.full(len(points), np.nan)
    scores = []
    for distances, label in zip(pairwise_distances(points, points), labels):
        intra_distances = distances[labels == label]
        a = intra_distances.sum() / max(1, len(intra_distances) - 1)
        b = min(distances[labels == other].mean() for other in set(labels) - {label})
        scores.append(
            (b - a) / max(a, b) if len(intra_distances) > 1 and max(a, b) else 0.0
        )
    return np.array(scores)


def skewness(values):
    if len(set(values)) < 2:
        return None
    deviations = values - values.mean()
    return (deviations**3).mean() / (deviations**2).mean() ** 1.5


def box_cox(values, exponent):
    return (
        np.expm1(exponent * np.log(values)) / exponent if exponent else np.log(values)
    )


def yeo_johnson(values, exponent):
    positive_part = box_cox(1 + values.clip(0, None), exponent)
    return positive_part - box_cox(1 - values.clip(None, 0), 2 - exponent)


def max_likelihood_exponent(transform, values, log_jacobian, initial_guess):
    """Find the MLE of the exponent near ``initial_guess`` by extended-precision ternary search."""
    if len(set(values)) < 2:
        return 1.0
    values = np.asarray(values, dtype=np.longdouble)

    def log_likelihood(exponent):
        variance = transform(values, exponent).var()
        return (exponent - 1) * log_jacobian(values).mean() - np.log(variance) / 2

    radius = np.longdouble(1 + abs(initial_guess) / 2)
    low = initial_guess - radius
    high = initial_guess + radius
    for _ in range(80):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (
            (left, high)
            if log_likelihood(left) < log_likelihood(right)
            else (low, right)
        )
    return float(low)


def signed_log(values):
    return np.sign(values) * np.log1p(np.abs(values))


def principal_axes(points):
    _, singular_values, axes = np.linalg.svd(points - points.mean(axis=0))
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
    return singular_values**2, axes * signs[:, None]


def variance_inflation_factors(points):
    """Compute the VIF of each column and the intercept by regression; NaN where undefined."""
    design = np.column_stack([points, np.ones(len(points))])
    factors = []
    for index, column in enumerate(design.T):
        predictors = np.delete(design, index, axis=1)
        ss_residual = (
            (column - predictors @ np.linalg.lstsq(predictors, column)[0]) ** 2
        ).sum()
        ss_total = len(column) * (column.var() if index < points.shape[1] else 1)
        factors.append(
            ss_total / ss_residual
            if ss_total > 1e-20 and ss_residual > ss_total / 1e12
            else np.nan
        )
    return factors


def ks_statistic(values):
    normal_cdf = np.array([NormalDist().cdf(value) for value in np.sort(values)])
    empirical_cdf = np.arange(len(values) + 1) / len(values)
    return max(
        (empirical_cdf[1:] - normal_cdf).max(), (normal_cdf - empirical_cdf[:-1]).max()
    )


def shapiro_w(values):
    """Compute the Shapiro-Wilk W statistic, evaluating Royston's coefficient for every rank."""
    n = len(values)
    scores = np.array(
        [NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    )
    u = n**-0.5
    unit_scores = scores / np.linalg.norm(scores)
    powers = u ** np.arange(1, 6)
    outer = [
        unit_scores[-1]
        + powers @ [0.221157, -0.147981, -2.071190, 4.434685, -2.706056],
        unit_scores[-2]
        + powers @ [0.042981, -0.293762, -1.752461, 5.682633, -3.582633],
    ][: (n > 3) + (n > 5)]
    inner = scores[len(outer) : n - len(outer)]
    inner = inner / np.linalg.norm(inner) * math.sqrt(1 - 2 * np.sum(np.square(outer)))
    coefficients = np.r_[-np.array(outer), inner, outer[::-1]]
    return (coefficients @ np.sort(values)) ** 2 / (n * np.var(values))


def best_split(points, labels, weights, min_leaf=1):
    """Return the best Gini split as ``(gain, feature, threshold)``, or ``None`` if none is valid."""
    weighted_one_hot = (labels[:, None] == np.unique(labels)) * weights[:, None]

    def weighted_purity(mask):
        totals = weighted_one_hot[mask].sum(axis=0)
        return totals @ totals / totals.sum()

    splits = [
        (
            weighted_purity(left)
            + weighted_purity(~left)
            - weighted_purity(slice(None)),
            feature,
            threshold,
        )
        for feature, column in enumerate(points.T)
        for threshold in np.unique(column)
        if min_leaf <= (left := column <= threshold).sum() <= len(column) - min_leaf
    ]
    return max(splits, key=lambda split: round(split[0], 12), default=None)


def tree_predictions(points, labels, queries, depth=2, min_split=2, min_leaf=1):
    """Predict labels for ``queries`` using a decision tree with the best Gini split per node."""
    points, labels, queries = map(np.asarray, (points, labels, queries))
    classes, counts = np.unique(labels, return_counts=True)
    predictions = np.full(len(queries), classes[counts.argmax()])
    can_split = depth and len(labels) >= min_split
    if can_split and (
        split := best_split(points, labels, np.ones(len(labels)), min_leaf)
    ):
        _, feature, threshold = split
        for compare in (np.less_equal, np.greater):
            train_mask = compare(points[:, feature], threshold)
            query_mask = compare(queries[:, feature], threshold)
            predictions[query_mask] = tree_predictions(
                points[train_mask],
                labels[train_mask],
                queries[query_mask],
                depth - 1,
                min_split,
                min_leaf,
            )
    return predictions


def weighted_f1(y_true, y_pred):
    y_true, y_pred = np.asarray(y_true), np.asarray(y_pred)
    return sum(
        (y_true == label).mean()
        * 2
        * ((y_true == label) & (y_pred == label)).sum()
        / ((y_true == label).sum() + (y_pred == label).sum())
        for label in set(y_true)
    )
