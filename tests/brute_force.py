"""Brute-force reference implementations used to validate the distributed algorithms."""

import math
from fractions import Fraction
from itertools import combinations

import numpy as np


def _lance_williams_update(linkage, d_ik, d_jk, d_ij, ni, nj, nk):
    mean = (ni * d_ik + nj * d_jk) / (ni + nj)
    return {
        "single": min(d_ik, d_jk),
        "complete": max(d_ik, d_jk),
        "average": mean,
        "centroid": mean - ni * nj * d_ij / (ni + nj) ** 2,
        "median": d_ik / 2 + d_jk / 2 - d_ij / 4,
        "ward": ((ni + nk) * d_ik + (nj + nk) * d_jk - nk * d_ij) / (ni + nj + nk),
    }[linkage]


def merge_tree(vectors, linkage, metric=math.dist, is_adjacent=None, tie_breaker=min):
    """Run agglomerative clustering on ``{id: vector}``.

    Return ``(node, left node, right node, left members, right members, distance)`` for each merge.
    """
    members = {key: [key] for key in sorted(vectors)}
    nodes = {key: index for index, key in enumerate(members)}
    distances = {
        (i, j): metric(vectors[i], vectors[j]) for i, j in combinations(members, 2)
    }
    merges = []
    while len(members) > 1:
        candidates = [
            (i, j)
            for i, j in distances
            if not is_adjacent
            or any(is_adjacent(a, b) for a in members[i] for b in members[j])
        ]
        min_distance = min(distances[pair] for pair in candidates)
        i, j = tie_breaker(
            pair for pair in candidates if distances[pair] <= min_distance + 1e-9
        )
        distance = distances.pop((i, j))
        left = members.pop(i)
        right = members.pop(j)
        for k, other_members in members.items():
            pair_ik = tuple(sorted((i, k)))
            pair_jk = tuple(sorted((j, k)))
            distances[pair_ik] = _lance_williams_update(
                linkage,
                distances[pair_ik],
                distances.pop(pair_jk),
                distance,
                len(left),
                len(right),
                len(other_members),
            )
        merges.append(
            (len(vectors) + len(merges), nodes[i], nodes[j], left, right, distance)
        )
        members[i], nodes[i] = sorted(left + right), merges[-1][0]
    return merges


def clusters_after_merges(keys, merges):
    """Map each key to the sorted members of its cluster after applying the given merges."""
    clusters = {key: [key] for key in keys}
    for *_, left, right, _ in merges:
        clusters |= dict.fromkeys(left + right, sorted(left + right))
    return clusters


def components(edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def kruskal(ordered_edges):
    """Return the spanning forest edges selected by Kruskal's algorithm, visiting edges in the given order."""
    component_by_node, forest_edges = {}, []
    for a, b in ordered_edges:
        if b not in component_by_node.setdefault(a, {a}):
            forest_edges.append((a, b))
            merged = component_by_node[a] | component_by_node.get(b, {b})
            component_by_node |= dict.fromkeys(merged, merged)
    return forest_edges


def single_linkage(points):
    def sort_key(pair):
        return (
            round(
                sum((u - v) ** 2 for u, v in zip(points[pair[0]], points[pair[1]])), 6
            ),
            pair,
        )

    tree = kruskal(sorted(combinations(sorted(points), 2), key=sort_key))
    return [
        (step, a, b, math.dist(points[a], points[b]))
        for step, (a, b) in enumerate(tree, start=1)
    ]


def dbscan(points, eps, min_points):
    """Run DBSCAN and return ``(id, core, cluster)`` for each point."""
    neighbors = {
        a: [b for b in points if math.dist(points[a], points[b]) <= eps + 1e-9]
        for a in points
    }
    core = {a for a in points if len(neighbors[a]) >= min_points}
    component_by_node = components(
        (a, b) for a in core for b in neighbors[a] if b in core
    )
    min_ids = sorted({min(component) for component in component_by_node.values()})
    cluster_ids = {a: min_ids.index(min(component_by_node[a])) + 1 for a in core}
    return [
        (
            a,
            a in core,
            min((cluster_ids[b] for b in neighbors[a] if b in core), default=0),
        )
        for a in points
    ]


def nearest_centroid(point, centroids):
    distances = [math.dist(point, centroid) for centroid in centroids]
    tie_threshold = min(distances) + 1e-9
    return min(
        index for index, distance in enumerate(distances) if distance <= tie_threshold
    )


def lloyd_kmeans(points, initial_centroids, epsilon, limit):
    """Run Lloyd's k-means on the rows of ``points`` and return the last labels, final centroids and iteration count."""
    centroids = np.array(initial_centroids, float)
    for iterations in range(1, limit + 1):
        labels = np.array([nearest_centroid(point, centroids) for point in points])
        previous = centroids
        centroids = np.array(
            [
                points[labels == k].mean(axis=0) if k in labels else old
                for k, old in enumerate(previous)
            ]
        )
        if np.abs(centroids - previous).sum(axis=1).max() < epsilon:
            break
    return labels, centroids, iterations


def online_kmeans(points, initial_centroids, epsilon, limit):
    """Run online k-means and return the labels from the last pass, the final centroids and the pass count."""
    centroids = np.array(initial_centroids, float)
    counts = np.zeros(len(initial_centroids))
    shifts = np.zeros(len(initial_centroids))
    for passes in range(1, limit + 1):
        labels = []
        for point in points:
            labels.append(nearest := nearest_centroid(point, centroids))
            counts[nearest] += 1
            step = (point - centroids[nearest]) / counts[nearest]
            centroids[nearest] += step
            shifts[nearest] = np.abs(step).sum()
        if shifts.max() < epsilon - 1e-9:
            break
    return labels, centroids, passes


def softmax(scores):
    exp_scores = np.exp(scores - np.max(scores, axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)


def dense_loss(tensors, x, labels, l2):
    """Return the L2-regularised cross-entropy loss of a linear or two-layer classifier."""
    scores = x @ tensors["fc1.w"].T
    if "fc2.w" in tensors:
        scores = (
            np.maximum(scores + tensors["fc1.b"], 0) @ tensors["fc2.w"].T
            + tensors["fc2.b"]
        )
    squared_norm = sum(
        (tensor**2).sum() for name, tensor in tensors.items() if name.endswith(".w")
    )
    return (
        -np.log(softmax(scores)[np.arange(len(x)), labels]).mean()
        + l2 * squared_norm / 2
    )


def numerical_gradient(function, values, position, step=1e-6):
    """Estimate the derivative of ``function()`` with respect to one entry of ``values`` using central differences."""
    original, results = values.flat[position], []
    for offset in (step, -step, 0):
        values.flat[position] = original + offset
        results.append(function())
    return (results[0] - results[1]) / (2 * step)


def resize(image):
    """Resize a ``(channel, row, column)`` image to 32 x 32 using bilinear interpolation with exact fractions."""

    def get_taps(index, size):
        position = min(
            max(Fraction(2 * index + 1, 64) * size - Fraction(1, 2), 0), size - 1
        )
        return [
            (math.floor(position), 1 - position % 1),
            (math.ceil(position), position % 1),
        ]

    result = np.zeros((3, 32, 32), np.uint8)
    for channel, row, column in np.ndindex(result.shape):
        row_taps, column_taps = get_taps(row, image.shape[1]), get_taps(
            column, image.shape[2]
        )
        value = sum(
            u * v * int(image[channel, r, c])
            for r, u in row_taps
            for c, v in column_taps
        )
        result[channel, row, column] = math.floor(value + Fraction(1, 2))
    return result


def standardize_image(image):
    return (image / 255 - np.reshape([0.4914, 0.4822, 0.4465], (3, 1, 1))) / np.reshape(
        [0.2023, 0.1994, 0.2010], (3, 1, 1)
    )


def convnet_scores(tensors, image):
    x = standardize_image(image)
    for layer in ("conv1", "conv2"):
        kernels = tensors[f"{layer}.w"]
        output_size = x.shape[1] - 4
        feature_maps = np.zeros((len(kernels), output_size, output_size))
        for row, column in np.ndindex(output_size, output_size):
            feature_maps[:, row, column] = (
                kernels * x[:, row : row + 5, column : column + 5]
            ).sum(axis=(1, 2, 3))
        feature_maps = np.maximum(
            feature_maps + tensors[f"{layer}.b"][:, None, None], 0
        )
        x = feature_maps.reshape(-1, output_size // 2, 2, output_size // 2, 2).max(
            axis=(2, 4)
        )
    x = x.ravel()
    for layer in ("fc1", "fc2"):
        x = np.maximum(tensors[f"{layer}.w"] @ x + tensors[f"{layer}.b"], 0)
    return tensors["fc3.w"] @ x + tensors["fc3.b"]
