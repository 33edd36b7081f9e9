"""Weighted k-means with restarts, for a summary of points that fits in memory."""

import numpy as np

# Early stopping: the number of consecutive restarts allowed without significant improvement. The
# lower limit applies once the target cost is reached.
_PATIENCE, _PATIENCE_AT_GOAL = 300, 10
_NUM_CANDIDATES = 12


def search_centres(
    points: np.ndarray, weights: np.ndarray, k: int, target_cost: float, seed: int
) -> np.ndarray:
    """Find up to ``k`` centres, aiming for a total squared distance of at most ``target_cost``.

    Plain k-means stops at the first local optimum. This search repeatedly removes a few centres,
    reseeds them greedily, reruns k-means and keeps the result if its cost is lower. Reaching the
    target is not guaranteed.
    """
    if len(points) <= k:
        return points
    rng = np.random.default_rng(seed)

    def seed_and_fit(centres: np.ndarray) -> tuple[float, np.ndarray]:
        while len(centres) < k:
            centres = np.vstack(
                [centres, _pick_best_candidate(points, weights, centres, rng)]
            )
        return _run_kmeans(points, weights, centres)

    best_cost, best_centres = seed_and_fit(points[[weights.argmax()]])
    stalled_restarts = 0
    while k > 1 and stalled_restarts < (
        _PATIENCE_AT_GOAL if best_cost <= target_cost else _PATIENCE
    ):
        num_reseeded = min(k - 1, rng.geometric(0.5))
        new_cost, centres = seed_and_fit(rng.permutation(best_centres)[num_reseeded:])
        stalled_restarts = 0 if new_cost < 0.999 * best_cost else stalled_restarts + 1
        if new_cost < best_cost:
            best_cost, best_centres = new_cost, centres
    return best_centres


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        np.subtract.outer(centres[:, axis], points[:, axis]) ** 2 for axis in (0, 1)
    )


def _pick_best_candidate(
    points: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample points in proportion to their cost and return the best centre (greedy k-means++)."""
    distances = _squared_distances(points, centres).min(axis=0)
    candidates = rng.choice(
        points, _NUM_CANDIDATES, p=weights * distances / (weights @ distances)
    )
    return candidates[
        (
            np.minimum(_squared_distances(points, candidates), distances) @ weights
        ).argmin()
    ]


def _run_kmeans(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm until the cost converges, and return the cost and centres."""
    previous_cost = np.inf
    while True:
        distances = _squared_distances(points, centres)
        assignments, cost = distances.argmin(axis=0), weights @ distances.min(axis=0)
        if cost >= 0.9999 * previous_cost:
            return cost, centres
        cluster_weights = np.bincount(assignments, weights, len(centres))[:, None]
        weighted_sums = [
            np.bincount(assignments, weights * coords, len(centres))
            for coords in points.T
        ]
        centres = np.divide(
            np.column_stack(weighted_sums),
            cluster_weights,
            out=centres.copy(),
            where=cluster_weights > 0,
        )
        previous_cost = cost
