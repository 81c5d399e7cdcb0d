"""The largest eigenvalues of a symmetric matrix and their vectors, by contour integration.

An integral over a circle in the complex plane projects onto the eigenvectors whose
values lie inside it. A few points of the circle are enough, each one linear solve;
the projection is repeated until its vectors are exact. How many eigenvalues lie in an
interval is known beforehand from the signs of the shifted matrix (its inertia), so
none can be missed.
"""

from __future__ import annotations

import numpy as np

#: Points on half of each circle.
POINTS = 8
#: Eigenvalues that one circle holds, unless they lie too close to be told apart.
MOST_INSIDE = 12
ROUNDS = 30


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        rest = a[k + 1:, k + 1:]
        image = rest @ mirror
        image -= (mirror @ image) * mirror
        rest -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
        a[k + 1:, k] -= 2 * mirror * (mirror @ a[k + 1:, k])
    return np.diag(a).copy(), np.diag(a, -1) ** 2


def count_above(tridiagonal: tuple[np.ndarray, np.ndarray], shifts) -> np.ndarray:
    """How many eigenvalues lie above each shift: the positive pivots of the shifted matrix."""
    diagonal, squares = tridiagonal
    shifts = np.atleast_1d(np.asarray(shifts, float))
    tiny = np.finfo(float).tiny ** 0.5
    pivot = diagonal[0] - shifts
    count = (pivot > 0).astype(int)
    for value, square in zip(diagonal[1:], squares):
        pivot = value - shifts - square / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot > 0
    return count


def _intervals(tridiagonal, low: float, high: float, wanted: int):
    """Intervals from the top down, with the eigenvalues in each, until they hold the wanted number.

    An interval with too many is cut in the middle of the widest gap that a grid shows.
    """
    finest = 1e-12 * (high - low)
    pending = [(low, high)]
    while pending and wanted > 0:
        low, high = pending.pop()
        grid = np.linspace(low, high, 66)
        counts = count_above(tridiagonal, grid)
        inside = counts[0] - counts[-1]
        if inside > MOST_INSIDE and high - low > finest:
            cuts = np.flatnonzero((counts < counts[0]) & (counts > counts[-1]))
            if len(cuts) == 0:  # all lie in one cell of the grid
                cell = np.flatnonzero(counts[:-1] > counts[1:])[0]
                pending.append((grid[cell], grid[cell + 1]))
                continue
            levels, starts, lengths = np.unique(counts[cuts], return_index=True, return_counts=True)
            widest = np.argmax(lengths)
            first = cuts[starts[widest]]
            cut = (grid[first] + grid[first + lengths[widest] - 1]) / 2
            pending += [(low, cut), (cut, high)]
        elif inside:
            yield low, high, int(inside)
            wanted -= inside


def _pairs_inside(matrix: np.ndarray, low: float, high: float, inside: int) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues between two bounds and their vectors."""
    size = len(matrix)
    points, weights = np.polynomial.legendre.leggauss(POINTS)
    centre, radius = (low + high) / 2, (high - low) / 2
    turns = radius * np.exp(0.5j * np.pi * (1 - points))
    exact = 1e-14 * size ** 0.5 * np.abs(matrix).sum(axis=0).max()
    basis = np.random.default_rng(0).standard_normal((size, min(size, inside + inside // 2 + 4)))
    for _ in range(ROUNDS):
        projected = sum(weight / 2 * np.real(turn * np.linalg.solve((centre + turn) * np.eye(size) - matrix, basis))
                        for turn, weight in zip(turns, weights))
        directions, strength, _ = np.linalg.svd(projected, full_matrices=False)
        directions = directions[:, strength > 1e-14 * strength[0]]
        values, combined = np.linalg.eigh(directions.T @ matrix @ directions)
        basis = directions @ combined
        # A mixture of vectors from both sides can have a value inside, but never solves the equation.
        found = (values > low) & (values <= high) & (np.linalg.norm(matrix @ basis - basis * values, axis=0) <= exact)
        if found.sum() == inside:
            return values[found], basis[:, found]
    raise ArithmeticError(f"{inside} eigenvalues lie between {low} and {high}, but {found.sum()} were found")


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` eigenvalues in falling order, and their unit vectors as columns."""
    radius = np.abs(matrix).sum(axis=0).max()
    if radius == 0:
        return np.zeros(min(wanted, len(matrix))), np.eye(len(matrix))[:, :wanted]
    bound = 1.01 * radius
    pairs = [_pairs_inside(matrix, *interval) for interval in _intervals(_tridiagonal(matrix), -bound, bound, min(wanted, len(matrix)))]
    # One projection onto all of them makes vectors of different intervals orthogonal to the last digit.
    directions, _ = np.linalg.qr(np.hstack([vectors for _, vectors in pairs]))
    values, combined = np.linalg.eigh(directions.T @ matrix @ directions)
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order], (directions @ combined)[:, order]
