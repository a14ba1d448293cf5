"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

By Sylvester's law, the factors L D L' of ``matrix - shift`` have as many
positive pivots as there are eigenvalues above ``shift``. Such counts cut the
spectrum until one eigenvalue is alone in its interval. Rayleigh quotient
iteration then finds it with its vector, tripling the digits in each step, and
two more counts just beside it prove its number.
"""

from __future__ import annotations

import numpy as np

ALPHA = (1 + 17 ** 0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: positive pivots of L D L' with 1x1 and 2x2 blocks."""
    a = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(a):
        below = np.abs(a[1:, 0])
        far = below.max(initial=0.0)
        single = True
        if far > 0 and abs(a[0, 0]) < ALPHA * far:
            r = 1 + int(below.argmax())
            beside = np.abs(np.delete(a[r], r)).max()
            if abs(a[0, 0]) * beside < ALPHA * far * far:
                single = abs(a[r, r]) >= ALPHA * beside
                to = 0 if single else 1
                a[[to, r]] = a[[r, to]]
                a[:, [to, r]] = a[:, [r, to]]
        if single:
            positive += a[0, 0] > 0
            column = a[1:, 0]
            a = a[1:, 1:] - np.outer(column, column / a[0, 0]) if far > 0 else a[1:, 1:]
        else:
            positive += 1
            sides = a[2:, :2]
            a = a[2:, 2:] - sides @ np.linalg.solve(a[:2, :2], sides.T)
    return int(positive)


def _step(matrix: np.ndarray, shift: float, vector: np.ndarray, found: np.ndarray, scale: float) -> np.ndarray:
    """One inverse iteration, kept apart from the vectors already found."""
    shifted = matrix - shift * np.eye(len(matrix))
    try:
        vector = np.linalg.solve(shifted, vector)
    except np.linalg.LinAlgError:
        vector = np.linalg.solve(shifted + 1e-15 * scale * np.eye(len(matrix)), vector)
    for _ in range(2):
        vector = vector / np.linalg.norm(vector)
        vector = vector - found @ (found.T @ vector)
    return vector / np.linalg.norm(vector)


def leading_eigenpairs(matrix: np.ndarray, most: int, least: float = 1e-12) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues, falling, and their unit vectors as columns.

    Eigenvalues up to ``least`` times the sum of the diagonal count as zero and
    are left out. Equal eigenvalues get vectors at right angles to each other.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    zero = least * max(float(np.trace(matrix)), 0.0)
    counts = {zero: count_above(matrix, zero) if scale > 0 else 0, scale * (1 + 1e-9): 0}
    values, vectors = [], np.zeros((size, 0))
    for number in range(1, min(most, counts[zero]) + 1):
        tries = 0
        while True:
            low = max(s for s, above in counts.items() if above >= number)
            high = min(s for s, above in counts.items() if above < number)
            tied = high - low <= 1e-14 * scale
            alone = counts[low] == number and counts[high] == number - 1
            if tied or (alone and tries % 4 == 0):
                vector = np.random.default_rng(number).standard_normal(size)
                value = (low + high) / 2
                for step in range(12):
                    vector = _step(matrix, value, vector, vectors, scale)
                    near = float(vector @ matrix @ vector)
                    done = np.linalg.norm(matrix @ vector - near * vector) <= 1e-14 * scale
                    # Two plain steps first turn the vector towards this interval.
                    value = near if step >= 1 and not tied else value
                    if done and step >= 2:
                        break
                certain = 1e-12 * scale
                if tied or (low <= near <= high and count_above(matrix, near + certain) < number
                            <= count_above(matrix, near - certain)):
                    break
            middle = (low + high) / 2
            counts[middle] = count_above(matrix, middle)
            tries += 1
        values.append(near)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors
