"""Singular values and right singular vectors of a small matrix, with high relative accuracy.

The matrix is reduced to bidiagonal form B. Its squared entries `q` (diagonal) and `e` (superdiagonal) represent B'B
implicitly, so small singular values are not lost to the rounding errors of large ones. Values are computed with dqds
(Fernando and Parlett, 1994), and vectors with twisted factorisations (Dhillon and Parlett, 2004).
"""

import numpy as np

_EPSILON = np.finfo(float).eps
# Eigenvectors need explicit reorthogonalisation when the relative gap between their eigenvalues is below this.
_CLUSTER_GAP = 1e-3


def compute_right_singular_pairs(
    matrix: np.ndarray, k: int, tolerance: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return all singular values in descending order, and the top `k` right singular vectors as columns.

    Values at or below `tolerance`, or within rounding error of zero relative to the largest value, are set to 0 and
    get a zero vector.
    """
    num_cols = matrix.shape[1]
    scale = np.abs(matrix).max(initial=0) or 1.0
    diagonal, superdiagonal, rotation = bidiagonalise(matrix / scale)
    eigenvalues = dqds(diagonal**2, superdiagonal**2)
    singular_values = scale * np.sqrt(eigenvalues)
    singular_values[
        singular_values
        <= max(tolerance, num_cols * _EPSILON * singular_values.max(initial=0))
    ] = 0
    vectors = np.zeros((num_cols, min(k, num_cols)))
    for index, eigenvalue in enumerate(
        eigenvalues[: min(k, np.count_nonzero(singular_values))]
    ):
        cluster = vectors[
            :, np.flatnonzero(eigenvalues[:index] < eigenvalue * (1 + _CLUSTER_GAP))
        ]
        vectors[:, index] = compute_twisted_eigenvector(
            diagonal, superdiagonal, eigenvalue, cluster
        )
    return singular_values, rotation @ vectors


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factor matrix = U B V' by Householder reflections. Returns B's diagonal and superdiagonal, and orthogonal V."""
    num_cols = matrix.shape[1]
    work = np.vstack([matrix, np.zeros((max(num_cols - len(matrix), 0), num_cols))])
    rotation = np.eye(num_cols)
    for step in range(num_cols):
        left_reflector = _householder_vector(work[step:, step])
        work[step:, step:] -= np.outer(
            2 * left_reflector, left_reflector @ work[step:, step:]
        )
        right_reflector = _householder_vector(work[step, step + 1 :])
        for submatrix in (work[step:, step + 1 :], rotation[:, step + 1 :]):
            submatrix -= np.outer(submatrix @ right_reflector, 2 * right_reflector)
    return np.diag(work).copy(), np.diag(work, 1).copy(), rotation


def dqds(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Return the eigenvalues of B'B, descending, using the differential quotient-difference algorithm with shifts.

    The pivots of an unshifted sweep show where the matrix can be split, and the sum of their reciprocals is the trace
    of its inverse. The reciprocal of that trace is a lower bound on the smallest eigenvalue, and so a safe shift.
    """
    eigenvalues = []
    blocks = [(q.tolist(), e.tolist(), 0.0)] if len(q) else []
    while blocks:
        q, e, total_shift = blocks.pop()
        if not e:
            eigenvalues.append(total_shift + q[0])
            continue
        *unshifted_qe, pivots = _dqds_sweep(q, e, 0.0)
        if splits := [
            i + 1
            for i, e_i in enumerate(e)
            if e_i <= _EPSILON**2 * max(total_shift, pivots[i])
        ]:
            split = splits[-1]
            blocks += [
                (q[:split], e[: split - 1], total_shift),
                (q[split:], e[split:], total_shift),
            ]
            continue
        shift = (
            (1 - 4 * len(q) * _EPSILON) / sum(1 / pivot for pivot in pivots)
            if min(pivots) > 0
            else 0.0
        )
        *shifted_qe, pivots = _dqds_sweep(q, e, shift)
        blocks.append(
            (*shifted_qe, total_shift + shift)
            if min(pivots) >= 0
            else (*unshifted_qe, total_shift)
        )
    return np.sort(eigenvalues)[::-1]


def compute_twisted_eigenvector(
    diagonal: np.ndarray,
    superdiagonal: np.ndarray,
    eigenvalue: float,
    cluster: np.ndarray,
) -> np.ndarray:
    """Compute the unit eigenvector of B'B for a positive eigenvalue, orthogonal to the vectors in `cluster`.

    The shifted matrix B'B - eigenvalue * I is factored top-down and bottom-up. Twisting the two factorisations at the
    row with the smallest pivot yields the vector using only multiplications. If that vector lies mostly in the span of
    `cluster`, the next best twist indices are tried.
    """
    q = (diagonal**2).tolist()
    e = (superdiagonal**2).tolist()
    off_diagonal = diagonal[:-1] * superdiagonal
    # Perturb the shift by a few ULPs so that all eigenvectors of a repeated eigenvalue are weighted equally.
    shift = float(eigenvalue) * (1 + 8 * _EPSILON)
    top_aux = [-shift]
    bottom_aux = [q[-1] - shift]
    top_pivots = []
    bottom_pivots = []
    for top in range(len(e)):
        bottom = len(e) - 1 - top
        top_pivots.append(q[top] + top_aux[-1] or _EPSILON * shift)
        top_aux.append(top_aux[-1] / top_pivots[-1] * e[top] - shift)
        bottom_pivots.append(e[bottom] + bottom_aux[-1] or _EPSILON * shift)
        bottom_aux.append(bottom_aux[-1] / bottom_pivots[-1] * q[bottom] - shift)
    twist_pivots = np.abs(np.add(top_aux, bottom_aux[::-1]) + shift)
    up_factors = -off_diagonal / top_pivots
    down_factors = -off_diagonal / bottom_pivots[::-1]
    candidates = []
    for twist in np.argsort(twist_pivots):
        vector = np.concatenate(
            [
                np.cumprod(up_factors[:twist][::-1])[::-1],
                [1],
                np.cumprod(down_factors[twist:]),
            ]
        )
        residual = twist_pivots[twist] + _EPSILON * shift * np.linalg.norm(vector)
        for _ in range(2):
            vector -= cluster @ (vector @ cluster)
        if norm := np.linalg.norm(vector):
            candidates.append((residual / norm, vector / norm))
            if residual / norm <= 64 * len(q) * _EPSILON * shift:
                break
    return min(candidates, key=lambda candidate: candidate[0])[1]


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit Householder vector that reflects `vector` onto the first axis, or zeros if already aligned."""
    if not vector[1:].any():
        return np.zeros(len(vector))
    normal = vector / np.abs(vector).max()
    normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
    return normal / np.linalg.norm(normal)


def _dqds_sweep(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float], list[float]]:
    """Run one dqds sweep, lowering the eigenvalues by `shift`, and return the new `q`, the new `e` and the pivots.

    The result is valid only if no pivot is negative.
    """
    new_q, new_e, pivots = [], [], [q[0] - shift]
    for q_next, e_i in zip(q[1:], e, strict=True):
        q_hat = pivots[-1] + e_i
        new_q.append(q_hat)
        new_e.append(q_next * (e_i / q_hat) if q_hat else 0.0)
        pivots.append(q_next * (pivots[-1] / q_hat if q_hat else 1) - shift)
    return [*new_q, pivots[-1]], new_e, pivots
