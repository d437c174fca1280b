"""Multiplication of two blocks of a sparse binary matrix."""

import numpy as np

from ratebook.llm.batches import concat_aranges

_PANEL_COLUMNS = 1024
# Approximate number of dense multiplications that cost as much as enumerating and counting one sparse pair.
_DENSE_SPEEDUP = 500


def compute_overlap_counts(
    left: list[np.ndarray], right: list[np.ndarray]
) -> np.ndarray:
    """Count the columns that each left row shares with each right row. A row is an array of distinct column ids.

    Only columns present on both sides are used. They are sorted by the number of row pairs they produce and processed
    in panels: sparse panels by enumerating the pairs, dense panels by matrix multiplication.
    """
    unique_columns, codes, frequencies = zip(
        *(
            np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
            for rows in (left, right)
        ),
        strict=True,
    )
    _, *shared_codes = np.intersect1d(
        *unique_columns, assume_unique=True, return_indices=True
    )
    pair_counts = frequencies[0][shared_codes[0]] * frequencies[1][shared_codes[1]]
    column_order = np.argsort(pair_counts)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    panels = map(
        _split_into_panels,
        (left, right),
        codes,
        (side_codes[column_order] for side_codes in shared_codes),
    )
    for start, left_panel, right_panel in zip(
        range(0, len(pair_counts), _PANEL_COLUMNS), *panels, strict=False
    ):
        panel_pair_counts = pair_counts[column_order[start : start + _PANEL_COLUMNS]]
        if panel_pair_counts.mean() * _DENSE_SPEEDUP > overlaps.size:
            overlaps += (
                _dense(left_panel, len(left)) @ _dense(right_panel, len(right)).T
            ).astype(np.int64)
        else:
            np.add.at(overlaps, _join_on_column(left_panel, right_panel), 1)
    return overlaps


def _split_into_panels(
    rows: list[np.ndarray], codes: np.ndarray, wanted: np.ndarray
) -> list[np.ndarray]:
    """Split the `wanted` column codes into panels of row and panel-local column indices, sorted by column."""
    code_to_column = np.full(codes.max(initial=-1) + 1, -1)
    code_to_column[wanted] = np.arange(len(wanted))
    row_indices = np.repeat(np.arange(len(rows)), list(map(len, rows)))
    columns = code_to_column[codes]
    order = np.argsort(columns)[np.count_nonzero(columns < 0) :]
    split_points = np.searchsorted(
        columns[order], np.arange(_PANEL_COLUMNS, len(wanted), _PANEL_COLUMNS)
    )
    return np.split(
        np.stack([row_indices[order], columns[order] % _PANEL_COLUMNS]),
        split_points,
        axis=1,
    )


def _dense(panel: np.ndarray, rows: int) -> np.ndarray:
    matrix = np.zeros((rows, panel[1, -1] + 1), np.float32)
    matrix[panel[0], panel[1]] = 1
    return matrix


def _join_on_column(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices of every pair of entries that share a column."""
    match_starts = np.searchsorted(right[1], left[1])
    match_counts = np.searchsorted(right[1], left[1], "right") - match_starts
    return (
        np.repeat(left[0], match_counts),
        right[0][np.repeat(match_starts, match_counts) + concat_aranges(match_counts)],
    )
