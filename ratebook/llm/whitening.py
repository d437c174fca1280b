"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

The covariance matrix is never formed, as that would square the condition number. Instead, each task reduces its centred
rows to a small triangular QR factor, and the factors are merged by tree reduction (TSQR). No vectors are shuffled, and
only the last few d x d factors, where d is the embedding dimension, are collected to the driver.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratebook.llm.batches import Batches, map_batches
from ratebook.llm.bidiagonal import compute_right_singular_pairs
from ratebook.sources.scratch import materialize

_FACTOR_SCHEMA = "rows long, sums array<double>, triangle array<array<double>>"
_VECTOR_TYPE = pa.list_(pa.float64())


class WhiteningModel(NamedTuple):
    """A fitted model: the row count (`rows`), column `sums`, all principal `variances`, and the leading `directions`."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray

    @property
    def components(self) -> int:
        """The number of dimensions in a whitened vector."""
        return self.directions.shape[1]

    def explained(self) -> np.ndarray:
        """Return each component's explained variance ratio, or 0 if the total variance is 0."""
        return self.variances[: self.components] / (self.variances.sum() or 1)

    def transform(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten the rows of a matrix, zero-padding or truncating them to the fitted dimension."""
        centred = _pad_to_width(vectors, len(self.sums))[
            :, : len(self.sums)
        ] - self.sums / max(self.rows, 1)
        std_devs = np.sqrt(self.variances[: self.components])
        return centred @ self.directions / np.where(std_devs > 0, std_devs, 1)


def is_finite_vector() -> Column:
    """Return a predicate that holds when `embedding` is non-null and has no null, infinite or NaN elements."""
    return F.expr(
        "forall(embedding, entry -> entry IS NOT NULL AND abs(double(entry)) < double('infinity'))"
    )


def fit_whitening(
    vectors: DataFrame, num_components: int, fan_in: int = 32
) -> WhiteningModel:
    """Fit the leading principal components of all finite `embedding` values in one pass, using population variance.

    Duplicate rows and rows with a null id are included. Shorter vectors are zero-padded. The number of components is
    capped at the dimension, and is 0 for empty input. Components with equal variance get arbitrary orthogonal
    directions; signs are chosen so that each direction's largest-magnitude element is positive. Each task merges at
    most roughly `fan_in` factors.
    """
    if num_components < 1 or fan_in < 2:
        raise ValueError(
            "there must be at least one component, and factors must be merged at least in twos"
        )
    finite_vectors = vectors.filter(is_finite_vector()).select(
        F.col("embedding").cast("array<double>")
    )
    factors = materialize(
        map_batches(finite_vectors, _reduce_partition, _FACTOR_SCHEMA)
    )
    while (num_factors := factors.count()) > fan_in:
        grouped = factors.groupBy(
            F.pmod(F.xxhash64("sums"), F.lit(-(-num_factors // fan_in)))
        )
        factors = materialize(
            grouped.applyInArrow(
                lambda group: _merge_factors(_read_factors(group)).table(),
                _FACTOR_SCHEMA,
            )
        )
    merged = _merge_factors(_read_factors(factors.toArrow()))
    # Rounding error from centring leaves this much spread even when all vectors are identical.
    tolerance = (
        4
        * np.finfo(float).eps
        * np.linalg.norm(merged.sums)
        / np.sqrt(max(merged.rows, 1))
    )
    singular_values, directions = compute_right_singular_pairs(
        merged.triangle, num_components, tolerance
    )
    signs = np.where(
        directions.max(axis=0, initial=0) < -directions.min(axis=0, initial=0), -1, 1
    )
    return WhiteningModel(
        merged.rows,
        merged.sums,
        singular_values**2 / max(merged.rows, 1),
        directions * signs,
    )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return `vec_id`, `embedding` and the `whitened` vector for each row with a finite embedding.

    Zero-variance components are 0 in every row. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    finite_vectors = vectors.select("vec_id", "embedding").filter(is_finite_vector())
    schema = StructType(
        [*finite_vectors.schema, *StructType.fromDDL("whitened array<double>")]
    )
    return map_batches(finite_vectors, partial(_project, model), schema)


def identity_error(whitened: DataFrame, num_components: int) -> float:
    """Return the maximum absolute difference between the `whitened` column's covariance matrix and the identity."""
    columns = [F.col("whitened")[index] for index in range(num_components)]
    errors = [
        F.abs(F.covar_pop(columns[i], columns[j]) - int(i == j))
        for i in range(num_components)
        for j in range(i + 1)
    ]
    return whitened.agg(F.array_max(F.array(F.lit(0.0), *errors))).first()[0]


def scaled_squared_deviation(model: WhiteningModel) -> Column:
    """Return an integer `embedding`'s squared distance from the mean, multiplied by the squared row count.

    The result is an integer, exact as long as the model's sums are below 2^53. It is null on 64-bit overflow.
    """

    def squared_diff(element: Column, column_sum: Column) -> Column:
        diff = F.try_subtract(
            F.try_multiply(F.coalesce(element, F.lit(0)), F.lit(model.rows)), column_sum
        )
        return F.try_multiply(diff, diff)

    squares = F.zip_with(
        "embedding", F.lit(model.sums.tolist()).try_cast("array<long>"), squared_diff
    )
    return F.aggregate(squares, F.lit(0).cast("long"), F.try_add)


class _Factor(NamedTuple):
    """A partial aggregate: row count, column sums, and a factor R such that R'R is the rows' centred scatter matrix."""

    rows: int
    sums: np.ndarray
    triangle: np.ndarray

    def joined(self, other: "_Factor") -> "_Factor":
        """Merge two factors, adding a correction row for the scatter between their means."""
        width = max(len(self.sums), len(other.sums))
        num_rows = self.rows + other.rows
        left_sums = _pad_to_width(self.sums, width)
        right_sums = _pad_to_width(other.sums, width)
        correction = np.sqrt(self.rows * other.rows / num_rows) * (
            left_sums / max(self.rows, 1) - right_sums / other.rows
        )
        stacked = np.vstack(
            [
                _pad_to_width(self.triangle, width),
                _pad_to_width(other.triangle, width),
                correction,
            ]
        )
        return _Factor(
            num_rows, left_sums + right_sums, np.linalg.qr(stacked, mode="r")
        )

    def table(self) -> pa.Table:
        sums = pa.array([self.sums], _VECTOR_TYPE)
        triangle = pa.array([list(self.triangle)], pa.list_(_VECTOR_TYPE))
        return pa.table({"rows": [self.rows], "sums": sums, "triangle": triangle})


def _merge_factors(factors: Iterable[_Factor]) -> _Factor:
    return reduce(_Factor.joined, factors, _Factor(0, np.zeros(0), np.zeros((0, 0))))


def _read_factors(table: pa.Table) -> Iterator[_Factor]:
    for num_rows, sums, triangle in zip(
        table["rows"], table["sums"], table["triangle"], strict=True
    ):
        yield _Factor(
            num_rows.as_py(), sums.values.to_numpy(), _to_padded_matrix(triangle.values)
        )


def _reduce_partition(batches: Batches) -> Batches:
    blocks = (_to_padded_matrix(batch["embedding"]) for batch in batches)
    merged = _merge_factors(
        _Factor(len(block), block.sum(axis=0), block - block.mean(axis=0))
        for block in blocks
    )
    if merged.rows:
        yield from merged.table().to_batches()


def _project(model: WhiteningModel, batches: Batches) -> Batches:
    for batch in batches:
        whitened = model.transform(_to_padded_matrix(batch["embedding"]))
        offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * model.components
        yield batch.append_column(
            "whitened", pa.ListArray.from_arrays(offsets, whitened.ravel())
        )


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a list array to a zero-padded matrix. Column-major order makes NumPy's column sums more accurate."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), order="F")
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _pad_to_width(values: np.ndarray, width: int) -> np.ndarray:
    return np.concatenate(
        [values, np.zeros((*values.shape[:-1], max(width - values.shape[-1], 0)))],
        axis=-1,
    )
