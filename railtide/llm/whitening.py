"""PCA whitening: project embeddings onto their principal components, scaled to unit variance.

Executors sum the vectors, and then the outer products of the centred vectors. Spark aggregates the
partial matrices, so the driver collects one value per pair of dimensions regardless of row count.
The driver computes the eigendecomposition in single precision and refines it to double precision.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit, size, struct, when

from railtide.llm.batches import map_batches, cache_per_worker
from railtide.llm.documents import get_shuffle_partitions
from railtide.llm.eigen_refinement import symmetric_eigen
from railtide.sources.workspace import stage

# Caps the collected covariance matrix and the broadcast projection matrix at 128 MB each.
MAX_DIMENSIONS = 4096

_BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class Whitening:
    """Whitening transform fitted to ``count`` distinct vectors.

    The columns of ``axes`` are the leading principal axes. ``identity_error`` is the maximum
    absolute difference between the covariance of the whitened vectors and the identity matrix.
    """

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.count) @ self.axes / np.sqrt(self.variances)


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite elements."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def fit_whitening(embeddings: DataFrame, components: int | None = None) -> Whitening:
    """Fit a whitening model to the deduplicated finite vectors in the ``embedding`` column.

    The dimension is the most common vector length, with ties going to the largest. Null and empty
    vectors and those of other lengths are ignored. Zero-variance directions cannot be scaled and
    are dropped, so the model may have fewer axes than ``components``, and has none for fewer than
    two distinct vectors. Directions of equal variance get an arbitrary orthonormal basis.
    """
    vector = col("embedding").cast("array<double>")
    valid_df = embeddings.filter(is_finite(vector) & (size(vector) > 0))
    distinct_df = stage(valid_df.select(vector.alias("embedding")).distinct())
    size_counts_df = distinct_df.groupBy(size("embedding").alias("size")).count()
    count, dim = size_counts_df.agg(F.max(struct("count", "size"))).first()[0] or (0, 0)
    if count == 0:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    if dim > MAX_DIMENSIONS:
        raise ValueError(f"Vectors may have {MAX_DIMENSIONS} dimensions, not {dim}")

    vectors_df = distinct_df.filter(size("embedding") == dim)
    sums = _total(vectors_df, lambda block: block.sum(axis=0))
    covariance = _compute_covariance(
        vectors_df, count, lambda block: block - sums / count
    )
    variances, axes = symmetric_eigen(covariance)
    rank = np.count_nonzero(variances > variances[0] * dim * 8 * np.finfo(float).eps)
    k = rank if components is None else min(rank, components)
    model = Whitening(
        count, sums, axes[:, :k], variances[:k], float(np.trace(covariance))
    )
    get_model = cache_per_worker(embeddings.sparkSession, lambda: model)
    whitened_cov = _compute_covariance(
        vectors_df, count, lambda block: get_model().apply(block)
    )
    return replace(
        model, identity_error=float(np.abs(whitened_cov - np.eye(k)).max(initial=0))
    )


def whiten(
    embeddings: DataFrame, model: Whitening, keep_cols: Sequence[str] = ("vec_id",)
) -> DataFrame:
    """Return ``keep_cols`` and a ``whitened`` array column for every row, including duplicates.

    ``whitened`` is null if the vector is null, empty, non-finite or not of the model's dimension.
    Requires no shuffle, and reads only ``embedding`` and ``keep_cols``.
    """
    vector = col("embedding").cast("array<double>")
    dim = len(model.sums) or None
    valid_vector = when(is_finite(vector) & (size(vector) == lit(dim)), vector)
    input_df = embeddings.select(
        struct(*keep_cols).alias("kept"), valid_vector.alias("embedding")
    )
    get_model = cache_per_worker(embeddings.sparkSession, lambda: model)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            vectors, num_components = batch["embedding"], len(get_model().variances)
            values = [
                get_model().apply(block).ravel()
                for block in _iter_blocks(vectors.drop_null())
            ]
            ends = (
                np.cumsum(vectors.is_valid().to_numpy(zero_copy_only=False))
                * num_components
            )
            whitened = pa.ListArray.from_arrays(
                np.append(0, ends),
                np.concatenate([np.zeros(0), *values]),
                mask=vectors.is_null(),
            )
            yield {"kept": batch["kept"], "whitened": whitened}

    schema = f"{input_df.select('kept').schema.toDDL()}, whitened array<double>"
    return map_batches(input_df, project, schema).select("kept.*", "whitened")


def _compute_covariance(
    vectors_df: DataFrame, count: int, centre_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute the covariance after applying ``centre_fn``, correcting for rounding in the mean."""

    def compute_moments(block: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([centre_fn(block), np.ones(len(block))])
        return augmented.T @ augmented

    moments = _total(vectors_df, compute_moments) / count
    moments = moments.reshape(-1, round(len(moments) ** 0.5))
    return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])


def _total(
    vectors_df: DataFrame, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the flattened sum of ``block_fn`` over all blocks. Each task emits one partial sum."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        subtotal = sum(
            block_fn(block)
            for batch in batches
            for block in _iter_blocks(batch["embedding"])
        )
        if np.ndim(subtotal):
            yield {
                "cell": np.arange(subtotal.size, dtype=np.int32),
                "value": subtotal.ravel(),
            }

    coalesced_df = vectors_df.coalesce(get_shuffle_partitions(vectors_df.sparkSession))
    partial_sums_df = map_batches(coalesced_df, sum_partition, "cell int, value double")
    totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    return totals.sort_by("cell")["value"].to_numpy()


def _iter_blocks(vectors: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield equal-length vectors as matrices of a few megabytes each."""
    if len(vectors):
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        yield from np.array_split(matrix, 1 + matrix.nbytes // _BLOCK_BYTES)
