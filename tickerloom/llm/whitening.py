"""PCA whitening: project embeddings onto their leading components and scale to unit variance.

The first pass computes the mean. The second accumulates outer products of the centred vectors,
which avoids precision loss from a large common offset. Each task pre-aggregates its partition, so
only partial sums are shuffled. `feast` then computes the leading eigenvectors of the covariance
matrix, whose size depends only on the embedding dimension.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tickerloom.llm.feast import leading_eigenpairs
from tickerloom.llm.vectors import to_list_array, to_matrix, is_finite

# Maximum embedding dimension. Each task holds a square matrix, which takes 128 MiB at this size.
MAX_WIDTH = 4096


@dataclass(frozen=True)
class MeanVector:
    """The mean of `n` vectors, stored as element-wise `sums`, which are exact for integers."""

    n: int
    sums: tuple[int | float, ...]

    def covers(self) -> Column:
        """Return whether `embedding` can be centred: it is finite and has the mean's dimension."""
        return is_finite() & (F.size("embedding") == len(self.sums)) & F.lit(self.n > 0)

    def subtract_from(self, embeddings: pa.Array) -> np.ndarray:
        """Return the centred embeddings as matrix rows.

        The integer part of the mean is subtracted first because that step is exact.
        """
        int_parts = [round(total / self.n) for total in self.sums]
        frac_parts = [
            (total - int_part * self.n) / self.n
            for total, int_part in zip(self.sums, int_parts)
        ]
        return (
            to_matrix(embeddings, len(self.sums))
            - np.array(int_parts, float)
            - np.array(frac_parts)
        )

    def deviation(self) -> Column:
        """Return n^2 times the exact squared distance of an integer `embedding` from the mean.

        With mean = q + r / n and y = x - q, this is n^2 * sum(y^2) - 2n * sum(y * r) + sum(r^2).
        """
        divmods = [divmod(total, self.n) for total in self.sums]
        quotients, remainders = (
            F.lit([pair[i] for pair in divmods]).cast("array<long>") for i in range(2)
        )

        def dot(left: Column, right: Column) -> Column:
            products = F.zip_with(left, right, lambda x, y: x * y)
            total = F.aggregate(products, F.lit(0).cast("long"), lambda acc, x: acc + x)
            return total.cast("decimal(38,0)")

        shifted = F.zip_with("embedding", quotients, lambda x, quotient: x - quotient)
        constant = F.expr(f"{sum(remainder**2 for _, remainder in divmods)}BD")
        return (
            dot(shifted, shifted) * self.n - dot(shifted, remainders) * 2
        ) * self.n + constant


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model. `components` holds unit column vectors, by descending variance."""

    centre: MeanVector
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return (self.variances / self.total_variance).tolist()

    def whitened(self) -> Column:
        """Return the whitened coordinates of `embedding`, or null if it cannot be centred."""

        @F.arrow_udf("array<double>")
        def whiten(embeddings: pa.Array) -> pa.Array:
            is_valid = embeddings.is_valid().to_numpy(zero_copy_only=False)
            coordinates = to_list_array(self._project(embeddings.drop_null()))
            return coordinates.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

        return whiten(
            F.when(self.centre.covers(), F.col("embedding").cast("array<double>"))
        )

    def identity_error(self, vectors: DataFrame) -> float:
        """Return the max absolute difference between the whitened covariance and the identity."""
        n_components = len(self.variances)
        covariance = _compute_covariance(
            vectors.filter(self.centre.covers()), self._project, n_components
        )
        return float(np.abs(covariance - np.eye(n_components)).max(initial=0))

    def _project(self, embeddings: pa.Array) -> np.ndarray:
        return (
            self.centre.subtract_from(embeddings)
            @ self.components
            / np.sqrt(self.variances)
        )


def fit(vectors: DataFrame, n_components: int = 8) -> Whitening:
    """Fit a whitening model to the `embedding` column, using the population covariance.

    Vectors that are null, empty or contain a null or non-finite element are ignored. So are those
    whose dimension differs from the most common one, with ties going to the largest dimension.
    Duplicate rows all count. Zero-variance directions cannot be whitened, so rank-deficient input
    can yield fewer components, and an empty table or identical vectors yield none. Components with
    equal variance form an arbitrary orthonormal basis of their eigenspace.
    """
    mean = _compute_mean_vector(vectors)
    dim = len(mean.sums)
    if dim > MAX_WIDTH:
        raise ValueError(
            f"vectors of {dim} entries are too wide for a dense covariance"
        )
    covariance = _compute_covariance(
        vectors.filter(mean.covers()), mean.subtract_from, dim
    )
    variances, components = leading_eigenpairs(covariance, n_components)
    has_variance = variances > dim * np.finfo(float).eps * np.trace(covariance)
    return Whitening(
        mean,
        components[:, has_variance],
        variances[has_variance],
        float(np.trace(covariance)),
    )


def build_whitening_report(vectors: DataFrame, n_components: int = 8) -> DataFrame:
    """Fit a model to integer `vectors` and return one row per valid vector and `component`.

    Each row has the `vec_id`, its `whitened` coordinate, `n`, the component's `explained` variance
    ratio and the model's `identity_error`. `exact_deviation` comes from `MeanVector.deviation`.
    `deviation` is the same value as a long, or null if it overflows 64 bits, as it can with
    millions of vectors.
    """
    model = fit(vectors, n_components)
    whitened_df = vectors.filter(
        model.centre.covers() & F.lit(len(model.variances) > 0)
    ).select(
        "vec_id",
        model.centre.deviation().alias("exact_deviation"),
        model.whitened().alias("all"),
    )
    # posexplode_outer stops Spark from running the UDF a second time to check for empty arrays.
    return whitened_df.selectExpr(
        "*", "posexplode_outer(all) as (place, whitened)"
    ).select(
        "vec_id",
        F.expr("place + 1 as component"),
        F.lit(model.centre.n).cast("long").alias("n"),
        F.expr("try_cast(exact_deviation as long) as deviation"),
        "whitened",
        F.lit(model.explained).cast("array<double>")[F.col("place")].alias("explained"),
        F.lit(model.identity_error(vectors)).alias("identity_error"),
        "exact_deviation",
    )


def _compute_mean_vector(vectors: DataFrame) -> MeanVector:
    is_integral = isinstance(
        vectors.schema["embedding"].dataType.elementType, IntegralType
    )
    total = F.sum(F.col("entry").cast("long" if is_integral else "double"))
    largest_group = (
        vectors.filter(is_finite())
        .selectExpr(
            "size(embedding) as width", "posexplode(embedding) as (place, entry)"
        )
        .groupBy("width", "place")
        .agg(F.expr("count(*) as n"), total.alias("total"))
        .groupBy("n", "width")
        .agg(F.expr("sort_array(collect_list(struct(place, total))).total as sums"))
        .orderBy(F.desc("n"), F.desc("width"))
        .first()
    )
    return (
        MeanVector(largest_group.n, tuple(largest_group.sums))
        if largest_group
        else MeanVector(0, ())
    )


def _compute_covariance(
    vectors: DataFrame, transform: Callable[[pa.Array], np.ndarray], dim: int
) -> np.ndarray:
    """Compute the covariance of the vectors after `transform`, which should centre them near 0."""

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            # Prepend a column of ones so the same product also yields the count and the sums.
            rows = np.column_stack([np.ones(len(batch)), transform(batch["embedding"])])
            gram += rows.T @ rows
        flat_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch(
            {"cell": flat_indices, "part": gram.ravel()[flat_indices]}
        )

    partial_sums = vectors.selectExpr("cast(embedding as array<double>)").mapInArrow(
        sum_outer_products, "cell long, part double"
    )
    totals = partial_sums.groupBy("cell").agg(F.expr("sum(part) as total")).toArrow()
    gram = np.zeros((dim + 1, dim + 1))
    gram.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    if not np.isfinite(gram).all():
        raise OverflowError("the entries are too large to square in double precision")
    moments = (gram + np.triu(gram, 1).T) / max(gram[0, 0], 1)
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
