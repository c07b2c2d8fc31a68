"""Whitening of embeddings with distributed block matrices.

Every component of a vector is first rounded to a whole number, so that counts
and sums over all vectors are exact. The centred vectors form a block matrix of
which each task holds some blocks; its product with its own transpose is the
scatter matrix, as wide as a vector, whose eigenvectors are found on the driver. A second product
projects all vectors on them.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.operators.keys import assign_surrogate_keys
from thali.session import cut_lineage

#: Components are counted in steps of 1 / SCALE and moved by SHIFT to be positive.
SCALE, SHIFT = 64, 1_000_000
#: Components from here on count as infinite.
LARGEST = 1e9
#: Numbers in a block, columns of a block at most, and blocks that a task multiplies.
BLOCK_NUMBERS, BLOCK_COLUMNS, TASK_BLOCKS = 1 << 18, 1024, 8
#: Components with less of the total variance than this have none but for rounding.
NO_VARIANCE = 1e-12


def block_matrix(rows: DataFrame, count: int, width: int) -> BlockMatrix:
    """Rows (``index`` from 0, ``values`` array of double) as blocks."""
    columns = min(width, BLOCK_COLUMNS)
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("values").alias("vector")), "vector")
    return IndexedRowMatrix(vectors, count, width).toBlockMatrix(max(columns, BLOCK_NUMBERS // columns), columns)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times the matrix: as wide as a row, so small enough for the driver.

    Both factors are cut along the rows and the parts' products added, so that
    no task gets all blocks.
    """
    parts = math.ceil(matrix.numRows() / matrix.rowsPerBlock / TASK_BLOCKS)
    left, right = matrix.transpose()._java_matrix_wrapper, matrix._java_matrix_wrapper
    product = left.call("multiply", right._java_model, parts)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def project(matrix: BlockMatrix, weights: np.ndarray) -> DataFrame:
    """(``index``, ``values``): every row of ``matrix`` times ``weights``."""
    step = matrix.colsPerBlock
    blocks = [((k, 0), Matrices.dense(*part.shape, part.ravel(order="F"))) for k in range(math.ceil(len(weights) / step)) for part in [weights[k * step : (k + 1) * step]]]
    projected = matrix.multiply(BlockMatrix(matrix._java_matrix_wrapper._sc.parallelize(blocks, 1), step, weights.shape[1]))
    rows = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return rows.toDF("index", "vector").select("index", vector_to_array("vector").alias("values"))


def whiten_width(rows: DataFrame, width: int, components: int) -> DataFrame | None:
    """``whiten`` for rows (``id``, ``x`` array of long) of one width; None if they don't vary."""
    sums = {r["at"]: (r["n"], r["s"]) for r in rows.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.count("x").alias("n"), F.sum("x").alias("s")).collect()}  # a row for each component
    n = sums[0][0]
    apart = F.zip_with("x", F.array(*[F.lit(sums[i][1]) for i in range(width)]), lambda x, s: F.lit(n) * x - s)
    keyed = assign_surrogate_keys(rows, ["id", "x"], "key").select((F.col("key") - 1).alias("index"), "id", apart.alias("apart"))
    exact = lambda c: c.cast("decimal(19,0)")
    centred = cut_lineage(keyed.select(
        "index", "id", F.transform("apart", lambda a: a / F.lit(float(n))).alias("values"),
        F.aggregate("apart", F.lit(0).cast("decimal(38,0)"), lambda total, a: (total + exact(a) * exact(a)).cast("decimal(38,0)")).alias("deviation"),
    ))
    matrix = block_matrix(centred, n, width)
    variances, directions = np.linalg.eigh(scatter(matrix) / n)
    total = variances.sum()
    kept = [i for i in np.argsort(-variances, kind="stable")[:components] if variances[i] > NO_VARIANCE * total]
    if not kept:
        return None
    whitened = cut_lineage(project(matrix, directions[:, kept] / np.sqrt(variances[kept])))
    error = np.abs(scatter(block_matrix(whitened, n, len(kept))) / n - np.eye(len(kept))).max()
    explained = F.array(*[F.lit(float(variances[i] / total)) for i in kept])
    return centred.drop("values").join(whitened, "index").select(
        "id", "deviation", F.posexplode("values").alias("at", "whitened"), explained.alias("explained")
    ).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get("explained", F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """A row for each vector and each of the ``components`` directions in which the vectors vary most.

    ``component`` counts from 1, ``n`` is the number of vectors, ``deviation``
    the vector's squared distance from the mean times ``n`` squared, in steps of
    1 / SCALE and exact, ``whitened`` its value in this direction with mean 0 and variance 1,
    ``explained`` the direction's share of the variance and ``identity_error``
    how far the covariance of all whitened values is from the identity matrix.

    Vectors that are NULL, empty or hold NULL or non-finite components, or such of 1e9 and more, are left
    out. Vectors of different width are whitened apart. Repeated rows count and
    return as often as they occur. Directions without variance have no rows, so
    an empty table, a single vector and equal vectors give none.
    """
    v = F.col(vector_col).cast("array<double>")
    whole = F.transform(v, lambda c: F.when(F.abs(c) < LARGEST, F.floor(c * SCALE) + SHIFT))
    rows = vectors.select(F.col(id_col).alias("id"), whole.alias("x")).where(F.forall("x", lambda x: x.isNotNull()))
    widths = sorted(r[0] for r in rows.select(F.size("x")).distinct().collect() if r[0])
    parts = [p for w in widths if (p := whiten_width(rows.where(F.size("x") == w), w, components)) is not None]
    if not parts:
        kinds = {"component": "int", "n": "long", "deviation": "decimal(38,0)", "whitened": "double", "explained": "double", "identity_error": "double"}
        parts = [vectors.where(F.lit(False)).select(F.col(id_col).alias("id"), *[F.lit(None).cast(k).alias(c) for c, k in kinds.items()])]
    return reduce(DataFrame.union, parts).withColumnRenamed("id", id_col)
