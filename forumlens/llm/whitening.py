"""Whitening of embeddings: project on the leading components and scale them to variance 1.

The leading eigenvalues of the covariance V are found by spectrum slicing.  V is reduced to a tridiagonal
matrix T with the same eigenvalues.  In the factors T - s = L D L^T the positive entries of D are as
many as the eigenvalues above s, so bisection on that count isolates each leading eigenvalue.
Rayleigh quotient iteration on V then converges to it cubically, and the counts just above and
below the result certify its number.

Spark sums means, covariance and the whitened covariance over all rows; only matrices of the vectors'
dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.storage import stored
from forumlens.session import pickle_package_by_value

COMPONENTS = 8
#: Vectors are turned into whole numbers in these steps, so that sums over any rows are exact.
SCALE, SHIFT = 1024, 100_000
LARGEST_LONG = 2 ** 63 - 1


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the eigenvalues of ``matrix``."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        x = a[k + 1:, k].copy()
        size = np.linalg.norm(x)
        if size == 0 or not x[1:].any():
            continue
        x[0] += np.copysign(size, x[0])
        x /= np.linalg.norm(x)
        a[k + 1:, k:] -= 2 * np.outer(x, x @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ x, x)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, side: np.ndarray, shift: float) -> int:
    """Eigenvalues greater than ``shift``: positive pivots of the L D L^T factors of the shifted matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    above, pivot = 0, 1.0
    for k, entry in enumerate(diagonal):
        pivot = entry - shift - (side[k - 1] ** 2 / pivot if k else 0.0)
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest positive eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues within rounding of 0 are left out.  Equal ones get orthogonal vectors.
    """
    d = len(matrix)
    size = float(np.abs(matrix).sum(1).max()) if d else 0.0
    noise = 8 * d * np.finfo(float).eps * size
    diagonal, side = tridiagonal(matrix)
    values, vectors = [], np.empty((d, 0))
    random = np.random.default_rng(0)
    for k in range(min(most, count_above(diagonal, side, noise))):
        # The k-th eigenvalue (from 0) has at most k above it: halve until it is alone, or one of equals.
        low, high = noise, values[-1] + noise if values else size + noise
        while high - low > noise and not (count_above(diagonal, side, low) == k + 1
                                          and count_above(diagonal, side, high) == k and high - low < 0.01 * high):
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(diagonal, side, middle) > k else (low, middle)
        while True:
            vector, value = random.normal(size=d), (low + high) / 2
            for _ in range(50):
                try:
                    vector = np.linalg.solve(matrix - value * np.eye(d), vector)
                except np.linalg.LinAlgError:  # the value is exact; any slight shift does
                    vector = np.linalg.solve(matrix - (value + noise) * np.eye(d), vector)
                for _ in range(2):
                    vector -= vectors @ (vectors.T @ vector)
                    vector /= np.linalg.norm(vector)
                quotient = float(vector @ matrix @ vector)
                if np.linalg.norm(matrix @ vector - quotient * vector) <= noise:
                    break
                # The first steps stay at the middle, until the quotient lies within the bounds.
                value = quotient if low <= quotient <= high else (low + high) / 2
            if count_above(diagonal, side, quotient + noise) <= k < count_above(diagonal, side, quotient - noise):
                break
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(diagonal, side, middle) > k else (low, middle)
        values.append(quotient)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


@dataclass
class Whitener:
    """What whitening needs: number and sums of the fitted vectors, components, and their share of variance."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray


def whole_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, x): usable vectors in whole steps of 1/1024.

    Rows whose vector is NULL, empty, or holds a NULL or non-finite entry are dropped, and so are vectors
    shorter or longer than most.
    """
    vector = F.col(vector_column)
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + SHIFT)
    rows = table.where(vector.isNotNull() & (F.size(vector) > 0) & ~bad).select(F.col(id_column).alias("id"), x.alias("x"))
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("x") == (sizes["size"] if sizes else 0))


def _sum_entries(parts: DataFrame) -> np.ndarray:
    """Matrices (row, entries) of all tasks, added up row by row."""
    total = parts.select("row", F.posexplode("entries").alias("at", "v")).groupBy("row", "at").agg(F.sum("v").alias("v"))
    found = total.toPandas()
    out = np.zeros((found["row"].max() + 1, found["at"].max() + 1))
    out[found["row"], found["at"]] = found["v"]
    return out


def covariance(rows: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance of an array column with a known mean; every task adds up its rows first."""
    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(mean), len(mean)))
        for frame in frames:
            if len(frame):
                centred = np.stack(frame[column].to_numpy()) - mean
                total += centred.T @ centred
        yield pd.DataFrame({"row": range(len(mean)), "entries": list(total)})

    return _sum_entries(rows.select(column).mapInPandas(products, "row int, entries array<double>")) / n


def fit_whitener(rows: DataFrame, components: int = COMPONENTS) -> Whitener | None:
    """Fit on all ``rows`` of :func:`whole_vectors`; None without any."""
    sums = rows.select(F.posexplode("x").alias("at", "v")).groupBy("at").agg(
        F.sum(F.col("v").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n")).orderBy("at").collect()
    if not sums:
        return None
    n, totals = sums[0]["n"], [int(r["s"]) for r in sums]
    v = covariance(rows, "x", np.array([s / n for s in totals]), n)
    values, vectors = leading_eigenpairs((v + v.T) / 2, components)
    return Whitener(n, totals, values, vectors, values / max(np.trace(v), np.finfo(float).tiny))


def whiten(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Whitened vectors: one row for each usable row of ``table`` and component (from 1).

    Columns: the id, ``component``, ``n`` (vectors fitted), ``deviation`` (squared distance from the mean,
    times n squared, exact; NULL beyond the range of long), ``whitened``, ``explained`` (the component's share of
    the variance) and ``identity_error`` (how far the whitened covariance is from the identity).
    Repeated rows and NULL ids keep their rows.  Components without variance are left out, so equal
    vectors give no rows; neither does an empty table.
    """
    pickle_package_by_value()
    rows = whole_vectors(table, id_column, vector_column)
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"`{id_column}` {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit_whitener(rows, components)
    if model is None or not len(model.values):
        return table.sparkSession.createDataFrame([], schema)
    mean = np.array([s / model.n for s in model.sums])
    projection = model.vectors / np.sqrt(model.values)

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            x = np.stack(frame["x"].to_numpy())
            largest = model.n * float(np.abs(x - mean).max()) + 1
            if largest ** 2 * x.shape[1] < LARGEST_LONG:
                deviation = ((model.n * x - np.array(model.sums)) ** 2).sum(1).tolist()
            else:
                exact = [sum((model.n * int(c) - s) ** 2 for c, s in zip(row, model.sums, strict=True)) for row in x]
                deviation = [e if e <= LARGEST_LONG else None for e in exact]
            yield pd.DataFrame({"id": frame["id"], "deviation": pd.array(deviation, dtype="Int64"),
                                "whitened": list((x - mean) @ projection)})

    done = stored(rows.mapInPandas(project, f"id {id_type}, deviation long, whitened array<double>"))
    means = done.select(F.posexplode("whitened").alias("at", "v")).groupBy("at").agg(F.avg("v").alias("m")).orderBy("at").collect()
    spread = covariance(done, "whitened", np.array([r["m"] for r in means]), model.n)
    error = float(np.abs(spread - np.eye(len(spread))).max())
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    return (done.select(F.col("id").alias(id_column), "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(id_column, (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
