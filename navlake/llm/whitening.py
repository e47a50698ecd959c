"""Whitening of embeddings: uncorrelated components of equal spread.

Entries are taken in steps of a 64th.  Sums of these whole numbers are exact, and entries
are centred before they are multiplied, so a large common offset costs no precision.
Tasks add up products for their vectors; only one matrix with a side of one vector's length reaches the driver,
where ``spectrum`` finds its leading eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navlake.llm.spectrum import leading_eigenpairs

#: Steps in one unit of an entry, and the level of an entry of 0.
STEPS, ZERO = 64, 1_000_000
#: Entries count as no larger than this, which keeps sums of levels exact.
_LARGEST = float(1 << 30)


@dataclass(frozen=True)
class Whitening:
    """``sums`` of the levels of ``n`` vectors, eigenvalues and eigenvectors (rows) of their covariance and its trace."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def centred(self, levels: np.ndarray) -> np.ndarray:
        """Levels less their mean, whose whole part goes first."""
        whole = self.sums // self.n
        return (levels - whole) - (self.sums - whole * self.n) / self.n

    def whitened(self, levels: np.ndarray) -> np.ndarray:
        return self.centred(levels) @ self.vectors.T / np.sqrt(self.values)

    def deviations(self, levels: np.ndarray) -> list[int | None]:
        """Squared distance of each vector from the mean, times n squared: exact, or None beyond a long."""
        apart = np.abs(levels - self.sums // self.n).max(initial=0) + 1
        exact = levels if int(apart) ** 2 * self.n**2 * levels.shape[1] < 1 << 63 else levels.astype(object)
        found = ((exact * self.n - self.sums) ** 2).sum(axis=1)
        return [int(x) if x < 1 << 63 else None for x in found]


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, levels) of the rows whose ``embedding`` has an entry and only finite ones."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    entry = lambda x: F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), x.cast("double")))
    levels = F.transform("embedding", lambda x: F.floor(entry(x) * STEPS).cast("long") + ZERO)
    usable = embeddings.where(F.forall("embedding", lambda x: F.coalesce(finite(x), F.lit(False))) & (F.size("embedding") > 0))
    return usable.select("vec_id", levels.alias("levels"))


def learn_whitening(embeddings: DataFrame, components: int = 32) -> Whitening | None:
    """Learn up to ``components`` components from all usable vectors of ``embeddings`` (vec_id, embedding).

    Vectors of another length than most are left out; None without any vector.
    Directions in which the vectors don't differ are no components.
    """
    vectors = usable_vectors(embeddings)
    sums = vectors.select("levels").mapInArrow(_sum_task, "length int, n long, sums array<long>")
    added = sums.select("length", "n", F.posexplode("sums").alias("at", "part")).groupBy("length", "at")
    totals = added.agg(F.sum("n").alias("n"), F.sum("part").alias("total")).toPandas()
    if totals.empty:
        return None
    totals = totals.sort_values(["n", "length", "at"], ascending=[False, True, True])
    first = totals.iloc[0]
    own = totals[totals["length"] == first["length"]]
    flat = Whitening(int(first["n"]), own["total"].to_numpy(np.int64), np.zeros(0), np.zeros((0, len(own))), 0.0)
    covariance = _covariance(vectors, flat, flat.centred)
    values, axes = leading_eigenpairs(covariance, components)
    return Whitening(flat.n, flat.sums, values, axes, float(np.trace(covariance)))


def whitened_vectors(embeddings: DataFrame, model: Whitening | None) -> DataFrame:
    """(vec_id, deviation, whitened) for every usable vector of ``embeddings`` that has the model's length.

    ``whitened`` has an entry for each component.  Repeated rows and null ids stay.
    """
    kind = embeddings.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels, rows = _matrix(batch, model)
            whitened = model.whitened(levels)
            ends = np.arange(len(whitened) + 1, dtype=np.int32) * whitened.shape[1]
            values = pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel()))
            columns = [batch.column("vec_id").filter(rows), pa.array(model.deviations(levels), pa.int64()), values]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])

    vectors = usable_vectors(embeddings)
    return (vectors if model else vectors.limit(0)).mapInArrow(run, f"vec_id {kind}, deviation long, whitened array<double>")


def identity_error(embeddings: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity, measured over all of them."""
    covariance = _covariance(usable_vectors(embeddings), model, model.whitened)
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def whitened_components(embeddings: DataFrame, components: int = 32) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for every usable vector and component.

    ``explained`` is the component's part of the total variance; components count from 1.
    """
    model = learn_whitening(embeddings, components)
    explained = [float(v / model.trace) for v in model.values] if model else []
    error = identity_error(embeddings, model) if model else None
    rows = whitened_vectors(embeddings, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    parts: Column = F.array(*map(F.lit, explained)) if explained else F.array().cast("array<double>")
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(parts, F.col("at")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def _matrix(batch: pa.RecordBatch, model: Whitening) -> tuple[np.ndarray, pa.Array]:
    """The levels of the vectors that have the model's length, and which rows these are."""
    levels = batch.column("levels")
    rows = pa.array(np.diff(levels.offsets.to_numpy()) == len(model.sums))
    return levels.filter(rows).flatten().to_numpy().reshape(-1, len(model.sums)), rows


def _sum_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and sums of the vectors of each length."""
    sums: dict[int, list] = {}
    for batch in batches:
        lengths = np.diff(batch.column("levels").offsets.to_numpy())
        for length in np.unique(lengths):
            levels = batch.column("levels").filter(pa.array(lengths == length)).flatten().to_numpy().reshape(-1, length)
            before = sums.get(int(length), [0, 0])
            sums[int(length)] = [before[0] + len(levels), before[1] + levels.sum(axis=0)]
    columns = [pa.array(list(sums), pa.int32()), pa.array([n for n, _ in sums.values()], pa.int64())]
    yield pa.RecordBatch.from_arrays([*columns, pa.array([s for _, s in sums.values()], pa.list_(pa.int64()))], ["length", "n", "sums"])


def _covariance(vectors: DataFrame, model: Whitening, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of ``values`` of the vectors, which are centred already."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | float = 0.0
        for batch in batches:
            part = values(_matrix(batch, model)[0])
            total = total + part.T @ part
        if np.ndim(total):
            rows = pa.array(np.arange(len(total), dtype=np.int32))
            yield pa.RecordBatch.from_arrays([rows, pa.array(list(total), pa.list_(pa.float64()))], ["row", "products"])

    cells = vectors.select("levels").mapInArrow(products, "row int, products array<double>")
    sums = cells.select("row", F.posexplode("products").alias("at", "part")).groupBy("row", "at").agg(F.sum("part").alias("total")).toPandas()
    side = 0 if sums.empty else int(sums["row"].max()) + 1
    out = np.zeros((side, side))
    out[sums["row"], sums["at"]] = sums["total"] / model.n
    return (out + out.T) / 2
