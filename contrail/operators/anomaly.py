"""Unusual windows: what the principal components of training windows can't rebuild."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of the training windows' variance that the components hold at least.
VARIANCE = 0.95
#: Less variance than this is rounding.
NO_VARIANCE = 1e-10


@dataclass
class Model:
    """The mean of the training windows' values and, as rows, their leading components."""

    mean: np.ndarray
    components: np.ndarray


def _vectors(windows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` and ``x``, all values of a window in a row; missing ones count as 0."""
    value = lambda v: F.coalesce(F.nanvl(v.cast("double"), F.lit(0.0)), F.lit(0.0))
    return windows.select(*columns, F.transform(F.flatten("window"), value).alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the products of any two values, and of each value with 1."""
    total = None
    for batch in batches:
        if len(batch):
            x = np.column_stack([np.ones(len(batch)), _matrix(batch)])
            total = x.T @ x if total is None else total + x.T @ x
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])


def fit_components(windows: DataFrame, variance: float = VARIANCE) -> Model | None:
    """The model of scaled ``windows``; None without windows.  Each task reduces its
    windows to one matrix of the values' products, whose cells Spark then sums up."""
    cells = _vectors(windows, []).mapInArrow(_products, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    rows = cells.collect()  # one for each pair of values in a window
    if not rows:
        return None
    total = np.zeros(len(rows))
    total[[r["cell"] for r in rows]] = [r["total"] for r in rows]
    total = total.reshape(int(len(rows) ** 0.5), -1) / total[0]
    mean = total[0, 1:]
    held, components = np.linalg.eigh(total[1:, 1:] - np.outer(mean, mean))
    held, components = np.maximum(held[::-1], 0), components.T[::-1]
    if held.sum() <= NO_VARIANCE:
        return Model(mean, components[:0])
    return Model(mean, components[: int(np.searchsorted(held.cumsum(), variance * held.sum())) + 1])


def score_windows(windows: DataFrame, model: Model | None, columns: Sequence[str]) -> DataFrame:
    """``columns`` and ``score``: how far each scaled window is from what the model can
    rebuild, to 6 decimals; NULL without a model."""
    if model is None:
        return windows.select(*columns, F.lit(None).cast("double").alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = _matrix(batch) - model.mean if len(batch) else np.empty((0, len(model.mean)))
            off = off - off @ model.components.T @ model.components
            scores = pa.array(np.round(np.sqrt((off * off).sum(1)), 6))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), scores], [*columns, "score"])

    vectors = _vectors(windows, columns)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema.fields if f.name != "x")
    return vectors.mapInArrow(run, f"{kinds}, score double")
