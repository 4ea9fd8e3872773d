"""Aggregate hashed feature counts over a corpus for a small number of document classes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.batches import ship_library, iter_slices


def count_buckets(
    df: DataFrame,
    shape: tuple[int, int],
    count_features: Callable[[pa.Array], np.ndarray],
) -> np.ndarray:
    """Sum `count_features` over all texts into a class-by-bucket matrix.

    `df` must have non-null `label` (class index) and `text` columns. Each task pre-aggregates its
    partition, so both its shuffle output and the collected result are bounded by `shape`,
    regardless of class size.
    """
    ship_library(df.sparkSession)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            labels = batch["label"].to_numpy()
            for label in np.unique(labels):
                class_texts = batch["text"].filter(labels == label)
                for row_slice in iter_slices(class_texts):
                    counts[label] += count_features(class_texts[row_slice])
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "n": counts.ravel()[nonzero_indices]}
        )

    cell_counts = (
        df.mapInArrow(aggregate_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.put(cell_counts["cell"].to_numpy(), cell_counts["n"].to_numpy())
    return totals
