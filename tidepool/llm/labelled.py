"""A bounded sample of labelled documents to learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: str, parts: int) -> Column:
    """Which of ``parts`` parts a document falls in, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, most: int) -> DataFrame:
    """doc_id, text and label of about ``most`` labelled documents at the most.

    Rows are chosen by a hash of their id, so the same tables always give the
    same sample. Labels that are null or where ``learn`` does not hold stay
    out. The sample's bound is what allows its ids to be sent to all executors.
    """
    known = labels.where(learn & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    n = known.count()
    share = min(1.0, most / n) if n else 1.0
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising curve that lies nearest to the 0 and 1 in ``y`` over ``x``.

    Equal ``x`` count as one; neighbours that fall are pooled. Each value is
    drawn to the mean by one made-up case, so few cases never give certainty.
    """
    places, inverse, weights = np.unique(x, return_inverse=True, return_counts=True)
    means = np.bincount(inverse, weights=y) / weights
    pools: list[list[float]] = []
    for pool in zip(places.tolist(), means.tolist(), weights.astype(float).tolist()):
        pools.append(list(pool))
        while len(pools) > 1 and pools[-2][1] >= pools[-1][1]:
            b, a = pools.pop(), pools.pop()
            n = a[2] + b[2]
            pools.append([(a[0] * a[2] + b[0] * b[2]) / n, (a[1] * a[2] + b[1] * b[2]) / n, n])
    steps, values, weight = map(np.array, zip(*pools))
    return steps, np.maximum.accumulate((values * weight + float(np.mean(y))) / (weight + 1))
