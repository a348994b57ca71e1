"""Buckets of 64-bit codes: equal ranges, so sorted codes fall into them in order."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame


def bucket_count(df: DataFrame) -> int:
    """A power of two, at least twice the partitions of ``df``: buckets then hold about as
    much as a task reads, whatever the size of the input."""
    return max(64, 1 << (2 * df.rdd.getNumPartitions() - 1).bit_length())


def bucket_edges(buckets: int) -> np.ndarray:
    """The first code of every bucket but the first."""
    return np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)


def bucket_cuts(codes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket starts in sorted codes, and the end."""
    return np.concatenate([[0], np.searchsorted(codes, bucket_edges(buckets)), [len(codes)]])
