"""Broadcast only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Largest join side that may be broadcast to every executor, in rows and in bytes (as
# measured by the rows' JSON text, which is at least their in-memory size for text).
# Override per session with ``vulnscope.broadcast.maxRows`` and ``vulnscope.broadcast.maxBytes``.
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000
DEFAULT_BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def _setting(df: DataFrame, name: str, default: int) -> int:
    value = df.sparkSession.conf.get(name, None)
    return int(value) if value else default


def broadcast_max_rows(df: DataFrame) -> int:
    return _setting(df, "vulnscope.broadcast.maxRows", DEFAULT_BROADCAST_MAX_ROWS)


def fits_broadcast(df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes of row text. One small
    aggregate job over the (small, fixed-size) inputs of ``df`` measures both."""
    row_limit = broadcast_max_rows(df) if max_rows is None else max_rows
    byte_limit = _setting(df, "vulnscope.broadcast.maxBytes", DEFAULT_BROADCAST_MAX_BYTES) \
        if max_bytes is None else max_bytes
    size = df.agg(F.count("*").alias("rows"),
                  F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))).alias("bytes")).first()
    return size["rows"] <= row_limit and (size["bytes"] or 0) <= byte_limit


def bounded_broadcast(df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it fits (see ``fits_broadcast``).

    Above either limit the side is left unmarked, so Spark plans a shuffle join instead and
    adaptive execution splits skewed keys.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df
