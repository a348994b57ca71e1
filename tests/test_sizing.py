"""The broadcast size check."""

from pyspark.sql import functions as F

from vulnscope.operators.sizing import bounded_broadcast


def is_broadcast_hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_broadcast_only_within_row_and_byte_limits(spark):
    small = spark.createDataFrame([(i, "x" * 10) for i in range(10)], "k int, text string")
    assert is_broadcast_hinted(bounded_broadcast(small, max_rows=10, max_bytes=10_000))
    assert not is_broadcast_hinted(bounded_broadcast(small, max_rows=9, max_bytes=10_000))
    wide = spark.createDataFrame([(1, "y" * 5_000)], "k int, text string")
    assert not is_broadcast_hinted(bounded_broadcast(wide, max_rows=10, max_bytes=1_000))
    empty = small.where(F.lit(False))
    assert is_broadcast_hinted(bounded_broadcast(empty, max_rows=0, max_bytes=0))
