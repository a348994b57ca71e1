"""Property tests: segment keys order versions like integer tuples without trailing zeros."""

from hypothesis import given, settings, strategies as st

from vulnscope.functions.versions import segment_key

versions = st.lists(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=5)


def canonical(parts):
    parts = list(parts)
    while len(parts) > 1 and parts[-1] == 0:
        parts.pop()
    return tuple(parts)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(versions, st.sampled_from(["", "v", " "]), st.sampled_from(["", " ", ".0"])),
                min_size=2, max_size=30))
def test_segment_order_is_integer_tuple_order(spark, cases):
    texts = [prefix + ".".join(str(p) for p in parts) + suffix for parts, prefix, suffix in cases]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    keys = [tuple(r[0]) for r in df.select(segment_key("v")).collect()]
    expected = [canonical(parts) for parts, _, _ in cases]
    assert keys == expected
    assert sorted(range(len(keys)), key=lambda i: keys[i]) == sorted(range(len(expected)), key=lambda i: expected[i])
