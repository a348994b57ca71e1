import datetime
import math

from .conftest import duck_for


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "asDict"):
        return tuple((k, _norm(v)) for k, v in value.asDict(recursive=False).items())
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def assert_matches_sql(df, sql, folder):
    """The DataFrame holds the same rows (any order) as the reference SQL over ``folder``."""
    got = rows(df.collect())
    expected = rows(duck_for(folder).execute(sql).fetchall())
    assert len(got) == len(expected), (len(got), len(expected))
    if got != expected:
        only_got = [r for r in got if r not in set(expected)][:5]
        only_exp = [r for r in expected if r not in set(got)][:5]
        raise AssertionError(f"rows differ; only in Spark: {only_got}; only in SQL: {only_exp}")
