"""Judge URLs by a list of host and path rules held in a cascade of Bloom filters.

A rule is a key such as ``example.com/en/``: it fits a URL whose host is ``example.com`` or a
subdomain of it and whose path starts with ``/en/``. The first filter of a cascade holds the
listed keys, the second those unlisted keys of the corpus that the first lets through by
mistake, the third the listed keys that the second lets through, and so on until a filter
makes no mistake. A key's depth in the cascade then tells exactly whether it is listed, for
every key that occurs in the corpus, without a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from ..session import checkpoint_root
from ..sources.tables import read_table

#: Verdict, and the host and path that it holds for.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
DEFAULT_VERDICT = "allow"

BITS_PER_KEY = 8
PROBES = 4
MAX_KEYS = 50_000_000  # 50 MB for the largest filter; more rules need several lists


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in
    lower case; empty where there is no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidate_keys(host: Column, path: Column, path_lengths: list[int], most_labels: int) -> Column:
    """Every key that could fit a URL: its host and parent domains of at most ``most_labels``
    labels, each with the beginnings of its path that are as long as some rule's path."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - most_labels + 1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*[F.when(F.length(path) >= n, F.left(path, F.lit(n))) for n in path_lengths])
    return F.array_compact(F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p)))))


def bit_places(key: Column, level: int, bits: int) -> list[Column]:
    """The bits of a key in the filter at a level."""
    return [F.pmod(F.xxhash64(key, F.lit(level * PROBES + k)), F.lit(bits)) for k in range(PROBES)]


def build_filter(keys: DataFrame, level: int, bits: int) -> list[int]:
    """The filter's bits as 64-bit words, put together from the set bits of all keys."""
    place = keys.select(F.explode(F.array(*bit_places(F.col("key"), level, bits))).alias("at"))
    words = place.groupBy(F.floor(F.col("at") / 64).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % 64).cast("int"))).alias("bits"))
    found = {r["word"]: r["bits"] for r in words.collect()}
    return [found.get(w, 0) for w in range(-(-bits // 64))]


class Cascade:
    """Filters by level; each with its number of bits and its words."""

    def __init__(self):
        self.filters: list[tuple[int, list[int]]] = []

    def contains(self, key: Column, level: int) -> Column:
        """Whether the filter at a level lets a key through."""
        bits, words = self.filters[level]
        # The words reach the plan as one packed text constant, not as an expression each.
        packed = F.from_json(F.lit("[" + ",".join(map(str, words)) + "]"), "array<bigint>")
        return reduce(lambda a, b: a & b, [
            F.call_function("shiftright", F.get(packed, F.floor(at / 64).cast("int")), (at % 64).cast("int")).bitwiseAND(1) == 1
            for at in bit_places(key, level, bits)])

    def lists(self, key: Column) -> Column:
        """Whether a key of the corpus is listed: it is if it gets past an odd number of
        filters before one stops it."""
        answer = F.lit(len(self.filters) % 2 == 1)
        for level in reversed(range(len(self.filters))):
            answer = F.when(self.contains(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Fit a cascade to the listed keys among all keys of the corpus (both in column ``key``).

    Only keys that the last filter got wrong go on to the next level, so each level is a small
    part of the one before. Each level has hashes of its own, so mistakes do not last; should some
    still be left after 60 levels, that is an error, as answers would not be exact.
    """
    checkpoint_root(listed.sparkSession)
    cascade = Cascade()
    inside, outside = listed.select("key").distinct(), universe
    while (count := inside.count()) and len(cascade.filters) < 60:
        if count > MAX_KEYS:
            raise ValueError(f"more than {MAX_KEYS} keys on one level")
        level, bits = len(cascade.filters), 64 * -(-count * BITS_PER_KEY // 64)
        cascade.filters.append((bits, build_filter(inside, level, bits)))
        wrong = outside.where(cascade.contains(F.col("key"), level)).checkpoint()
        inside, outside = wrong, inside
    if count:
        raise RuntimeError(f"the cascade still mistakes {count} keys after {len(cascade.filters)} levels")
    return cascade


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has ``key`` and ``verdict`` (allow or block). Of the rules that fit, the longest
    decides; where none does, ``rule`` is null and the URL is allowed. A null URL, or one
    without ``://``, has an empty host and path. Columns of ``pages`` with these names give way.
    """
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    lengths = [r[0] for r in rules.select(F.length("key") - F.instr("key", "/") + 1).distinct().collect()]
    labels = rules.select(F.max(F.size(F.split(F.substring_index("key", "/", 1), r"\.")))).first()[0]
    split = pages.select(*kept, url_host(F.col(f"`{url}`")).alias("host"), url_path(F.col(f"`{url}`")).alias("path"))
    keys = candidate_keys(F.col("host"), F.col("path"), sorted(lengths), labels) if lengths else F.array().cast("array<string>")
    blocked, allowed = rules.where("verdict = 'block'"), rules.where("verdict = 'allow'")
    checkpoint_root(pages.sparkSession)
    universe = split.select(F.explode(keys).alias("key")).unionByName(rules.select("key")).distinct().checkpoint()
    cascades = {}
    for verdict, own in (("block", blocked), ("allow", allowed)):
        others = universe.join(own.select("key"), "key", "left_anti")
        cascades[verdict] = build_cascade(own, others)
    fits = F.transform(keys, lambda k: F.struct(F.length(k).alias("length"), k.alias("key"), F.when(
        cascades["block"].lists(k), "block").when(cascades["allow"].lists(k), "allow").alias("verdict")))
    best = F.array_max(F.filter(fits, lambda f: f["verdict"].isNotNull()))
    return (split.withColumn("_best", best).withColumn("rule", F.col("_best.key"))
            .withColumn("verdict", F.coalesce("_best.verdict", F.lit(DEFAULT_VERDICT))).drop("_best"))


def judge_pages(spark, folder: str) -> DataFrame:
    """The rule that fits each page's URL, and whether the page is allowed."""
    rules = spark.createDataFrame(RULES, "verdict string, key string")
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")
