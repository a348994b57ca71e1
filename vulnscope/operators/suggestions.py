"""Suggest catalogue products for installed titles that no alias maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.keys import product_key, title_key
from .ranges import flatten_ranges
from .sizing import bounded_broadcast

# A word: a run of letters and decimal digits of any script.
WORD_PATTERN = r"([\p{L}\p{Nd}]+)"


def _with_words(texts: DataFrame, key: str) -> DataFrame:
    """Texts that have words, with the set of them."""
    words = F.array_distinct(F.regexp_extract_all(key, F.lit(WORD_PATTERN), F.lit(1)))
    return texts.withColumn("words", words).where(F.size("words") > 0)


def _telling_words(texts: DataFrame, key: str, frequencies: DataFrame, min_similarity: float) -> DataFrame:
    """One row per text and word that a similar text must share at least one of.

    Two word sets with the wanted similarity share at least that part of either set. So, with
    words in one fixed order, they share one of the first few, and rare words come first."""
    each = texts.select(key, F.size("words").alias("n"), F.explode("words").alias("word")).join(frequencies, "word", "left")
    ordered = each.groupBy(key, "n").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("frequency", F.lit(0)).alias("frequency"), "word"))).alias("ordered"))
    needed = F.greatest(F.ceil(F.col("n") * min_similarity - 1e-9), F.lit(1))
    return ordered.select(key, F.explode(F.slice("ordered", F.lit(1), (F.col("n") - needed + 1).cast("int"))["word"]).alias("word"))


def alias_suggestions(inventory: DataFrame, mapping: DataFrame, catalog: DataFrame,
                      min_similarity: float = 0.5) -> DataFrame:
    """Pairs of an unmapped title key and a catalogue product key whose word sets have a Jaccard
    similarity of at least ``min_similarity`` (above 0), with the title's number of installs.

    The inventory is reduced to its distinct titles first; pairs are found by shared rare words.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    mapped = (mapping.select(title_key("jamf_app_title").alias("title_key"))
              .where(F.col("title_key").isNotNull()).distinct())
    installs = inventory.groupBy(title_key("Application_Title").alias("title_key")).agg(F.count("*").alias("install_count"))
    titles = _with_words(installs.join(mapped, "title_key", "left_anti"), "title_key")
    products = _with_words(flatten_ranges(catalog).select(product_key("product").alias("product_key"))
                           .where(F.col("product_key").isNotNull()).distinct(), "product_key")
    frequencies = bounded_broadcast(products.select(F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("frequency")))
    pairs = (_telling_words(titles, "title_key", frequencies, min_similarity)
             .join(_telling_words(products, "product_key", frequencies, min_similarity), "word")
             .select("title_key", "product_key").distinct())
    compared = (pairs.join(titles, "title_key")
                .join(products.withColumnRenamed("words", "product_words"), "product_key"))
    similarity = F.size(F.array_intersect("words", "product_words")) / F.size(F.array_union("words", "product_words"))
    return (compared.select("title_key", "product_key", similarity.alias("similarity"), "install_count")
            .where(F.col("similarity") >= min_similarity))
