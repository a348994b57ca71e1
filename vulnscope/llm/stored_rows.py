"""Stable identities for the rows of a document table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, functions as F

from ..session import work_folder


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Each row as ``doc`` (a struct of all its columns, so that no name can clash) with
    ``file`` and ``row``: where it is stored. The pair is unique, also among repeated rows,
    and sorts rows in the order in which they were written. Documents that do not come
    straight from files are written to the shared work folder first."""
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    keys = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    try:
        return docs.select(*keys, doc)
    except AnalysisException:
        folder = work_folder(docs.sparkSession, "documents")
        docs.write.parquet(folder)
        return docs.sparkSession.read.schema(docs.schema).parquet(folder).select(*keys, doc)
