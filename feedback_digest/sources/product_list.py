"""The daily product list: a text file of product codes, one per line, read as a table.

Each line is stripped of Unicode white space at both ends; empty lines and lines starting with
``#`` are dropped. A ``#`` later in a line is part of the code. Case is kept.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedback_digest import schemas
from feedback_digest.functions.text import strip_space


class ProductListMissing(FileNotFoundError):
    """The product-list file does not exist and the caller gave no default product."""


def parse_product_lines(lines: DataFrame) -> DataFrame:
    """Kept lines as ``(line_no, sku)``; a code listed twice gives two rows."""
    sku = strip_space(F.col("line"))
    return (
        lines.select("line_no", sku.alias("sku"))
        .filter((F.col("sku") != "") & ~F.col("sku").startswith("#"))
    )


def listed_products(lines: DataFrame) -> DataFrame:
    """Each listed product code once, as a one-column ``sku`` table."""
    return parse_product_lines(lines).select("sku").distinct()


def read_product_lines(spark: SparkSession, path: str, default_sku: str | None = None) -> DataFrame:
    """Read the raw list table; a missing file gives ``default_sku`` as the only line, or raises."""
    try:
        df = spark.read.parquet(path)
        df.schema  # resolves the path now, so a missing file is reported here
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        if default_sku is None:
            raise ProductListMissing(path) from exc
        return spark.createDataFrame([(1, default_sku)], schemas.PRODUCT_LIST)
    return schemas.require(df, schemas.PRODUCT_LIST, "product_list")
