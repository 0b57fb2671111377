"""Loading a folder of stored API responses, JSON with varying fields, into one typed product table.

Bodies are parsed to variants, which keep the JSON type of each value. A field whose value has another type
than the column expects is NULL instead of being converted.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators.sinks import counting, replace_table
from tollgate.plans.products import price_value

log = logging.getLogger("tollgate.products")

NUMBER = "^(BIGINT|DOUBLE|DECIMAL.*)$"
TEXT_FIELDS = ["title", "brand", "category", "description"]


def _field(product: Column, name: str, json_type: str, data_type: str) -> Column:
    """The product's field as ``data_type`` if its JSON type matches, else NULL."""
    found = F.schema_of_variant(F.try_variant_get(product, f"$.{name}", "variant")).rlike(json_type)
    return F.when(found, F.try_variant_get(product, f"$.{name}", data_type))


def typed_products(responses: DataFrame) -> DataFrame:
    """One row for each object in a ``products`` array, with its place in the array from 1.

    ``responses`` has response_id and products (an array of variants). Repeated responses and products stay.
    """
    p = F.col("product")
    price = F.coalesce(_field(p, "price", NUMBER, "double"), price_value(_field(p, "price", "^STRING$", "string")))
    elements = responses.select("response_id", F.posexplode("products").alias("place", "product")).where(F.schema_of_variant(p).startswith("OBJECT"))
    return elements.select(
        "response_id", (F.col("place") + 1).alias("position"), _field(p, "id", "^BIGINT$", "bigint").alias("product_id"),
        *[_field(p, n, "^STRING$", "string").alias(n) for n in TEXT_FIELDS], price.alias("price"),
        _field(p, "rating", NUMBER, "double").alias("rating"), _field(p, "stock", "^BIGINT$", "bigint").alias("stock"),
        _field(p, "tags", "^ARRAY", "array<string>").alias("tags"))


def load_product_files(spark: SparkSession, files: str, folder: str) -> DataFrame:
    """Load the JSON Lines files at ``files`` (response_id and body) into ``<folder>/products`` and return that table.

    Responses whose body isn't valid JSON or has no ``products`` array go to ``<folder>/set_aside``, whatever their status.
    """
    read = spark.read.schema("response_id bigint, body string").json(files)
    parsed = read.withColumn("products", F.try_variant_get(F.try_parse_json("body"), "$.products", "array<variant>"))
    aside, set_aside = counting(parsed.where("products IS NULL").select("response_id", "body"))
    aside.write.mode("overwrite").parquet(f"{folder}/set_aside")
    log.info("%d responses set aside", set_aside())
    return replace_table(typed_products(parsed.where("products IS NOT NULL")), f"{folder}/products")
