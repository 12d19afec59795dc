"""The product catalog and the SCD Type 2 product dimension."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import matches_code, normalize_code
from starmart.operators.dimensions import scd2_upserts
from starmart.operators.joins import (
    summarize_bridge,
    lookup,
    deduplicate_bridge,
    prune_to_batch,
)
from starmart.operators.windows import number_within_group
from starmart.plans.model import DIM_PRODUCT, PRODUCT_ATTRIBUTES, PRODUCTS
from starmart.sources import order_tables as src
from starmart.sources.source import Source
from starmart.sources.store import Transaction

DEFAULT_LANGUAGE = "en"
DIMENSION_COLUMN_RENAMES = {
    "name": "product_name",
    "standard_cost": "cost",
    "list_price": "price",
}


def flatten_categories(categories: DataFrame) -> DataFrame:
    """Return each category's name as ``sub_category`` and its parent's, if any, as ``category``."""
    parents = categories.selectExpr(
        "category_id AS parent_category_id", "name AS category"
    )
    hierarchy = lookup(
        categories, parents, "parent_category_id", spread_by="category_id"
    )
    return hierarchy.selectExpr("category_id", "name AS sub_category", "category")


def with_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Rename product columns to match the dimension and add both category levels."""
    renamed = products.withColumnsRenamed(DIMENSION_COLUMN_RENAMES)
    return lookup(
        renamed, flatten_categories(categories), "category_id", spread_by="product_id"
    )


def get_product_categories(source: Source) -> DataFrame:
    """Return each source product's id and reporting category."""
    products = with_categories(source.read(src.PRODUCT), source.read(src.CATEGORY))
    return products.select("product_id", "category")


def flatten_products(
    products: DataFrame,
    categories: DataFrame,
    models: DataFrame,
    bridge: DataFrame,
    descriptions: DataFrame,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Denormalize products into the dimension's attributes without dropping or duplicating rows.

    Uses the model's description with the lowest id in ``language``, with no fallback language.
    """
    description_ids = deduplicate_bridge(
        bridge.filter(matches_code("culture", language)), "model_id", "description_id"
    )
    model_descriptions = lookup(
        description_ids,
        descriptions,
        "description_id",
        spread_by="model_id",
        sample_from=bridge,
    )
    # Use a full join because a model missing from the model table can still have a description.
    model_attributes = models.selectExpr("model_id", "name AS product_model").join(
        model_descriptions, "model_id", "full"
    )
    flattened = with_categories(products, categories)
    flattened = lookup(
        flattened,
        model_attributes,
        "model_id",
        spread_by="product_id",
        sample_from=products,
    )
    typed = flattened.withColumn(
        "weight", F.col("weight").cast(PRODUCT_ATTRIBUTES["weight"])
    )
    return typed.select("product_id", *PRODUCT_ATTRIBUTES, "modified_date")


def flatten_changed_products(
    products: DataFrame,
    categories: DataFrame,
    models: DataFrame,
    bridge: DataFrame,
    descriptions: DataFrame,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Run ``flatten_products`` on a batch without shuffling unrelated models and descriptions."""
    models, bridge = (
        prune_to_batch(df, products, "model_id") for df in (models, bridge)
    )
    descriptions = prune_to_batch(descriptions, bridge, "description_id")
    return flatten_products(
        products, categories, models, bridge, descriptions, language
    )


def merge_products(
    txn: Transaction,
    changed_products: DataFrame,
    job_time: datetime,
    strict_nulls: bool = False,
) -> DataFrame:
    """Merge flattened products into the SCD Type 2 dimension and return the updated table."""
    upserts = scd2_upserts(
        txn.read(DIM_PRODUCT), changed_products, PRODUCTS, job_time, strict_nulls
    )
    txn.upsert(DIM_PRODUCT, upserts)
    return txn.read(DIM_PRODUCT)


def get_descriptions_by_language(source: Source) -> DataFrame:
    """Return the description a load would select per product and language in use, null if none."""
    bridge = source.read(src.MODEL_DESCRIPTION).withColumn(
        "language", normalize_code("culture")
    )
    bridge = bridge.dropna(subset="language")
    bridge_summary = summarize_bridge(
        bridge, ["model_id", "language"], "description_id"
    )
    descriptions = source.read(src.DESCRIPTION)
    model_descriptions = lookup(
        bridge_summary,
        descriptions,
        "description_id",
        spread_by="model_id",
        sample_from=bridge,
    )
    # Both collections hold one entry per language code, regardless of catalog size.
    languages = bridge.agg(F.collect_set("language")).scalar()
    map_entry = F.struct(
        "language", F.struct("candidates", "description_id", "description")
    )
    description_maps = model_descriptions.groupBy("model_id").agg(
        F.map_from_entries(F.array_agg(map_entry)).alias("links")
    )

    products = source.read(src.PRODUCT).select("product_id", "model_id")
    return (
        lookup(products, description_maps, "model_id", spread_by="product_id")
        .withColumn("languages", languages)
        .withColumn("language", F.explode("languages"))
        .withColumn("link", F.try_element_at("links", F.col("language")))
        .select("product_id", "language", "link.*")
        .fillna({"candidates": 0})
    )


def number_active_products(source: Source) -> DataFrame:
    """Number active products (no ``sell_end_date``) in id order within each subcategory."""
    subcategories = source.read(src.CATEGORY).dropna(subset="parent_category_id")
    active_products = source.read(src.PRODUCT).filter(F.col("sell_end_date").isNull())
    subcategory_products = lookup(
        active_products.select("product_id", "category_id", "list_price"),
        subcategories.select("category_id"),
        "category_id",
        "left_semi",
        spread_by="product_id",
    )
    numbered = number_within_group(subcategory_products, "category_id", ["product_id"])
    category_size = F.col("group_size").alias("category_size")
    return numbered.select(
        "product_id", "category_id", "position", category_size, "list_price"
    )
