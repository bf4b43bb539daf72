"""Join large tables to the warehouse and product lookup tables.

The lookup tables grow over time, and data may be skewed towards one warehouse, barcode or product.
These helpers therefore use the joins in `hot_keys`, so `df` should be a plain scan or cached.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from depotflow.operators.hot_keys import HotKeys, skew_aware_join

# Source tag in `entry` that consumers of the enriched log use to identify rows from the Kafka topic.
DEFAULT_ENTRY = "shkOnPlace_kafka"


def get_partner_centers(warehouses: DataFrame) -> DataFrame:
    """Return the `wh_id` of each partner sorting centre."""
    return warehouses.filter("is_partner_sc = 1").select("wh_id")


def filter_to_partner_centers(df: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Return the rows whose warehouse is a partner sorting centre."""
    return skew_aware_join(
        df, get_partner_centers(warehouses), ["wh_id"], "semi"
    ).select(*df.columns)


def with_name_and_entry(
    df: DataFrame,
    warehouse_names_df: DataFrame,
    entry: str = DEFAULT_ENTRY,
    default_name: str | None = "",
) -> DataFrame:
    """Add `wh_name` and the constant source tag `entry`.

    Rows are repeated for each match in `warehouse_names_df`. Missing names become `default_name`.
    """
    return skew_aware_join(
        df, warehouse_names_df.select("wh_id", "wh_name"), ["wh_id"]
    ).select(
        *df.columns,
        coalesce("wh_name", lit(default_name)).alias("wh_name"),
        lit(entry).alias("entry"),
    )


def get_max_volumes(volumes_df: DataFrame) -> DataFrame:
    """Return the maximum positive `volume_ml` for each measured product."""
    return (
        volumes_df.filter("nm_id is not null and volume_ml > 0")
        .groupBy("nm_id")
        .agg(F.max("volume_ml").alias("volume_ml"))
    )


def get_item_products(products_df: DataFrame) -> DataFrame:
    """Return the distinct barcode-product pairs, excluding null product IDs."""
    return products_df.filter("nm_id is not null").select("shk_id", "nm_id").distinct()


def get_item_volumes(
    products_df: DataFrame, volumes_df: DataFrame, barcodes: DataFrame | None = None
) -> DataFrame:
    """Add `volume_ml` from `get_max_volumes` to `get_item_products`, filtered to `barcodes` if given."""
    items_df = get_item_products(products_df)
    if barcodes is not None:
        items_df = items_df.join(barcodes.select("shk_id").distinct(), "shk_id", "semi")
    return HotKeys(products_df, ["nm_id"]).join(items_df, volumes_df)
