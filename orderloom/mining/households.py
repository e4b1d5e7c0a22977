"""Entity resolution of buyer accounts into households."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from orderloom.functions.cleaning import extract_digits, normalize_text
from orderloom.operators.components import connected_components
from orderloom.operators.shares import add_group_totals
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import open_warehouse


def linked_buyer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by a shared phone number or delivery address.

    Phone numbers are matched on digits only, and addresses ignore case and surrounding spaces. Placeholder values
    are excluded from matching: phone numbers with only zeros or no digits, and empty addresses.
    """
    warehouse = open_warehouse(spark, data_dir)
    phones = warehouse.users.select(
        "user_id",
        lit("phone").alias("kind"),
        extract_digits("user_phone").alias("contact"),
    )
    addresses = (
        warehouse.orders.select(
            "user_id",
            lit("address").alias("kind"),
            normalize_text("address_text").alias("contact"),
        )
        .distinct()
        .join(warehouse.users, "user_id", "left_semi")
    )
    contact = col("contact")
    contacts = materialize(
        phones.filter(contact.rlike("[1-9]")).unionByName(
            addresses.filter(contact != "")
        )
    )

    # Linking to the minimum user ID for each contact connects all its accounts with only one edge per account.
    edges = add_group_totals(
        contacts, ["kind", "contact"], F.min("user_id").alias("lowest")
    )
    components = connected_components(
        edges.filter(col("user_id") != col("lowest")).select("lowest", "user_id")
    )
    return warehouse.users.join(
        components.withColumnRenamed("node", "user_id"), "user_id", "left"
    ).select(
        "user_id",
        coalesce("group_id", "user_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
