"""Sales of hearts, the in-app currency. Revenue is measured in hearts, not money."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.dates import to_day
from cohortsmith.functions.numeric import percent
from cohortsmith.functions.parsing import product_amount
from cohortsmith.operators.relational import SURROGATE_KEY, dedupe_ignoring

# Packs shown on the sales dashboard, in column order.
PACKS = ("heart.777", "heart.200", "heart.4000", "heart.1000")


def get_pack_column_name(pack: str) -> str:
    """Return the name of the mart column that holds a pack's purchase count."""
    return pack.replace(".", "_")


DAILY_SALES_SCHEMA = ", ".join(
    [
        "date date",
        "daily_revenue bigint",
        *(f"{get_pack_column_name(pack)} bigint" for pack in PACKS),
    ]
)


def filter_pack_payments(
    payments_df: DataFrame, packs: Sequence[str] = PACKS
) -> DataFrame:
    """Return payments that exactly match one of ``packs`` and have a user ID and timestamp."""
    has_required_fields = F.col("user_id").isNotNull() & F.col("created_at").isNotNull()
    return payments_df.filter(has_required_fields & F.col("productid").isin(*packs))


def daily_sales(
    payments_df: DataFrame, packs: Sequence[str] = PACKS, dedupe: bool = False
) -> DataFrame:
    """Compute daily hearts sold and purchases per pack, including duplicates unless ``dedupe``."""
    product_id = F.col("productid")
    return (
        filter_pack_payments(
            dedupe_ignoring(payments_df) if dedupe else payments_df, packs
        )
        .groupBy(to_day(F.col("created_at")).alias("date"))
        .agg(
            F.sum(product_amount(product_id)).alias("daily_revenue"),
            *(
                F.count_if(product_id == pack).alias(get_pack_column_name(pack))
                for pack in packs
            ),
        )
    )


def audit_duplicate_payments(
    payments_df: DataFrame, packs: Sequence[str] = PACKS
) -> DataFrame:
    """Compare daily payment counts and revenue before and after deduplication."""
    pack_payments_df = filter_pack_payments(payments_df, packs).drop(SURROGATE_KEY)
    amount = product_amount(F.col("productid"))
    reported_revenue = F.col("reported_revenue")
    distinct_revenue = F.col("distinct_revenue")
    return (
        pack_payments_df.groupBy(*pack_payments_df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(to_day(F.col("created_at")).alias("date"))
        .agg(
            F.sum("_copies").alias("reported_payments"),
            F.sum(F.col("_copies") * amount).alias("reported_revenue"),
            F.count("*").alias("distinct_payments"),
            F.sum(amount).alias("distinct_revenue"),
        )
        .withColumn(
            "overcount_percent",
            percent(reported_revenue - distinct_revenue, distinct_revenue),
        )
    )
