"""Business bands used by the dimensions and the analytic views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.text import col_of


def age_group(birth: Column | str, at: Column | str) -> Column:
    """Age band by whole years from birth to ``at``; a missing birth date is ``Unknown``."""
    years = F.timestamp_diff("YEAR", col_of(birth).cast("timestamp_ntz"), col_of(at).cast("timestamp_ntz"))
    return (
        F.when(col_of(birth).isNull(), "Unknown")
        .when(years < 25, "18-24")
        .when(years < 35, "25-34")
        .when(years < 45, "35-44")
        .when(years < 55, "45-54")
        .when(years < 65, "55-64")
        .otherwise("65+")
    )


def stock_status(stock: Column | str) -> Column:
    """Dimension stock label; a NULL stock counts as in stock."""
    s = col_of(stock)
    return (
        F.when(s <= 0, "Out of Stock")
        .when(s <= 10, "Low Stock")
        .when(s <= 50, "Medium Stock")
        .otherwise("In Stock")
    )


def stock_risk_band(stock: Column | str) -> Column:
    """Inventory risk band; a NULL stock is ``high``."""
    s = col_of(stock)
    return (
        F.when(s <= 0, "stockout")
        .when(s <= 10, "critical")
        .when(s <= 50, "low")
        .when(s <= 200, "healthy")
        .otherwise("high")
    )


def value_segment(spend: Column | str) -> Column:
    """Customer segment by total spend."""
    v = col_of(spend)
    return (
        F.when(v >= 5000, "VIP")
        .when(v >= 2000, "Premium")
        .when(v >= 500, "Regular")
        .otherwise("New")
    )


def discount_band(pct: Column | str) -> Column:
    """Discount band of a discount percent; 0 and NULL are no discount."""
    p = col_of(pct)
    return (
        F.when(p.isNull() | (p == 0), "No Discount")
        .when(p <= 10, "Low Discount (1-10%)")
        .when(p <= 20, "Medium Discount (11-20%)")
        .otherwise("High Discount (>20%)")
    )
