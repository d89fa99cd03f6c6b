"""Money and KPI rules of the sales reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_RULES, BusinessRules


def scale_micros(value: Column, scale: int = DEFAULT_RULES.micros_per_unit) -> Column:
    """Micros to currency units as an exact decimal with six places."""
    return (value.cast("decimal(38,0)") / F.lit(scale)).cast("decimal(38,6)")


def order_sales_base(cod: Column, transfer: Column, fee: Column, rate: Column, currency: Column,
                     rules: BusinessRules = DEFAULT_RULES) -> Column:
    """Order sales in VND: (cod + transfer) × rate, ÷ 100 for minor-unit currencies, then plus the
    unconverted marketplace fee. Any NULL operand gives NULL."""
    converted = (cod + transfer).cast("double") * rate
    converted = F.when(currency.isin(*rules.minor_unit_currencies), converted / 100).otherwise(converted)
    return converted + fee.cast("double")


def is_closed(status: Column, rules: BusinessRules = DEFAULT_RULES) -> Column:
    """0 for open statuses (new, canceled, deleted), else 1 — including a NULL status."""
    return F.when(status.isin(*rules.open_statuses), F.lit(0)).otherwise(F.lit(1))


def ads_ratio(fb: Column, google: Column, sales: Column) -> tuple[Column, Column]:
    """(ad_spend, ads_ratio): NULL spend counts as 0; the ratio is 1 when sales is NULL or 0."""
    spend = F.coalesce(fb, F.lit(0.0)) + F.coalesce(google, F.lit(0.0))
    ratio = F.when(sales.isNull() | (sales == 0), F.lit(1.0)).otherwise(spend / sales)
    return spend, ratio


def close_rate(closed_sum: Column, n: Column) -> Column:
    """sum(closed) / count, rounded to 4 decimals."""
    return F.round(closed_sum.cast("double") / n, 4)


def source_label(parent_name: Column, name: Column) -> Column:
    """'parent - name', skipping NULL parts."""
    return F.concat_ws(" - ", parent_name, name)


def status_change(old: Column, new: Column, lost: str = DEFAULT_RULES.lost_access) -> tuple[Column, Column]:
    """(changed, status) of a published account status against a fresh one.

    New blank and old already lost: (false, new). New blank otherwise: (true, lost). New differs from
    old, a NULL old included: (true, new). Else (false, new).
    """
    new_blank = new.isNull() | (new == "")
    changed = (F.when(new_blank & (old == F.lit(lost)), F.lit(False))
               .when(new_blank, F.lit(True))
               .when(~old.eqNullSafe(new), F.lit(True))
               .otherwise(F.lit(False)))
    status = (F.when(new_blank & (old == F.lit(lost)), new)
              .when(new_blank, F.lit(lost))
              .otherwise(new))
    return changed, status
