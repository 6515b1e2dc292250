"""Revenue as it was known when a month's books closed, against what is known now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.keys import surrogate_key
from tributary.functions.text import landing_date
from tributary.plans.silver import CORES, Silver, typed_rows

MONEY = "decimal(18,2)"


def _versions(rows: DataFrame, name: str) -> DataFrame:
    """Each key's latest passing row of each landing day.

    A later choice among days takes the greatest ``version`` again, which gives the same row as a
    choice among all rows.
    """
    spec = CORES[name]
    values = F.struct(*[value.alias(c) for c, value in spec.payload().items()])
    version = F.struct("updated_ts", "file_name", values.alias("values"))
    return rows.where(spec.passes()).groupBy("source_system", spec.id_col, "landing_day").agg(F.max(version).alias("version"))


def _known_at_close(versions: DataFrame, months: DataFrame, id_col: str, close_days: int) -> DataFrame:
    """For each (source_system, id, month) of ``months``, the values known when the month closed."""
    close = F.date_add(F.last_day("month"), close_days)
    landed = versions.join(months, ["source_system", id_col]).where(F.col("landing_day") <= close)
    latest = landed.groupBy("source_system", id_col, "month").agg(F.max("version").alias("version"))
    return latest.select("source_system", id_col, "month", "version.values.*")


def closed_invoices(canonical: DataFrame, close_days: int) -> DataFrame:
    """Invoices counted at each month's close: month, hospital_key and invoice_amount.

    A month is only compared with visits and invoices that some version places in it, so the
    work grows with the rows and not with rows times months.
    """
    rows = typed_rows(canonical).withColumn("landing_day", landing_date("landing_file"))
    visit_versions, invoice_versions = _versions(rows, "visit_fact"), _versions(rows, "invoice_fact")
    month = F.trunc("version.values.visit_date", "month").alias("month")
    visit_months = visit_versions.select("source_system", "visit_id", month).distinct()
    visits = _known_at_close(visit_versions, visit_months, "visit_id", close_days)
    visits = visits.where(F.trunc("visit_date", "month") == F.col("month")).select("source_system", "visit_id", "month", "hospital_id")
    billed = invoice_versions.select("source_system", "invoice_id", F.col("version.values.visit_id").alias("visit_id")).distinct()
    invoice_months = billed.join(visits, ["source_system", "visit_id"]).select("source_system", "invoice_id", "month").distinct()
    invoices = _known_at_close(invoice_versions, invoice_months, "invoice_id", close_days)
    counted = invoices.join(visits, ["source_system", "visit_id", "month"])
    return counted.select("month", surrogate_key("source_system", "hospital_id").alias("hospital_key"), "invoice_amount")


def revenue_restatement(canonical: DataFrame, close_days: int = 5) -> DataFrame:
    """Per month and hospital: revenue and invoices at month close, now, and the difference.

    A month closes ``close_days`` days after its last day; its closed figures come from the files
    landed by then, so files that land later never change them. Invoices count when their visit
    does, and belong to that visit's month and hospital.
    """
    silver = Silver(canonical)
    visits = silver.visit_fact.select("visit_key", F.trunc("visit_date", "month").alias("month"), "hospital_key")
    current = silver.invoice_fact.select("visit_key", "invoice_amount").join(visits, "visit_key")
    sides = closed_invoices(canonical, close_days).withColumn("closed", F.lit(True)).unionByName(
        current.select("month", "hospital_key", "invoice_amount", F.lit(False).alias("closed"))
    )

    def revenue(side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col("invoice_amount"))), F.lit(0)).cast(MONEY)

    totals = sides.groupBy("month", "hospital_key").agg(
        revenue(F.col("closed")).alias("closed_revenue"), revenue(~F.col("closed")).alias("current_revenue"),
        F.count_if("closed").alias("closed_invoices"), F.count_if(~F.col("closed")).alias("current_invoices"),
    )
    restated = (F.col("current_revenue") - F.col("closed_revenue")).cast(MONEY).alias("restated")
    return totals.select(
        "month", "hospital_key", "closed_revenue", "current_revenue", restated, "closed_invoices", "current_invoices"
    )
