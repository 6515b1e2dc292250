"""Daily revenue per hospital kept current as landed files stream into the hub.

A stream over the hub's files updates the mart once per micro-batch, touching only what the
batch can change: the visit and invoice cores (latest passing version per key) are rebuilt
for the keys in the batch, and only the (revenue_date, hospital) groups holding a touched
visit — before or after the change — are recomputed. Late files update past dates, a newer
invoice version replaces the older one's contribution, and nothing is dropped for lateness.
State (cores and mart) is published as versions named by the batch id; a replayed batch finds
its version recorded and changes nothing.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.keys import surrogate_key
from tributary.plans.model import WIDE_COLUMNS
from tributary.plans.silver import build_core, refresh_cores, typed_rows
from tributary.streaming.ingest import read_hub
from tributary.streaming.lake import Lake, publish_version, read_current, read_text, write_text

MART = "streaming_daily_revenue"
CORES = ("visit_fact", "invoice_fact")
GROUP = ["revenue_date", "hospital_key"]


def _visits(visit_core: DataFrame) -> DataFrame:
    return visit_core.select(
        "source_system", "visit_id", F.col("visit_date").alias("revenue_date"),
        surrogate_key("source_system", "hospital_id").alias("hospital_key"),
    )


def daily_revenue(visit_core: DataFrame, invoice_core: DataFrame) -> DataFrame:
    """Revenue, net revenue and invoices per visit date and hospital over counted invoices."""
    per_visit = invoice_core.groupBy("source_system", "visit_id").agg(
        F.sum("invoice_amount").alias("revenue"),
        F.sum("discount_amount").alias("discount"),
        F.count(F.lit(1)).alias("n"),
    )
    joined = _visits(visit_core).join(per_visit, ["source_system", "visit_id"])
    return joined.groupBy(*GROUP).agg(
        F.sum("revenue").cast("decimal(18,2)").alias("total_revenue"),
        (F.sum("revenue") - F.sum("discount")).cast("decimal(18,2)").alias("net_revenue"),
        F.sum("n").cast("bigint").alias("invoice_count"),
    )


def _apply_batch(spark: SparkSession, lake: Lake, batch: DataFrame, batch_id: int) -> None:
    state_path = lake.state("daily_revenue.json")
    state = json.loads(read_text(spark, state_path) or "{}")
    if state.get("batch", -1) >= batch_id:
        return  # replay of a batch already applied
    hub = read_hub(spark, lake).select(*WIDE_COLUMNS, "source_system", "file_name")
    all_rows = typed_rows(hub)
    paths = {name: lake.table("revenue_core", name) for name in CORES}
    stored = {name: read_current(spark, paths[name]) for name in CORES}
    mart_path = lake.table("gold", MART)
    old_mart = read_current(spark, mart_path)
    if old_mart is None or any(v is None for v in stored.values()):
        cores = {name: build_core(all_rows, name) for name in CORES}
        mart = daily_revenue(cores["visit_fact"], cores["invoice_fact"])
    else:
        new_rows = typed_rows(batch.select(*WIDE_COLUMNS, "source_system", "file_name"))
        cores = refresh_cores({n: stored[n] for n in CORES}, all_rows, new_rows)
        touched_visits = (
            new_rows.where(F.col("visit_id").isNotNull()).select("source_system", "visit_id")
            .unionByName(stored["invoice_fact"].join(
                new_rows.select("source_system", "invoice_id").distinct(), ["source_system", "invoice_id"], "left_semi"
            ).select("source_system", "visit_id"))
            .distinct()
        )
        groups = (
            _visits(stored["visit_fact"]).unionByName(_visits(cores["visit_fact"]))
            .join(touched_visits, ["source_system", "visit_id"], "left_semi")
            .select(*GROUP).distinct()
        )
        visits_in_groups = cores["visit_fact"].join(
            _visits(cores["visit_fact"]).join(groups, GROUP, "left_semi").select("source_system", "visit_id"),
            ["source_system", "visit_id"], "left_semi",
        )
        recomputed = daily_revenue(visits_in_groups, cores["invoice_fact"])
        mart = old_mart.join(groups, GROUP, "left_anti").unionByName(recomputed)
    version = f"batch-{batch_id}"
    for name in CORES:
        publish_version(cores[name], paths[name], version)
    publish_version(mart, mart_path, version)
    write_text(spark, state_path, json.dumps({"batch": batch_id}))


def daily_revenue_stream(spark: SparkSession, lake: Lake) -> DataFrame:
    """Run the stream over all hub files available now; return the current mart."""
    hub_path = lake.table("hub", "wide")
    schema = read_hub(spark, lake).schema
    stream = spark.readStream.schema(schema).option("basePath", hub_path).parquet(hub_path)
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: _apply_batch(spark, lake, batch, batch_id))
        .option("checkpointLocation", lake.checkpoint("daily_revenue", "all"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    current = read_current(spark, lake.table("gold", MART))
    if current is None:
        rows = typed_rows(read_hub(spark, lake).select(*WIDE_COLUMNS, "source_system", "file_name"))
        return daily_revenue(build_core(rows, "visit_fact"), build_core(rows, "invoice_fact"))
    return current
