"""Analytical marts: sketches, trends, workload, household identities, visit forecasts."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.text import digits_only
from tributary.plans.silver import Silver


def approx_distinct_pets(silver: Silver, rsd: float = 0.01) -> DataFrame:
    """Exact visits and HyperLogLog++ distinct pets per hospital and month.

    The sketch keeps a fixed-size register array per group and merges map-side, so a month
    with millions of visits costs the same memory as one with ten.
    """
    v = silver.visit_fact.select("hospital_key", F.trunc("visit_date", "month").alias("visit_month"), "pet_key")
    return v.groupBy("hospital_key", "visit_month").agg(
        F.count(F.lit(1)).alias("visits"),
        F.approx_count_distinct("pet_key", rsd).cast("bigint").alias("approx_pets"),
    )


def invoice_amount_quantiles(silver: Silver, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of counted invoice amounts per hospital (GK sketch)."""
    inv = silver.invoice_fact.select("visit_key", F.col("invoice_amount").cast("double").alias("amount"))
    v = silver.visit_fact.select("visit_key", "hospital_key")
    j = inv.join(v, "visit_key")
    agg = j.groupBy("hospital_key").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "hospital_key", "invoices",
        F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def diagnosis_trends(silver: Silver) -> DataFrame:
    """Visits and distinct pets per source, diagnosis code and month, with the month share."""
    v = silver.visit_fact.select(
        "source_system", "diagnosis_code", "diagnosis_description", "pet_key",
        F.trunc("visit_date", "month").alias("visit_month"),
    )
    grain = ["source_system", "diagnosis_code", "visit_month"]
    per_pet = v.groupBy(*grain, "pet_key").agg(F.count(F.lit(1)).alias("n"))
    counts = per_pet.groupBy(*grain).agg(F.sum("n").alias("visits"), F.count("pet_key").alias("pets"))
    desc = v.groupBy("source_system", "diagnosis_code").agg(F.min("diagnosis_description").alias("diagnosis_description"))
    month = v.groupBy("source_system", "visit_month").agg(F.count(F.lit(1)).alias("month_visits"))
    out = counts.join(
        desc, (counts.source_system == desc.source_system) & counts.diagnosis_code.eqNullSafe(desc.diagnosis_code)
    ).select(counts["*"], desc.diagnosis_description)
    out = out.join(month, ["source_system", "visit_month"])
    return out.select(
        *grain, "diagnosis_description", F.col("visits").cast("bigint"), F.col("pets").cast("bigint"),
        (F.col("visits") / F.col("month_visits")).cast("double").alias("share"),
    )


def doctor_workload(silver: Silver) -> DataFrame:
    """Visits, distinct pets and the busiest day per doctor and week (weeks start Monday)."""
    v = silver.visit_fact.select(
        "doctor_key", "visit_date", "pet_key", F.date_trunc("week", "visit_date").cast("date").alias("week_start")
    )
    per_day = v.groupBy("doctor_key", "week_start", "visit_date").agg(F.count(F.lit(1)).alias("n"))
    per_week = per_day.groupBy("doctor_key", "week_start").agg(
        F.sum("n").alias("visits"),
        F.min_by("visit_date", F.struct(-F.col("n"), F.col("visit_date"))).alias("busiest_day"),
        F.max("n").alias("busiest_day_visits"),
    )
    pets = (
        v.where(F.col("pet_key").isNotNull()).select("doctor_key", "week_start", "pet_key").distinct()
        .groupBy("doctor_key", "week_start").agg(F.count(F.lit(1)).alias("pets"))
    )
    d = silver.doctor_master.select("doctor_key", "doctor_name")
    out = per_week.join(pets, ["doctor_key", "week_start"], "left").join(d, "doctor_key", "left")
    return out.select(
        "doctor_key", "week_start", "doctor_name", F.col("visits").cast("bigint"),
        F.coalesce("pets", F.lit(0)).cast("bigint").alias("pets"), "busiest_day",
        F.col("busiest_day_visits").cast("bigint"),
    )


def owner_links(owners: DataFrame) -> DataFrame:
    """(owner_key, token) edges: normalised email and phone digits that may tie households."""
    email = F.lower(F.trim("email"))
    phone = digits_only("phone")
    tokens = F.array(
        F.when(email.contains("@"), F.concat(F.lit("e:"), email)),
        F.when(F.length(phone) >= 7, F.concat(F.lit("p:"), phone)),
    )
    return (
        owners.select("owner_key", F.explode(tokens).alias("token"))
        .where(F.col("token").isNotNull())
        .distinct()
    )


def connected_components(edges: DataFrame, nodes: DataFrame, checkpoint_every: int = 3) -> DataFrame:
    """Connected components of a node–token graph by min-label propagation.

    ``nodes`` has ``owner_key``; ``edges`` has (owner_key, token). Each round takes, per
    token, the least label of its nodes and gives each node the least label of its tokens:
    two aggregations with map-side combining, so a token shared by a huge number of nodes
    (a shelter's phone) is reduced before it is shuffled. Rounds repeat until no label
    changes (at most the graph's diameter); lineage is cut with ``checkpoint()`` into the
    session's checkpoint folder. Returns (owner_key, cluster_id).
    """
    labels = nodes.select("owner_key", F.col("owner_key").alias("label"))
    previous = None
    edges = edges.checkpoint()
    for i in count():
        token_min = edges.join(labels, "owner_key").groupBy("token").agg(F.min("label").alias("tl"))
        via = edges.join(token_min, "token").groupBy("owner_key").agg(F.min("tl").alias("nl"))
        new = labels.join(via, "owner_key", "left").select(
            "owner_key", F.least("label", F.coalesce("nl", F.col("label"))).alias("label"), F.col("label").alias("old")
        )
        if (i + 1) % checkpoint_every == 0:
            new = new.checkpoint()
        else:
            new = new.persist()
        changed = new.where(F.col("label") != F.col("old")).count()  # materialises this round
        if previous is not None:
            previous.unpersist()
        previous = new
        labels = new.select("owner_key", "label")
        if changed == 0:
            break
    return labels.select("owner_key", F.col("label").alias("cluster_id"))


def owner_identity_clusters(owners: DataFrame) -> DataFrame:
    """Household identities: owners sharing an email or phone, transitively, across sources."""
    comps = connected_components(owner_links(owners), owners.select("owner_key"))
    sizes = comps.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = owners.select("owner_key", "source_system", "owner_id").join(comps, "owner_key").join(sizes, "cluster_id")
    return out.select("owner_key", "source_system", "owner_id", "cluster_id", "cluster_size")


def visit_volume_forecast(
    silver: Silver, horizon_days: int = 28, history_weeks: int = 8
) -> DataFrame:
    """Forecast daily visits per hospital for the days after its last visit.

    Seasonal-naive with smoothing: the forecast for a day is the mean daily visit count on
    the same weekday over the hospital's last ``history_weeks`` weeks, from its first visit on
    (days without visits count as zero). Weekdays that a new hospital hasn't seen yet get its
    mean over all days. Output: hospital_key, hospital_name, forecast_date,
    weekday (1 = Monday), forecast_visits, and the number of past days averaged.
    """
    daily = silver.visit_fact.groupBy("hospital_key", "visit_date").agg(F.count(F.lit(1)).alias("n"))
    last = daily.groupBy("hospital_key").agg(F.max("visit_date").alias("last_date"), F.min("visit_date").alias("first_date"))
    # one row per hospital and calendar day of its history window (zero-visit days included)
    window_days = last.select(
        "hospital_key", "last_date",
        F.explode(F.sequence(F.greatest("first_date", F.date_sub("last_date", history_weeks * 7 - 1)), F.col("last_date"))).alias("visit_date"),
    )
    hist = window_days.join(daily, ["hospital_key", "visit_date"], "left").select(
        "hospital_key", (F.weekday("visit_date") + 1).alias("weekday"), F.coalesce("n", F.lit(0)).alias("n")
    )
    profile = hist.groupBy("hospital_key", "weekday").agg(
        F.avg("n").alias("forecast_visits"), F.count(F.lit(1)).alias("history_days")
    )
    future = last.select(
        "hospital_key",
        F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon_days))).alias("forecast_date"),
    ).withColumn("weekday", F.weekday("forecast_date") + 1)
    h = silver.hospital_master.select("hospital_key", "hospital_name")
    overall = hist.groupBy("hospital_key").agg(F.avg("n").alias("mean_visits"))
    out = future.join(profile, ["hospital_key", "weekday"], "left").join(overall, "hospital_key").join(h, "hospital_key", "left")
    out = out.withColumn("forecast_visits", F.coalesce("forecast_visits", "mean_visits")).fillna({"history_days": 0})
    return out.select(
        "hospital_key", "hospital_name", "forecast_date", F.col("weekday").cast("int"),
        F.col("forecast_visits").cast("double"), F.col("history_days").cast("bigint"),
    )


def household_revenue(silver: Silver) -> DataFrame:
    """Spend and activity per household identity (owners linked by email or phone across
    clinics): owners, sources, pets, visits, counted invoices, revenue and visit span."""
    from tributary.plans.gold import visits_with_invoices

    clusters = owner_identity_clusters(silver.owner_master)
    owners = clusters.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("owners"), F.countDistinct("source_system").alias("sources")
    )
    pets = silver.pet_master.select("pet_key", "owner_key").join(clusters.select("owner_key", "cluster_id"), "owner_key")
    visits = visits_with_invoices(silver).join(pets.select("pet_key", "cluster_id"), "pet_key")
    per_cluster = visits.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("n_invoices").alias("invoice_count"),
        F.sum("revenue").cast("decimal(18,2)").alias("total_revenue"),
        (F.sum("revenue") - F.sum("discount")).cast("decimal(18,2)").alias("net_revenue"),
        F.min("visit_date").alias("first_visit_date"),
        F.max("visit_date").alias("last_visit_date"),
    )
    pet_counts = pets.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("pets"))
    out = owners.join(pet_counts, "cluster_id", "left").join(per_cluster, "cluster_id", "left")
    return out.select(
        "cluster_id", F.col("owners").cast("bigint"), F.col("sources").cast("bigint"),
        F.coalesce("pets", F.lit(0)).cast("bigint").alias("pets"),
        F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
        F.coalesce("invoice_count", F.lit(0)).cast("bigint").alias("invoice_count"),
        F.coalesce("total_revenue", F.lit(0).cast("decimal(18,2)")).alias("total_revenue"),
        F.coalesce("net_revenue", F.lit(0).cast("decimal(18,2)")).alias("net_revenue"),
        "first_visit_date", "last_visit_date",
    )
