"""Defect injection, identity clusters and forecasts against brute force."""

import collections
import datetime as dt
from tributary.plans.analytics import connected_components, owner_links, visit_volume_forecast


def _exports(spark, n=20000):
    # made-up export rows, enough for the selection rates to settle
    rows = [(f"f{i % 50}.csv", f"V{i}", f"Pet{i}", f"o{i}@mail.example", f"{i}.50", f"D{i % 7}") for i in range(n)]
    return spark.createDataFrame(rows, "landing_file string, visit_id string, pet_name string, owner_email string, invoice_amount string, doctor_id string")


def _brute_components(owners):
    parent = {o[0]: o[0] for o in owners}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    tokens = collections.defaultdict(list)
    for key, email, phone in owners:
        if email and "@" in email.strip().lower():
            tokens["e:" + email.strip().lower()].append(key)
        digits = "".join(ch for ch in (phone or "") if ch.isdigit())
        if len(digits) >= 7:
            tokens["p:" + digits].append(key)
    for keys in tokens.values():
        for k in keys[1:]:
            a, b = find(keys[0]), find(k)
            parent[max(a, b)] = min(a, b)
    return {k: min(kk for kk in parent if find(kk) == find(k)) for k in parent}


def test_connected_components_chain_transitively(spark):
    # made-up owners: 1-2 share an email, 2-3 a phone, 4 alone, 5-6 share a phone written differently
    owners = [(1, "A@x.org ", None), (2, "a@x.org", "555-123-4567"), (3, None, "5551234567"),
              (4, "solo@x.org", "12"), (5, None, "(555) 999-0000"), (6, "bad-email", "5559990000")]
    df = spark.createDataFrame(owners, "owner_key long, email string, phone string")
    got = {r["owner_key"]: r["cluster_id"] for r in connected_components(owner_links(df), df.select("owner_key")).collect()}
    assert got == _brute_components(owners)


def test_visit_volume_forecast_matches_pandas(spark):
    import pandas as pd

    from tributary.plans.silver import StoredSilver

    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(90)]
    visits = [(i, d, 1) for i, d in enumerate(days) for _ in range((d.toordinal() * 7) % 4)]
    vf = spark.createDataFrame(visits, "visit_key long, visit_date date, hospital_key long")
    hm = spark.createDataFrame([(1, "Clinic")], "hospital_key long, hospital_name string")
    silver = StoredSilver({n: vf if n == "visit_fact" else hm if n == "hospital_master" else vf.limit(0) for n in
                           ["hospital_master", "owner_master", "pet_master", "doctor_master", "medication_master",
                            "visit_fact", "treatment_fact", "invoice_fact"]})
    got = {r["forecast_date"]: r["forecast_visits"] for r in visit_volume_forecast(silver).collect()}
    pdf = pd.DataFrame(visits, columns=["k", "d", "h"]).groupby("d").size()
    last = max(d for _, d, _ in visits)
    window = [last - dt.timedelta(days=i) for i in range(56)]
    for day, value in got.items():
        same = [pdf.get(w, 0) for w in window if w.weekday() == day.weekday()]
        assert abs(value - sum(same) / len(same)) < 1e-9
    assert len(got) == 28 and min(got) == last + dt.timedelta(days=1)
