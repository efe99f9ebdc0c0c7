"""Composed jobs, sinks and the laws the queries promise."""

import math
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from firmkit.operators import companies as CO
from firmkit.operators import enrich as E
from firmkit.operators import history as H
from firmkit.operators import keys as K
from firmkit.operators import results as Q
from firmkit.plans import jobs as J
from firmkit.plans import queries as q
from firmkit.sources import key_files as KF
from firmkit.sources import result_csv as C
from firmkit.sources import tables as S

from compare import assert_same

import plain_python as PP


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/odd"


def test_csv_round_trip_keeps_values(spark, scratch):
    # Odd values made up for the test: quotes, commas, line breaks, padding.
    rows = [
        ("01061413", 'Alfa, "Beta" d.o.o.', "a@b.invalid", "067000111", "0111", "12.50", "12.0", "BAR", None),
        ("1061413.0", "Čelik\nĐak\r\nx", "", " 020 ", "111.0", None, "", "NIKŠIĆ", "w"),
        ("", "NA", None, None, None, None, None, None, ""),
    ]
    cols = (*C.RESULT_COLUMNS, "web")
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    C.append_csv(df, f"{scratch}/csv")
    C.append_csv(df, f"{scratch}/csv")
    back = C.read_csv(spark, f"{scratch}/csv", columns=cols)
    want = [tuple(None if v == "" else v for v in r) for r in rows] * 2
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(want, key=repr)


def test_enrichment_job_outputs(spark, base, scratch):
    kl, pages = S.key_lines(spark, base), S.captured_pages(spark, base)
    run = J.run_enrichment(spark, kl, pages, f"{scratch}/run")
    records = J.read_records(spark, run.records_path)
    unresolved = spark.read.parquet(run.unresolved_path)
    assert run.total == K.read_keys(kl).count()
    assert records.count() == run.ok and run.ok + unresolved.count() == run.total
    want = E.enriched_records(E.key_outcomes(K.read_keys(kl), pages))
    assert_same(records.toPandas(), want.toPandas())
    assert set(r[0] for r in unresolved.select("status").distinct().collect()) <= set(E.STATUSES) - {"ok"}


def test_cleaning_job_refuses_its_input(spark, base, scratch):
    rows = S.result_rows(spark, base)
    C.append_csv(rows.select(*C.RESULT_COLUMNS, "web", "source_file"), f"{scratch}/in")
    with pytest.raises(ValueError):
        J.run_cleaning(rows, f"{scratch}/in", input_paths=(f"{scratch}/in",))
    run = J.run_cleaning(rows, f"{scratch}/out", input_paths=(f"{scratch}/in",))
    assert run.audit == Q.quality_audit(rows).first().asDict()
    assert len(run.preview) == 5
    back = C.read_csv(spark, f"{scratch}/out", columns=(*C.RESULT_COLUMNS, "web", "source_file"))
    assert back.count() == rows.count()


def test_clean_results_is_idempotent(spark, base):
    once = Q.clean_results(S.result_rows(spark, base))
    twice = Q.clean_results(once)
    cols = ["pib", "kd", "naziv", "grad", "email", "web"]
    assert_same(once.select(cols).toPandas(), twice.select(cols).toPandas())


def test_key_file_reader_numbers_lines(spark, scratch):
    folder = f"{scratch}/keys"
    os.makedirs(folder)
    lines = [f"{i:08d}" if i % 7 else "  " for i in range(1, 2001)]
    with open(f"{folder}/kljucevi_a.txt", "w", encoding="utf-8", newline="\n") as f:
        f.write("﻿" + "\n".join(lines))
    with open(f"{folder}/kljucevi_b.txt", "w", encoding="utf-8", newline="\n") as f:
        f.write("1\n\n2")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = KF.read_key_files(spark, folder)
        a = got.where(F.col("batch_name") == "kljucevi_a.txt").orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.line_no for r in a] == list(range(1, 2001))
    assert [r.value.lstrip("﻿") for r in a] == lines
    b = got.where(F.col("batch_name") == "kljucevi_b.txt").orderBy("line_no").collect()
    assert [(r.line_no, r.value) for r in b] == [(1, "1"), (2, ""), (3, "2")]


def test_yield_laws(spark, base):
    kl = S.key_lines(spark, base)
    outcomes = E.key_outcomes(K.read_keys(kl), S.captured_pages(spark, base))
    y = E.run_yield(outcomes, kl).toPandas()
    assert (y[["ok", "no_search_page", "no_link", "no_profile_page", "parse_error"]].sum(axis=1) == y["keys"]).all()
    total = y[y["batch_name"].isna()].iloc[0]
    assert total["keys"] == y[y["batch_name"].notna()]["keys"].sum()
    ry = E.running_yield(outcomes).orderBy("seq").toPandas()
    assert list(ry["ok_so_far"]) == list(range(1, len(ry) + 1))
    assert len(ry) == total["ok"]
    summary = E.key_file_summary(kl, K.read_keys(kl), outcomes).toPandas().set_index("batch_name")
    per_file = y[y["batch_name"].notna()].set_index("batch_name")
    assert (summary["n_lines"] == summary["n_blank"] + summary["n_keys"]).all()
    assert (summary.loc[per_file.index, "n_ok"] == per_file["ok"]).all()


def test_running_yield_small_groups(spark, base):
    kl = S.key_lines(spark, base)
    outcomes = E.key_outcomes(K.read_keys(kl), S.captured_pages(spark, base))
    a = E.running_yield(outcomes, group_keys=5).orderBy("seq").toPandas()
    b = E.running_yield(outcomes).orderBy("seq").toPandas()
    assert a.equals(b)


def test_approximate_keys(spark, data_dir):
    for scale in ("sf0.001", "sf0.01", "odd"):
        keys = K.read_keys(S.key_lines(spark, f"{data_dir}/{scale}"))
        approx = K.distinct_keys_approx(keys).toPandas()
        exact = keys.groupBy("batch_name").agg(F.count_distinct("pib").alias("n")).toPandas()
        exact.loc[len(exact)] = [None, keys.select("pib").distinct().count()]
        m = approx.merge(exact, on="batch_name", how="outer")
        assert len(m) == len(exact)
        for a, n in zip(m["approx_distinct"], m["n"]):
            assert (a == n) if n < 100 else abs(a - n) <= 0.05 * n
        heavy = K.heavy_keys_approx(keys).toPandas().set_index("pib")["est_count"]
        counts = keys.groupBy("pib").count().toPandas().set_index("pib")["count"]
        n_rows = counts.sum()
        must = set(counts[counts >= 0.01 * n_rows].index)
        assert must <= set(heavy.index)
        for pib, est in heavy.items():
            assert counts[pib] >= 0.005 * n_rows and abs(est - counts[pib]) <= 0.005 * n_rows


def test_companies_analytics(spark, base):
    comp = q._companies(spark, base).toPandas()
    assert comp["pib"].is_unique
    rollup = CO.code_division_city_rollup(spark.createDataFrame(comp)).toPandas()
    rollup["division"] = rollup["division"].fillna("<null>")
    l1 = rollup[rollup["level"] == 1].groupby("division")["n_companies"].sum()
    l2 = rollup[rollup["level"] == 2].groupby("division")["n_companies"].sum()
    assert l1.sort_index().to_dict() == l2.sort_index().to_dict()
    assert rollup[rollup["level"] == 0]["n_companies"].iloc[0] == len(comp)
    top = CO.top_companies_by_revenue(spark.createDataFrame(comp)).toPandas()
    c = comp[comp["grad"].notna() & comp["prihod_num"].notna()].copy()
    c = c.sort_values(["grad", "prihod_num", "pib"], ascending=[True, False, True])
    c["rank"] = c.groupby("grad").cumcount() + 1
    want = c[c["rank"] <= 10][["grad", "rank", "pib", "naziv", "prihod_num"]]
    assert_same(top, want)


def test_revenue_quantiles_rank_bound(spark, base):
    comp = q._companies(spark, base)
    got = CO.revenue_quantiles_approx(comp).toPandas()
    vals = comp.where("prihod_num is not null").toPandas()
    for (grad, qv), grp in got.groupby(["grad", "q"], dropna=False):
        xs = sorted(vals[vals["grad"].isna() if pd.isna(grad) else vals["grad"] == grad]["prihod_num"])
        n = len(xs)
        target = math.ceil(qv * n)
        v = grp["value"].iloc[0]
        ranks = [i + 1 for i, x in enumerate(xs) if x == v]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_shared_contact_groups_match_union_find(spark, base):
    comp = q._companies(spark, base)
    got = CO.shared_contact_groups(comp).toPandas().set_index("pib")
    rows = comp.select("pib", "email", "telefon").toPandas()
    parent = {p: p for p in rows["pib"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_contact = {}
    for r in rows.itertuples():
        contacts = []
        if r.email is not None:
            contacts.append("e" + r.email.lower())
        if r.telefon is not None:
            digits = "".join(ch for ch in r.telefon if ch.isdecimal())
            if r.telefon.startswith("+382"):
                digits = "0" + digits[3:]
            contacts.append("p" + digits)
        for c in contacts:
            if c in by_contact:
                a, b = find(by_contact[c]), find(r.pib)
                parent[max(a, b)] = min(a, b)
            else:
                by_contact[c] = r.pib
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    want = {p: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for p in g}
    assert len(want) > 0
    assert {p: (r.group_id, r.group_size) for p, r in got.iterrows()} == want


def test_history_batches_equal_one_run(spark, base):
    pages = S.captured_pages(spark, base)
    records = H.capture_records(pages).cache()
    whole = H.history_from_records(records)
    # merge in three batches, the late third arriving last
    batches = [records.where(F.abs(F.hash("page_id")) % 3 == i) for i in (2, 0, 1)]
    history = whole.limit(0)
    seen = records.limit(0)
    for b in batches:
        history, seen = H.merge_history(history, seen, b)
        history, seen = history.cache(), seen.cache()
    assert_same(history.toPandas(), whole.toPandas())
    h = whole.toPandas()
    assert (h.groupby("url")["version"].apply(lambda v: sorted(v) == list(range(1, len(v) + 1)))).all()


def test_history_matches_plain_python(spark, base):
    pages = S.captured_pages(spark, base)
    records = H.capture_records(pages)
    recs = records.toPandas().sort_values(["url", "fetched_at", "page_id"])
    fields = ["naziv", "email", "telefon", "kd", "prihod", "broj_zaposlenih", "grad"]
    want = []
    for url, grp in recs.groupby("url", sort=False):
        prev = None
        versions = []
        for r in grp.itertuples(index=False):
            vals = tuple(PP.none(getattr(r, f)) for f in fields)
            if prev is None or vals != prev:
                versions.append([url, len(versions) + 1, r.page_id, r.fetched_at, None, *vals])
            prev = vals
        for a, b in zip(versions, versions[1:]):
            a[4] = b[3]
        want.extend(versions)
    want = pd.DataFrame(want, columns=list(H.HISTORY_COLUMNS))
    for size in (H.HISTORY_BUCKET_MICROS, 7_200_000_000_000, 60_000_000):
        assert_same(H.history_from_records(records, size).toPandas(), want)


def test_capture_stats_do_not_depend_on_range_size(spark, base):
    from firmkit.operators import pages as P

    pages = S.captured_pages(spark, base)
    assert_same(P.page_captures_per_url(pages, bucket_ids=7).toPandas(),
                P.page_captures_per_url(pages).toPandas())


def test_enrichment_does_not_depend_on_partitioning(spark, base):
    kl, pages = S.key_lines(spark, base), S.captured_pages(spark, base)
    want = E.enriched_records(E.key_outcomes(K.read_keys(kl), pages)).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        got = E.enriched_records(E.key_outcomes(K.read_keys(kl.repartition(5), 2), pages.repartition(7))).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same(got, want)


def test_connected_groups_long_chain(spark):
    # A chain of 1,000 made-up companies in random id order, each sharing one contact with the next.
    ids = [f"{i:05d}" for i in range(1000)]
    random.Random(8).shuffle(ids)
    rows = [(pib, f"c{i + j}") for i, pib in enumerate(ids) for j in (0, 1)] + [("99999", "lonely")]
    got = dict(map(tuple, CO.connected_groups(spark.createDataFrame(rows, "pib string, contact string")).collect()))
    assert got == {**dict.fromkeys(ids, "00000"), "99999": "99999"}


def test_contact_changes_match_history(spark, base):
    history = H.history_from_records(H.capture_records(S.captured_pages(spark, base))).toPandas()
    got = H.contact_changes(spark.createDataFrame(history)).toPandas()
    want = []
    for url, grp in history.sort_values("version").groupby("url"):
        rows = grp.to_dict("records")
        for a, b in zip(rows, rows[1:]):
            for f in ("email", "telefon"):
                if PP.none(a[f]) != PP.none(b[f]):
                    want.append((url, b["version"], b["valid_from"], f, PP.none(a[f]), PP.none(b[f])))
    want = pd.DataFrame(want, columns=["url", "version", "changed_at", "field", "old_value", "new_value"])
    assert len(want) > 0
    assert_same(got, want)


def test_company_aggregates_match_pandas(spark, base):
    import decimal

    comp_df = q._companies(spark, base)
    comp = comp_df.toPandas()
    comp = comp.astype(object).where(comp.notna(), None)

    def by(col):
        return comp.groupby(comp[col].fillna("<null>"))

    got = {r.grad or "<null>": r.n_companies for r in CO.companies_per_city(comp_df).collect()}
    assert got == by("grad").size().to_dict()

    got = {r.kd or "<null>": (r.n_companies, r.n_with_revenue, r.total_revenue, r.avg_employees)
           for r in CO.companies_per_activity_code(comp_df).collect()}
    for kd, grp in by("kd"):
        revs = [v for v in grp["prihod_num"] if v is not None]
        emps = [v for v in grp["employees_num"] if v is not None]
        want = (len(grp), len(revs), sum(revs, decimal.Decimal(0)) if revs else None,
                sum(emps) / len(emps) if emps else None)
        g = got[kd]
        assert g[:3] == want[:3] and (g[3] is None) == (want[3] is None)
        assert g[3] is None or abs(g[3] - want[3]) < 1e-9

    got = {r.domain: r.n_companies for r in CO.email_domains(comp_df).collect()}
    want = {}
    for e in comp["email"]:
        if e is not None:
            d = e.rsplit("@", 1)[-1].lower()
            want[d] = want.get(d, 0) + 1
    assert got == want

    got = {r.kd: (r.n_companies, r.revenue_per_employee) for r in CO.revenue_per_employee_by_code(comp_df).collect()}
    sel = comp[comp["kd"].notna() & comp["prihod_num"].notna() & comp["employees_num"].map(lambda v: v is not None and v > 0)]
    for kd, grp in sel.groupby("kd"):
        rpe = float(sum(grp["prihod_num"])) / float(sum(grp["employees_num"]))
        assert got[kd][0] == len(grp) and abs(got[kd][1] - rpe) < 1e-6 * max(1, rpe)
    assert len(got) == sel["kd"].nunique()

    def key(name):
        folded = name.translate(str.maketrans("šŠčČćĆžŽ", "sScCcCzZ")).replace("đ", "dj").replace("Đ", "Dj")
        return " ".join(folded.lower().split())

    names = {}
    for p, n in zip(comp["pib"], comp["naziv"]):
        if n is not None:
            names.setdefault(key(n), set()).add(p)
    want = {k: sorted(v) for k, v in names.items() if len(v) >= 2}
    got = {r.name_key: list(r.pibs) for r in CO.same_name_companies(comp_df).collect()}
    assert got == want


def test_profile_changes_match_pandas(spark, base):
    records = H.capture_records(S.captured_pages(spark, base))
    recs = records.toPandas()
    recs = recs.astype(object).where(recs.notna(), None)
    fields = ["naziv", "email", "telefon", "kd", "prihod", "broj_zaposlenih", "grad"]
    want = set()
    for url, grp in recs.groupby("url"):
        if len(grp) < 2:
            continue
        g = grp.sort_values(["fetched_at", "page_id"]).to_dict("records")
        old, new = g[-2], g[-1]
        for f in fields:
            if old[f] != new[f]:
                want.add((url, f, old[f], new[f], old["page_id"], new["page_id"]))
    got = {tuple(r) for r in H.profile_changes(records).collect()}
    assert got == want and len(want) > 0


def test_merge_by_pib_matches_pandas(spark, base):
    rows = S.result_rows(spark, base)
    cleaned = Q.clean_results(rows).toPandas()
    cleaned = cleaned.astype(object).where(cleaned.notna(), None)
    got = Q.merge_results_by_pib(rows).toPandas().set_index("pib")
    cols = ["naziv", "email", "telefon", "kd", "prihod", "broj_zaposlenih", "grad", "web"]
    kept = cleaned[cleaned["pib"].map(lambda p: p not in (None, ""))]
    assert sorted(got.index) == sorted(kept["pib"].unique())
    for pib, grp in kept.groupby("pib"):
        newest = grp["written_at"].max()
        candidates = {tuple(r) for r in grp[grp["written_at"] == newest][cols].itertuples(index=False)}
        g = got.loc[pib]
        assert tuple(PP.none(g[c]) for c in cols) in candidates
        assert g["sources_seen"] == grp["source_file"].nunique()


def test_search_result_counts_match_plain_python(spark, base):
    from firmkit.operators import pages as P

    pages = S.captured_pages(spark, base)
    got = {r.url: (r.n_links, r.first_link, r.redirected) for r in P.search_result_counts(pages).collect()}
    lat = PP.latest(pages.toPandas())
    want = {}
    for url, row in lat.iterrows():
        if "/pretraga?n=" not in url or PP.none(row["html"]) is None:
            continue
        parsed = PP.parse_page(row["html"], PP.none(row["final_url"]) or url)
        links = {l["url"] for l in parsed["links"] if "/firma/" in l["href"]}
        final = PP.none(row["final_url"])
        want[url] = (len(links), PP.first_link(parsed), final is not None and "/firma/" in final)
    assert got == want


def test_stale_and_reconcile_match_pandas(spark, base):
    rows = S.result_rows(spark, base)
    pages = S.captured_pages(spark, base)
    kl = S.key_lines(spark, base)
    status = PP.key_status(kl.toPandas(), pages.toPandas())
    lat = PP.latest(pages.toPandas())
    from firmkit.functions import rules as R

    padded = Q.distinct_fixes(rows, "pib", R.pad_tax_id)
    pad = {r.pib: r.fixed for r in padded.collect()}
    rp = rows.toPandas()
    written = {}
    for p, w in zip(rp["pib"], rp["written_at"]):
        if p is None:
            continue
        k = pad[p]
        written[k] = max(written.get(k, w), w)
    fetched = {}
    for r in status[status["status"] == "ok"].itertuples():
        f = lat.loc[r.profile_url, "fetched_at"]
        fetched[r.pib] = max(fetched.get(r.pib, f), f)
    want = {p: (written[p], fetched[p]) for p in written if p in fetched and fetched[p] > written[p]}
    got = {r.pib: (r.last_written, r.last_fetched) for r in q.stale_results(spark, base).toPandas().itertuples()}
    assert got == want

    fresh = q._cleaned_records(spark, base).drop("seq").distinct().toPandas().set_index("pib")
    stored = Q.merge_results_by_pib(rows).toPandas().set_index("pib")
    fields = ["naziv", "email", "telefon", "kd", "prihod", "broj_zaposlenih", "grad"]

    def norm(v):
        v = PP.none(v)
        return None if v == "" else v

    want = set()
    for pib in set(fresh.index) & set(stored.index):
        for f in fields:
            a, b = norm(stored.loc[pib, f]), norm(fresh.loc[pib, f])
            if a != b:
                want.add((pib, f, a, b))
    got = {tuple(r) for r in Q.reconcile(q._cleaned_records(spark, base).drop("seq").distinct(),
                                          Q.merge_results_by_pib(rows)).collect()}
    assert got == want and len(want) > 0


def test_fill_rates_match_plain_python(spark, base):
    from firmkit.operators import pages as P

    pages = S.captured_pages(spark, base)
    got = {r.field: (r.n_pages, r.n_found) for r in H.extraction_fill_rates(P.latest_page_facts(pages)).collect()}
    lat = PP.latest(pages.toPandas())
    counts = {}
    n = 0
    for url, row in lat.iterrows():
        if "/firma/" not in url or PP.none(row["html"]) is None:
            continue
        n += 1
        for f, v in PP.fields(PP.parse_page(row["html"], PP.none(row["final_url"]) or url)).items():
            counts[f] = counts.get(f, 0) + (v is not None)
    assert got == {f: (n, c) for f, c in counts.items()}
