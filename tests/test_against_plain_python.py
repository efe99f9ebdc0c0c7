"""The Spark queries against plain-Python statements of the same rules."""

import pandas as pd
import pytest

from firmkit.operators import enrich as E
from firmkit.operators import keys as K
from firmkit.operators import pages as P
from firmkit.sources import tables as S

import plain_python as PP

SCALES = ["sf0.001", "sf0.01", "odd"]


def _pdf(df):
    return df.toPandas()


@pytest.fixture(scope="module", params=SCALES)
def tables(request, spark, data_dir):
    base = f"{data_dir}/{request.param}"
    kl = S.key_lines(spark, base)
    pages = S.captured_pages(spark, base)
    return base, kl, pages, kl.toPandas(), pages.toPandas()


def test_read_keys(tables):
    _, kl, _, kl_pd, _ = tables
    got = _pdf(K.read_keys(kl)).sort_values("seq").reset_index(drop=True)
    want = PP.read_keys(kl_pd).reset_index(drop=True)
    assert list(got["seq"]) == list(range(1, len(want) + 1))
    assert list(got["pib"]) == list(want["pib"])
    assert list(got["line_id"]) == list(want["line_id"])


def test_read_keys_small_groups_same_numbering(tables):
    _, kl, _, kl_pd, _ = tables
    got = _pdf(K.read_keys(kl, group_lines=3)).sort_values("seq")
    want = PP.read_keys(kl_pd)
    assert list(got["line_id"]) == list(want["line_id"])


def test_page_fields(tables):
    _, _, pages, _, pages_pd = tables
    got = _pdf(P.profile_records(pages)).set_index("page_id").sort_index()
    ok = pages_pd[pages_pd["html"].notna()].drop_duplicates("page_id")
    want = {}
    for row in ok.itertuples(index=False):
        want[row.page_id] = PP.fields(PP.parse_row(row._asdict()))
    want = pd.DataFrame.from_dict(want, orient="index").sort_index()
    assert list(got.index) == list(want.index)
    for col in want.columns:
        g = [PP.none(v) for v in got[col]]
        w = [PP.none(v) for v in want[col]]
        bad = [(i, a, b) for i, a, b in zip(want.index, g, w) if a != b]
        assert not bad, (col, bad[:5])


def test_first_profile_link(tables):
    _, _, pages, _, pages_pd = tables
    got = dict(_pdf(P.first_profile_links(pages)).itertuples(index=False))
    for row in pages_pd.drop_duplicates("page_id").itertuples(index=False):
        r = row._asdict()
        parsed = PP.parse_row(r)
        want = None if parsed is None else PP.first_link(parsed)
        assert PP.none(got[r["page_id"]]) == want


def test_key_status_and_records(tables):
    _, kl, pages, kl_pd, pages_pd = tables
    out = _pdf(E.key_outcomes(K.read_keys(kl), pages)).sort_values("seq").reset_index(drop=True)
    want = PP.key_status(kl_pd, pages_pd).sort_values("seq").reset_index(drop=True)
    assert list(out["seq"]) == list(want["seq"])
    assert list(out["status"]) == list(want["status"])
    assert [PP.none(v) for v in out["profile_url"]] == list(want["profile_url"])
    assert list(out["blocked"]) == list(want["blocked"])
    for i, w in want.iterrows():
        if w["status"] == "ok":
            for f, v in w["fields"].items():
                assert PP.none(out.loc[i, f]) == v, (w["seq"], f)
    assert set(out["status"]) <= set(E.STATUSES)
    assert (out["status"] == "ok").any(), "no key resolved: the check would be empty"


def test_page_views(tables):
    _, _, pages, _, pages_pd = tables
    rows = [r._asdict() for r in pages_pd.drop_duplicates("page_id").itertuples(index=False)]
    parsed = {r["page_id"]: PP.parse_row(r) for r in rows}
    text = dict(_pdf(P.page_text(pages)).itertuples(index=False))
    assert {k: PP.none(v) for k, v in text.items()} == {k: (None if p is None else p["text"]) for k, p in parsed.items()}
    want_h = sorted((k, i + 1, h["level"], h["text"].strip()) for k, p in parsed.items() if p for i, h in enumerate(p["headings"]))
    got_h = sorted(map(tuple, _pdf(P.page_headings(pages)).itertuples(index=False)))
    assert got_h == want_h
    want_b = sorted((k, i + 1, b["text"], b["bold"]) for k, p in parsed.items() if p for i, b in enumerate(p["blocks"]))
    got_b = sorted((a, b, c, PP.none(d)) for a, b, c, d in _pdf(P.page_blocks(pages)).itertuples(index=False))
    assert got_b == want_b
    want_l = sorted((k, i + 1, l["href"], l["url"]) for k, p in parsed.items() if p for i, l in enumerate(p["links"]))
    got_l = sorted(map(tuple, _pdf(P.page_links(pages)).itertuples(index=False)))
    assert got_l == want_l
    emails = {k: list(v) for k, v in _pdf(P.email_candidate_lists(pages)).itertuples(index=False)}
    phones = {k: list(v) for k, v in _pdf(P.phone_candidate_lists(pages)).itertuples(index=False)}
    for k, p in parsed.items():
        if p is None:
            assert k not in emails
            continue
        assert emails[k] == PP.EMAIL.findall(p["text"])
        assert phones[k] == PP.phone_candidates(p["text"])


def test_page_facts(tables):
    _, _, pages, _, pages_pd = tables
    got = _pdf(P.latest_page_facts(pages, 4)).set_index("url")
    lat = PP.latest(pages_pd)
    assert sorted(got.index) == sorted(lat.index)
    for url, row in lat.iterrows():
        g = got.loc[url]
        assert g["page_id"] == row["page_id"]
        assert bool(g["html_missing"]) == (PP.none(row["html"]) is None)
        assert bool(g["blocked"]) == (PP.none(row["final_url"]) is not None and "registracija" in row["final_url"])
        parsed = None if PP.none(row["html"]) is None else PP.parse_page(row["html"], PP.none(row["final_url"]) or url)
        assert PP.none(g["profile_link"]) == (None if parsed is None else PP.first_link(parsed))
        if parsed is not None:
            for f, v in PP.fields(parsed).items():
                assert PP.none(g[f]) == v, (url, f)


def test_record_capture_lag(tables):
    _, kl, pages, kl_pd, pages_pd = tables
    got = _pdf(E.record_capture_lag(E.key_outcomes(K.read_keys(kl), pages))).set_index("seq")
    status = PP.key_status(kl_pd, pages_pd)
    keys = PP.read_keys(kl_pd).set_index("seq")
    lat = PP.latest(pages_pd)
    ok = status[status["status"] == "ok"]
    assert sorted(got.index) == sorted(ok["seq"])
    for r in ok.itertuples():
        fetched = lat.loc[r.profile_url, "fetched_at"]
        hours = (fetched - keys.loc[r.seq, "submitted_at"]).total_seconds() / 3600
        assert abs(got.loc[r.seq, "lag_hours"] - hours) < 1e-6


def test_profile_key_mismatch(tables):
    import re

    _, kl, pages, kl_pd, pages_pd = tables
    got = _pdf(E.profile_key_mismatch(E.key_outcomes(K.read_keys(kl), pages), pages)).set_index("seq")
    status = PP.key_status(kl_pd, pages_pd)
    lat = PP.latest(pages_pd)
    want = {}
    for r in status[status["status"] == "ok"].itertuples():
        row = lat.loc[r.profile_url]
        text = PP.parse_page(row["html"], PP.none(row["final_url"]) or r.profile_url)["text"]
        if r.pib not in text:
            m = re.search(r"PIB:?[ \t\n\r\f\v]*(?<![0-9])([0-9]{8})(?![0-9])", text)
            want[r.seq] = (r.pib, r.profile_url, m.group(1) if m else None)
    assert {k: (v.pib, v.profile_url, PP.none(v.shown_pib)) for k, v in got.iterrows()} == want


def test_missing_urls_and_shared_links(tables):
    _, kl, pages, kl_pd, pages_pd = tables
    outcomes = E.key_outcomes(K.read_keys(kl), pages)
    status = PP.key_status(kl_pd, pages_pd)
    need = {}
    for r in status.itertuples():
        search = PP.ROOT + "/pretraga?n=" + r.pib
        reason = url = None
        if r.status == "no_search_page":
            reason, url = "missing_search", search
        elif r.status == "no_link" and r.blocked:
            reason, url = "blocked_search", search
        elif r.status == "parse_error" and r.profile_url is None:
            reason, url = "failed_search", search
        elif r.status == "no_profile_page":
            reason, url = "missing_profile", r.profile_url
        elif r.status == "parse_error":
            reason, url = "failed_profile", r.profile_url
        if url is not None:
            reasons, n, first = need.get(url, (set(), 0, None))
            need[url] = (reasons | {reason}, n + 1, r.seq if first is None else min(first, r.seq))
    want = {u: (min(rs), n, f) for u, (rs, n, f) in need.items()}
    got = {r.url: (r.reason, r.n_keys, r.first_seq) for r in _pdf(E.missing_page_urls(outcomes)).itertuples()}
    assert got == want
    by_url = {}
    for r in status.itertuples():
        if r.profile_url is not None:
            by_url.setdefault(r.profile_url, set()).add(r.pib)
    want_shared = {u: sorted(p) for u, p in by_url.items() if len(p) >= 2}
    got_shared = {r.profile_url: list(r.pibs) for r in _pdf(E.shared_profile_links(outcomes)).itertuples()}
    assert got_shared == want_shared


def test_block_flags_and_amounts(tables):
    import re

    _, _, pages, _, pages_pd = tables
    blocks = P.page_blocks(pages)
    flags = {(r.page_id, r.pos): (r.has_prihod, r.has_zaposlenih, r.has_adresa)
             for r in P.keyword_blocks(blocks).collect()}
    amounts = {(r.page_id, r.pos): (r.bold, r.amount) for r in P.block_amounts(blocks).collect()}
    want_flags, want_amounts = {}, {}
    for r in pages_pd.drop_duplicates("page_id").itertuples(index=False):
        parsed = PP.parse_row(r._asdict())
        if parsed is None:
            continue
        for i, b in enumerate(parsed["blocks"], 1):
            low = b["text"].lower()
            want_flags[(r.page_id, i)] = ("prihod" in low, "zaposlenih" in low, "adresa" in low)
            if "prihod" in low and b["bold"] is not None:
                m = re.search(r"[\d.,]+", b["bold"])
                want_amounts[(r.page_id, i)] = (
                    b["bold"], None if m is None else m.group(0).replace(".", "").replace(",", "."))
    assert flags == want_flags
    assert amounts == want_amounts and len(amounts) > 0
