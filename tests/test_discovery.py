"""Companies found over links between profiles, and by similar names."""

import re

import pytest

from firmkit.operators import discover as D
from firmkit.operators import keys as K
from firmkit.operators import names as N
from firmkit.sources import tables as S

import plain_python as PP


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def shown_tax_id(parsed):
    found = re.search(r"PIB:?\s*(?<!\d)([0-9]{8})(?![0-9])", parsed["text"])
    return found and found[1]


def parsed_pages(pages):
    newest = PP.latest(pages.toPandas())
    return {url: None if PP.none(row["html"]) is None else PP.parse_row(row.to_dict() | {"url": url}) for url, row in newest.iterrows()}


def test_discovered_companies(spark, base):
    key_lines, pages = S.key_lines(spark, base), S.captured_pages(spark, base)
    parsed = parsed_pages(pages)
    status = PP.key_status(key_lines.toPandas(), pages.toPandas())
    keys = set(PP.read_keys(key_lines.toPandas())["pib"])
    known = {row.pib for row in spark.createDataFrame([(k,) for k in keys], "pib string").select(N.R.pad_tax_id("pib").alias("pib")).collect()}
    hops = {url: 0 for url in status["profile_url"] if PP.none(url) is not None}
    queue = list(hops)
    for url in queue:
        for link in (parsed.get(url) or {"links": []})["links"]:
            if "/firma/" in link["href"] and link["url"] is not None and link["url"] not in hops:
                hops[link["url"]] = hops[url] + 1
                queue.append(link["url"])
    want = set()
    for url, n in hops.items():
        pib = shown_tax_id(parsed[url]) if parsed.get(url) else None
        want.add((url, n, url in parsed, pib, None if pib is None else pib in known))
    found = [tuple(row) for row in D.discover_companies(K.submitted_keys(key_lines), pages).collect()]
    assert set(found) == want and len(found) == len(want)


def test_circles_and_long_chains_of_links(spark):
    links = [(str(i), str(i + 1)) for i in range(12)] + [("12", "3"), ("5", "5"), ("2", None), ("40", "41")]
    starts = spark.createDataFrame([("0",), ("9",), (None,), ("0",)], "url string")
    found = D.reachable(starts, spark.createDataFrame(links, "url string, to string")).collect()
    # 9 leads over 12 back to 3 in four links, 0 in three.
    assert sorted((int(r.url), r.hops) for r in found) == [*((i, i) for i in range(9)), (9, 0), (10, 1), (11, 2), (12, 3)]


def plain_similarity(a, b):
    a, b = ({f" {name} "[i : i + 3] for i in range(len(name))} for name in (a, b))
    return len(a & b), len(a | b)


def test_similar_names(spark, base):
    rows, pages = S.result_rows(spark, base), S.captured_pages(spark, base)
    found = N.tax_ids_by_name(rows, pages).collect()
    fold = lambda names: {r[0]: r[1] for r in spark.createDataFrame([(n, n) for n in names], "a string, b string").select("a", N.name_key("b")).collect()}
    profiles = {}
    shown = [(PP.company_name(p), shown_tax_id(p)) for url, p in parsed_pages(pages).items() if "/firma/" in url and p]
    keys = fold({name for name, pib in shown if name and pib})
    for name, pib in shown:
        if name and pib:
            profiles.setdefault(keys[name], set()).add(pib)
    want = set()
    for name in {n for n in fold({r.naziv for r in rows.collect() if r.naziv}).values() if n}:
        scores = {other: plain_similarity(name, other) for other in profiles}
        best = max((common / both for common, both in scores.values()), default=0)
        if best < 0.6:
            want.add((name, None, None))
        else:
            want |= {(name, pib, best) for other, (common, both) in scores.items() if common / both == best for pib in profiles[other]}
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_names_without_companies(spark, data_dir):
    names = spark.createDataFrame([("Čelik  d.o.o.",), ("celik d.o.o.",), (None,), (" ",)], "naziv string")
    found = N.tax_ids_by_name(names, S.captured_pages(spark, f"{data_dir}/odd").limit(0)).collect()
    assert [tuple(r) for r in found if r.pib or r.similarity] == [] and len(found) in (1, 2)
