"""Verified companies, financial histories, the company master and the job on files."""

import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from firmkit.functions.markup import page_statements
from firmkit.operators import enrich as E
from firmkit.operators import financials as FI
from firmkit.operators import keys as K
from firmkit.operators import master as M
from firmkit.operators import results as Q
from firmkit.operators import verify as V
from firmkit.plans import jobs as J
from firmkit.sources import key_files as KF
from firmkit.sources import result_csv as C
from firmkit.sources import stored as ST
from firmkit.sources import tables as S

import plain_python as PP
from compare import assert_same


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def padded(pib):
    head = pib.split(".")[0]
    return head[:1] + head[1:].rjust(7, "0") if head[:1] in "+-" and head else head.rjust(8, "0")


def test_verified_companies(spark, base):
    pages = S.captured_pages(spark, base)
    newest = PP.latest(pages.toPandas())
    parsed = {}

    def page(url):
        if url not in parsed:
            row = newest.loc[url].to_dict() | {"url": url} if url in newest.index else None
            parsed[url] = (row, None if row is None or PP.none(row["html"]) is None else PP.parse_row(row))
        return parsed[url]

    def shown(structure):
        found = re.search(r"PIB:?\s*(?<!\d)([0-9]{8})(?![0-9])", structure["text"])
        return found and found[1]

    want = {}
    for pib in {padded(pib) for pib in PP.read_keys(S.key_lines(spark, base).toPandas())["pib"]}:
        want[pib] = (None,) * 9
        row, search = page(f"{PP.ROOT}/pretraga?n={pib}")
        if search is None:
            continue
        links = [link["url"] for link in search["links"] if "/firma/" in link["href"]]
        candidates = [(link, page(link)[1]) for link in links]
        if PP.none(row["final_url"]) and "/firma/" in row["final_url"]:
            candidates.insert(0, (row["final_url"], search))
        for url, structure in candidates:
            if structure is not None and shown(structure) == pib:
                want[pib] = (url, not links or links[0] != url, *PP.fields(structure).values())
                break
    found = V.verified_companies(K.submitted_keys(S.key_lines(spark, base)), pages).collect()
    assert {row.pib: tuple(row)[1:] for row in found} == want and len(found) == len(want)


# A statement page made up for the test: a year twice, a column without one, amounts of every form, a cut row.
STATEMENT = """<table class="x fin"><tr><th>Pokazatelj</th><th> 2020 </th><th>Udio</th><th>2021</th></tr>
<tr><td> Kapital </td><td>-1.234,5</td><td>7</td><td>12.34</td></tr>
<tr><td>Zalihe</td><td>1234567</td><td></td><td>n/a</td><td>9</td></tr>
<tr><td>Kapital</td><td>1,00</td><td>2</td><td>3.000.000,01</td></tr>
<tr><td>Dobit</td><td>5</td></table><table><tr><td>2020</td></tr><tr><td>a</td><td>1</td></tr></table>"""


def test_statement_cells(spark):
    assert [len(row) for row in page_statements(STATEMENT)[0]] == [4, 4, 5, 4, 0]
    assert page_statements(None) == page_statements("<table") == []
    newer = STATEMENT.replace("-1.234,5", "x").replace("1,00", "y").replace("1234567", "8")
    rows = [(1, "/firma/1", STATEMENT, 2), (2, "/firma/1", newer, 3), (3, "/firma/1", None, 4)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, day int")
    pages = pages.withColumn("fetched_at", F.make_timestamp(F.lit(2026), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0)))
    want = {
        ("Kapital", 2020): (Decimal("-1234.50"), 1), ("Kapital", 2021): (Decimal("3000000.01"), 2),
        ("Zalihe", 2020): (Decimal("8.00"), 2),
    }
    for order in ("page_id", "-page_id"):
        found = FI.company_financials(pages.unionAll(pages).orderBy(F.expr(order))).collect()
        assert {(r.metric, r.year): (r.amount, r.page_id) for r in found} == want and len(found) == len(want)


def test_financials_of_captured_pages(spark, base):
    pages = S.captured_pages(spark, base)
    want = {}
    for row in pages.where("url like '%/firma/%' and html is not null").toPandas().sort_values(["fetched_at", "page_id"]).itertuples():
        own = {}
        for table in re.findall(r'<table class="fin">(.*?)(?:</table>|\Z)', row.html, re.S):
            cells = [re.findall(r"<t[hd]>([^<]*)</t[hd]>", line) for line in re.findall(r"<tr>((?:(?!<tr>).)*?)</tr>", table, re.S)]
            for line in cells[1:]:
                for year, amount in list(zip(cells[0], line))[1:]:
                    if re.fullmatch("[0-9]{4}", year) and re.fullmatch(r"-?[\d.]+(,\d\d?)?", amount):
                        own.setdefault((row.url, line[0], int(year)), Decimal(amount.replace(".", "").replace(",", ".")))
        want |= {key: (amount, row.page_id) for key, amount in own.items()}
    found = FI.company_financials(pages).collect()
    assert {(r.url, r.metric, r.year): (r.amount, r.page_id) for r in found} == want and want


def test_company_master_in_any_order(spark, base, scratch):
    rows = Q.clean_results(S.result_rows(spark, base)).withColumnRenamed("written_at", "updated_at")
    best = {}
    for row in rows.collect():
        if row.pib:
            own = best.setdefault(row.pib, {c: [] for c in M.MASTER_FIELDS} | {"updated_at": []})
            own["updated_at"].append(row.updated_at)
            for c in M.MASTER_FIELDS:
                if row[c]:
                    own[c].append((row.updated_at, row[c]))
    newest = lambda values: min((v for at, v in values if at == max(values)[0]), default=None)
    want = {(pib, *(newest(own[c]) for c in M.MASTER_FIELDS), max(own["updated_at"])) for pib, own in best.items()}
    for name, order in (("a", (0, 1, 2)), ("b", (2, 0, 2, 1))):
        for part in order:
            batch = rows.where(F.pmod(F.xxhash64("source_file", "pib"), F.lit(3)) == part)
            ST.update_stored(spark, f"{scratch}/{name}", M.STATES, lambda stored: M.merge_companies(stored, batch))
        found = M.company_records(ST.read_stored(spark, f"{scratch}/{name}", M.STATES)).collect()
        assert {tuple(row) for row in found} == want and len(found) == len(want)


def test_results_merged_file_by_file(spark, base, scratch):
    rows = S.result_rows(spark, base)
    files = [row[0] for row in rows.select("source_file").distinct().collect()]
    for group in (files[::3], files[1::3], files[2::3], files[:2]):
        batch = rows.where(F.col("source_file").isin(group))
        ST.update_stored(spark, f"{scratch}/t", Q.BY_SOURCE, lambda stored: Q.merge_by_source(stored, batch))
    merged = Q.companies_by_pib(ST.read_stored(spark, f"{scratch}/t", Q.BY_SOURCE))
    assert_same(merged.toPandas(), Q.merge_results_by_pib(rows).toPandas())


def test_update_of_result_files(spark, base, scratch):
    pages = S.captured_pages(spark, base)
    known = [row.pib for row in E.key_outcomes(K.read_keys(S.key_lines(spark, base)), pages).where("status = 'ok'").select("pib").distinct().limit(3).collect()]
    os.makedirs(f"{scratch}/keys")
    with open(f"{scratch}/keys/a.txt", "w", encoding="utf-8", newline="") as file:
        file.write(f"﻿{known[0]} \r\n\n\t{known[1]}\r{known[0]}\nno such key\n")
    with open(f"{scratch}/keys/b.txt", "w", encoding="utf-8") as file:
        file.write(known[2])
    # A result row made up for the test, with a quote, a comma and a line break in its name.
    old = ("1061413.0", 'Čelik "Đak", \nBar', "", "67123456.0", "111.0", "12.5", None, "NIKŠIĆ", "")
    C.append_csv(spark.createDataFrame([old], C.string_schema(Q.VALUE_COLUMNS)), f"{scratch}/old")
    before = {name: os.stat(f"{scratch}/old/{name}").st_mtime_ns for name in os.listdir(f"{scratch}/old")}
    run = J.update_result_files(spark, f"{scratch}/keys", f"{scratch}/old", pages, f"{scratch}/new")
    assert (run.ok, run.total, run.audit["n_rows"], run.audit["phone_issues"] > 0) == (4, 5, 5, True)
    found = C.read_csv(spark, run.results_path, columns=Q.VALUE_COLUMNS).collect()
    assert ("01061413", 'Celik "Djak", \nBar', None, "067123456", "111", "12.5", None, "NIKSIC", None) in {tuple(row) for row in found}
    assert len(found) == 5
    assert before == {name: os.stat(f"{scratch}/old/{name}").st_mtime_ns for name in os.listdir(f"{scratch}/old")}


def test_line_ids_do_not_depend_on_splits(spark, scratch):
    os.makedirs(f"{scratch}/keys")
    with open(f"{scratch}/keys/a.txt", "w") as file:
        file.writelines(f"{i:08d}\n" for i in range(500))
    found = []
    for size in ("512", "1m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            found.append({row.pib: (row.seq, row.line_id) for row in K.read_keys(KF.read_key_files(spark, f"{scratch}/keys")).collect()})
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and len({line for _, line in found[0].values()}) == 500
