"""A hand-written profile page through parsing, extraction and cleaning."""

from pyspark.sql import functions as F

from firmkit.functions.markup import parse_page
from firmkit.operators import pages as P
from firmkit.plans import jobs as J

# Invented page; names, addresses and numbers are made up for the test.
GOLDEN = """<html><head><title>Profil 2019</title><script>var m="js@alfa.invalid";</script></head><body>
<h2>Rezultati pretrage</h2>
<h3>Top</h3>
<h1> Čelik Đak d.o.o. </h1>
<p>Kontakt: noreply@alfa.invalid, Info@Alfa.invalid</p>
<p>Tel: 020 000 111 ili +382 67 000 222</p>
<p>KD: 0111</p>
<div class="qanda-body">Prihod firme <span class="text-bold">ALFA D.O.O.</span> je <span class="text-bold">9,00</span></div>
<div class="card qanda-body"><div>Ukupan prihod:</div> <span class="text-bold">1.234.567,89 &euro;</span></div>
<div class="qanda-body">Broj zaposlenih: <span class="text-bold">100000</span></div>
<div class="qanda-body">Broj zaposlenih: <span class="text-bold">12</span></div>
<div class="qanda-body">Adresa: Ulica 5, Nikšić</div>
</body></html>"""

BASE = "https://registry.invalid/firma/1"


def pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, final_url string, fetched_at timestamp, http_status int, html string"
    )


def test_golden_fields_and_cleaning(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 5)
    df = pages_df(spark, [(1, BASE, None, t, 200, GOLDEN), (2, BASE + "x", None, t, 200, "<html></html>"),
                          (3, BASE + "y", None, t, None, None), (1, BASE, None, t, 200, GOLDEN)])
    rec = {r["page_id"]: r.asDict() for r in P.profile_records(df).collect()}
    assert set(rec) == {1, 2}
    assert rec[1] == {
        "page_id": 1, "naziv": "Čelik Đak d.o.o.", "email": "Info@Alfa.invalid", "telefon": "+382 67 000 222",
        "kd": "0111", "prihod": "1234567.89", "broj_zaposlenih": "12", "grad": "NIKŠIĆ",
    }
    assert all(v is None for k, v in rec[2].items() if k != "page_id")
    cleaned = J.clean_records(P.profile_records(df).where("page_id = 1").withColumn("seq", F.lit(1)).withColumn(
        "pib", F.lit("1234567.0"))).first()
    assert cleaned["naziv"] == "Celik Djak d.o.o." and cleaned["grad"] == "NIKSIC" and cleaned["pib"] == "01234567"


def test_markup_rules():
    p = parse_page(GOLDEN, BASE)
    assert "js@alfa.invalid" not in p["text"]
    assert p["text"].startswith("Profil 2019\nRezultati pretrage\nTop\n Čelik")
    assert [b["bold"] for b in p["blocks"]] == ["ALFA D.O.O.", "1.234.567,89 €", "100000", "12", None]
    # nested blocks each give a row; an unclosed p ends with its div
    nested = parse_page('<div class="a qanda-body">x<div class="qanda-body">y<p>z</div>w</div>', BASE)
    assert [b["text"] for b in nested["blocks"]] == ["xyzw", "yz"]
    # links: comments and scripts do not count; references are decoded; relative made absolute
    links = parse_page('<a href="/o-nama">a</a><!-- <a href="/firma/0"> --><script>"<a href=/firma/9>"</script>'
                       '<a href="/FIRMA/9">b</a><a href="/firma/1?a=1&amp;b=2">c</a><a name=x>d</a>',
                       "https://registry.invalid/pretraga?n=1")["links"]
    assert [l["href"] for l in links] == ["/o-nama", "/FIRMA/9", "/firma/1?a=1&b=2"]
    assert links[2]["url"] == "https://registry.invalid/firma/1?a=1&b=2"
    # white-space-only runs become one newline or one space, except in pre
    assert parse_page("<p>a</p>  \n  <p>b</p> \t <p>c</p><pre>  </pre>", BASE)["text"] == "a\nb c  "
    assert parse_page("", BASE)["text"] == "" and parse_page(None, BASE) is None


def test_headings_in_start_tag_order(spark):
    import datetime as dt

    html = "<h2>Rezultati</h2><h1>  Ab </h1><h3>Alfa <b>Beta</b>\n</h3><h1>Beta"
    df = pages_df(spark, [(5, BASE, None, dt.datetime(2026, 1, 5), 200, html)])
    got = [(r.pos, r.level, r.text) for r in P.page_headings(df).orderBy("pos").collect()]
    assert got[:3] == [(1, "h2", "Rezultati"), (2, "h1", "Ab"), (3, "h3", "Alfa Beta")]
    assert P.company_names(df).first()["naziv"] == "Alfa Beta"


def test_malformed_links_and_sections_keep_the_page():
    # Hand-written pages with deliberately malformed markup.
    from firmkit.functions.markup import parse_page

    page = parse_page('<h1>A</h1><a href="http://[x">bad</a><![foo[x]]><a href="/b">b</a>', "http://h/")
    assert page["error"] is None and page["text"] == "Abadb"
    assert [link["url"] for link in page["links"]] == [None, "http://h/b"]
    assert [heading["text"] for heading in page["headings"]] == ["A"]


def test_stray_end_tags_take_linear_time():
    from firmkit.functions.markup import parse_page

    assert parse_page("<p>" * 30_000 + "x" + "</b>" * 30_000, None)["text"] == "x"
