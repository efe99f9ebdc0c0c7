"""Plain-Python statements of the rules, row by row, for checking the Spark jobs.

Slow and single-machine on purpose: each function follows the rule's wording
directly with pandas and Python's ``re`` (leftmost backtracking matching with
Unicode classes), so it shares no expression with the Spark code. Only the
page tokenizer is shared.
"""

from __future__ import annotations

import re

import pandas as pd

from firmkit.functions.markup import parse_page

ROOT = "https://www.bizimenik.invalid"
CITIES = ["BAR", "PODGORICA", "CETINJE", "BUDVA", "ULCINJ", "HERCEG NOVI", "KOTOR", "TIVAT", "NIKŠIĆ", "PLJEVLJA"]
BLOCK = ["bizimenik", "example", "test", "noreply"]
EMAIL = re.compile(r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b")
PHONES = [
    re.compile(r"\+382[\s\-]?\d{2}[\s\-]?\d{3}[\s\-]?\d{3}"),
    re.compile(r"0\d{2}[\s\-]?\d{3}[\s\-]?\d{3}"),
    re.compile(r"\d{3}[\s\-]?\d{3}[\s\-]?\d{3}"),
]


def none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def clean_key(v):
    if v.startswith("\ufeff"):
        v = v[1:]
    return v.strip()


def read_keys(kl: pd.DataFrame) -> pd.DataFrame:
    kl = kl.sort_values(["submitted_at", "batch_name", "line_no", "line_id"]).copy()
    kl["pib"] = kl["value"].map(clean_key)
    kl = kl[kl["pib"] != ""].copy()
    kl["seq"] = range(1, len(kl) + 1)
    return kl[["seq", "line_id", "batch_name", "line_no", "pib", "submitted_at"]]


def latest(pages: pd.DataFrame) -> pd.DataFrame:
    p = pages.drop_duplicates("page_id").sort_values(["url", "fetched_at", "page_id"])
    last = p.groupby("url").tail(1).set_index("url")
    last["n_captures"] = p.groupby("url").size()
    return last


def company_name(parsed):
    for h in parsed["headings"]:
        t = h["text"].strip()
        if len(t) > 3 and "rezultati" not in t.lower():
            return t
    return None


def first_email(text):
    for e in EMAIL.findall(text):
        if not any(s in e.lower() for s in BLOCK):
            return e
    return None


def phone_candidates(text):
    out = []
    for p in PHONES:
        out.extend(p.findall(text))
    return out


def first_phone(text):
    for p in phone_candidates(text):
        if re.match(r"^\+?\d{8,15}$", re.sub(r"[\s\-]", "", p)):
            return p.strip()
    return None


def activity_code(text):
    m = re.search(r"KD[:\s]*(\d{4})", text, re.IGNORECASE)
    if m:
        return m.group(1)
    m = re.search(r"\d{4}", text)
    return m.group(0) if m else None


def revenue(blocks):
    for b in blocks:
        if "prihod" in b["text"].lower() and b["bold"] is not None:
            m = re.search(r"[\d.,]+", b["bold"])
            if m:
                v = m.group(0).replace(".", "").replace(",", ".")
                if v:
                    return v
    return None


def employees(blocks):
    for b in blocks:
        if "zaposlenih" in b["text"].lower() and b["bold"] is not None:
            m = re.search(r"\d+", b["bold"])
            if m and len(m.group(0)) <= 5:
                return m.group(0)
    return None


def city(blocks):
    for b in blocks:
        if "adresa" in b["text"].lower():
            up = b["text"].upper()
            for c in CITIES:
                if c in up:
                    return c
    return None


def fields(parsed):
    t = parsed["text"]
    return {
        "naziv": company_name(parsed),
        "email": first_email(t),
        "telefon": first_phone(t),
        "kd": activity_code(t),
        "prihod": revenue(parsed["blocks"]),
        "broj_zaposlenih": employees(parsed["blocks"]),
        "grad": city(parsed["blocks"]),
    }


def parse_row(row):
    base = none(row["final_url"]) or row["url"]
    return parse_page(none(row["html"]), base)


def first_link(parsed):
    for l in parsed["links"]:
        if "/firma/" in l["href"]:
            return l["url"]
    return None


def key_status(kl: pd.DataFrame, pages: pd.DataFrame) -> pd.DataFrame:
    keys = read_keys(kl)
    lat = latest(pages)
    cache = {}

    def facts(url):
        if url not in cache:
            if url not in lat.index:
                cache[url] = None
            else:
                row = lat.loc[url]
                parsed = None if none(row["html"]) is None else parse_page(row["html"], none(row["final_url"]) or url)
                cache[url] = (row, parsed)
        return cache[url]

    out = []
    for k in keys.itertuples():
        su = ROOT + "/pretraga?n=" + k.pib
        s = facts(su)
        rec = {"seq": k.seq, "pib": k.pib, "status": None, "profile_url": None, "blocked": False, "fields": None}
        if s is None:
            rec["status"] = "no_search_page"
        else:
            row, parsed = s
            rec["blocked"] = none(row["final_url"]) is not None and "registracija" in row["final_url"]
            if parsed is None:
                rec["status"] = "parse_error"
            else:
                link = first_link(parsed)
                rec["profile_url"] = link
                if link is None:
                    rec["status"] = "no_link"
                else:
                    p = facts(link)
                    if p is None:
                        rec["status"] = "no_profile_page"
                    elif p[1] is None:
                        rec["status"] = "parse_error"
                    else:
                        rec["status"] = "ok"
                        rec["fields"] = fields(p[1])
        out.append(rec)
    return pd.DataFrame(out)
