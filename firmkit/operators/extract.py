"""Field rules over a parsed page, all native Column expressions.

Each rule reads one field of the ``parsed`` struct of
:func:`firmkit.functions.markup.parse_html` and picks the first value that
qualifies, as the page is read top to bottom. No rule shuffles: they are
per-row array expressions (``transform``/``filter``/``get``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmkit.functions import rules as R


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _first(arr: Column) -> Column:
    """First non-null element, NULL for an empty or NULL array."""
    return F.get(F.array_compact(arr), 0)


# --- name -----------------------------------------------------------------------

def heading_texts(headings) -> Column:
    """Stripped heading texts in start-tag order."""
    return F.transform(_c(headings), lambda h: R.strip_ws(h["text"]))


def company_name(headings) -> Column:
    """First heading longer than three characters without the search stop word."""
    ok = F.filter(
        heading_texts(headings),
        lambda t: (F.length(t) > R.NAME_MIN_LENGTH) & ~F.lower(t).contains(R.NAME_STOP_WORD),
    )
    return F.get(ok, 0)


# --- text rules -------------------------------------------------------------------

def email_candidates(text) -> Column:
    """Every email-like match, left to right, duplicates and case kept."""
    return F.regexp_extract_all(_c(text), F.lit(R.EMAIL), 0)


def first_email(emails, blocklist=R.EMAIL_BLOCKLIST) -> Column:
    """First candidate whose lower-cased form holds no blocklisted substring."""
    def allowed(e):
        low = F.lower(e)
        bad = F.lit(False)
        for term in blocklist:
            bad = bad | low.contains(term)
        return ~bad

    return F.get(F.filter(_c(emails), allowed), 0)


def phone_candidates(text, patterns=R.PHONE_PATTERNS) -> Column:
    """All matches of each pattern in turn; pattern order beats page position."""
    return F.concat(*[F.regexp_extract_all(_c(text), F.lit(p), 0) for p in patterns])


def first_phone(phones) -> Column:
    """First candidate that, without separators, is '+'? and 8-15 digits; as printed."""
    ok = F.filter(
        _c(phones), lambda p: F.regexp_replace(p, R.PHONE_SEPARATORS, "").rlike(R.PHONE_VALID)
    )
    return R.strip_ws(F.get(ok, 0))


def activity_code(text) -> Column:
    """Labelled four-digit code, else the first four digits anywhere, else NULL."""
    t = _c(text)
    labelled = F.nullif(F.regexp_extract(t, R.KD_LABEL, 1), F.lit(""))
    return F.coalesce(labelled, F.regexp_substr(t, F.lit(R.KD_ANY)))


# --- block rules --------------------------------------------------------------------

def has_keyword(block_text, keyword: str) -> Column:
    return F.coalesce(F.lower(_c(block_text)).contains(keyword), F.lit(False))


def revenue(blocks) -> Column:
    """First revenue block whose first bold value yields a non-empty amount."""
    return _first(
        F.transform(
            _c(blocks),
            lambda b: F.when(
                has_keyword(b["text"], R.REVENUE_KEYWORD), F.nullif(R.local_amount(b["bold"]), F.lit(""))
            ),
        )
    )


def employee_count(blocks) -> Column:
    """First employee block whose bold value's first digit run has at most five digits."""
    def value(b):
        run = F.regexp_substr(b["bold"], F.lit(R.DIGITS))
        return F.when(
            has_keyword(b["text"], R.EMPLOYEES_KEYWORD) & (F.length(run) <= R.MAX_EMPLOYEE_DIGITS), run
        )

    return _first(F.transform(_c(blocks), value))


def city(blocks, cities=R.CITIES) -> Column:
    """First address block naming a listed city; the earliest city of the list wins."""
    listed = F.array(*[F.lit(c) for c in cities])

    def value(b):
        upper = F.upper(b["text"])
        return F.when(
            has_keyword(b["text"], R.ADDRESS_KEYWORD),
            F.get(F.filter(listed, lambda c: upper.contains(c)), 0),
        )

    return _first(F.transform(_c(blocks), value))


def first_profile_link(links, marker: str = R.PROFILE_MARKER) -> Column:
    """Absolute URL of the first link whose raw href holds the profile marker."""
    return F.get(F.filter(_c(links), lambda l: l["href"].contains(marker)), 0)["url"]


FIELDS = ("naziv", "email", "telefon", "kd", "prihod", "broj_zaposlenih", "grad")


def profile_fields(parsed) -> list[Column]:
    """The seven company fields of a parsed page, unnormalised, as named columns."""
    p = _c(parsed)
    return [
        company_name(p["headings"]).alias("naziv"),
        first_email(email_candidates(p["text"])).alias("email"),
        first_phone(phone_candidates(p["text"])).alias("telefon"),
        activity_code(p["text"]).alias("kd"),
        revenue(p["blocks"]).alias("prihod"),
        employee_count(p["blocks"]).alias("broj_zaposlenih"),
        city(p["blocks"]).alias("grad"),
    ]
