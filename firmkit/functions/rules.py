"""Rule constants and Column -> Column rules.

Every rule here is a native Spark expression: it runs in the JVM, inside
whole-stage codegen, and needs no Python worker. Patterns are Java regular
expressions; ``(?U)`` gives ``\\d``, ``\\s``, ``\\w`` and ``\\b`` their Unicode
meaning (any decimal digit, any white space including no-break space, word
characters of any script).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# --- constants that decide the output ---------------------------------------

# Directory the pages were captured from, and its search path.
DIRECTORY_ROOT = "https://www.bizimenik.invalid"
SEARCH_PATH = "/pretraga?n="
PROFILE_MARKER = "/firma/"
BLOCKED_MARKER = "registracija"

# Unicode white space plus the four information separators U+001C..U+001F,
# the set a Python ``str.strip()`` removes.
WS_CLASS = r"[\s\x{1c}-\x{1f}]"
STRIP = r"(?U)^" + WS_CLASS + r"+|" + WS_CLASS + r"+\z"

AMOUNT = r"(?U)[\d.,]+"
DIGITS = r"(?U)\d+"
EMAIL = r"(?U)\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b"
# Phone patterns in priority order: international, national, any nine digits.
PHONE_PATTERNS = (
    r"(?U)\+382[\s\-]?\d{2}[\s\-]?\d{3}[\s\-]?\d{3}",
    r"(?U)0\d{2}[\s\-]?\d{3}[\s\-]?\d{3}",
    r"(?U)\d{3}[\s\-]?\d{3}[\s\-]?\d{3}",
)
PHONE_VALID = r"(?U)^\+?\d{8,15}\z"
PHONE_SEPARATORS = r"(?U)[\s\-]"
KD_LABEL = r"(?iU)KD[:\s]*(\d{4})"
KD_ANY = r"(?U)\d{4}"

# Substrings that disqualify an email: the directory's own name and placeholders.
EMAIL_BLOCKLIST = ("bizimenik", "example", "test", "noreply")
# Cities in priority order, as printed in upper case.
CITIES = (
    "BAR", "PODGORICA", "CETINJE", "BUDVA", "ULCINJ",
    "HERCEG NOVI", "KOTOR", "TIVAT", "NIKŠIĆ", "PLJEVLJA",
)
# Stop word of the name rule: headings holding it are search chrome.
NAME_STOP_WORD = "rezultati"
NAME_MIN_LENGTH = 3
# Keywords that route a question-and-answer block to a field rule.
REVENUE_KEYWORD = "prihod"
EMPLOYEES_KEYWORD = "zaposlenih"
ADDRESS_KEYWORD = "adresa"
MAX_EMPLOYEE_DIGITS = 5

# One-letter diacritic folds (from, to) and the two-letter folds of đ and Đ.
FOLD_FROM = "šŠčČćĆžŽ"
FOLD_TO = "sScCcCzZ"
FOLD_PAIRS = (("đ", "dj"), ("Đ", "Dj"))
DIACRITIC_LETTERS = "šŠčČćĆđĐžŽ"
MOBILE_PREFIXES = ("67", "68", "69")

TAX_ID_LENGTH = 8


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


# --- white space and keys -----------------------------------------------------

def strip_ws(col) -> Column:
    """Remove leading and trailing Unicode white space (and U+001C..U+001F)."""
    return F.regexp_replace(_c(col), STRIP, "")


def clean_key(col) -> Column:
    """One leading byte-order mark removed, then white space stripped."""
    return strip_ws(F.regexp_replace(_c(col), r"^\x{feff}", ""))


def is_tax_id(col) -> Column:
    """True when the value is exactly eight ASCII digits."""
    return _c(col).rlike(r"^[0-9]{8}\z")


def search_url(pib, root: str = DIRECTORY_ROOT) -> Column:
    """Directory search URL of a key; the key is not URL-encoded."""
    return F.concat(F.lit(root + SEARCH_PATH), _c(pib))


def is_blocked(final_url) -> Column:
    """A capture redirected to the registration page; NULL URL is not blocked."""
    return F.coalesce(_c(final_url).contains(BLOCKED_MARKER), F.lit(False))


# --- normalisers ----------------------------------------------------------------

def pad_tax_id(col) -> Column:
    """Cut at the first '.', then zero-pad to eight after any sign; never shorten.

    NULL and '' are returned unchanged.
    """
    c = _c(col)
    head = F.substring_index(c, ".", 1)
    signed = head.rlike(r"^[+-]")
    padded = F.when(
        signed, F.concat(F.substring(head, 1, 1), F.lpad(F.substring(head, 2, 1 << 30), TAX_ID_LENGTH - 1, "0"))
    ).otherwise(F.lpad(head, TAX_ID_LENGTH, "0"))
    fixed = F.when(F.length(head) < TAX_ID_LENGTH, padded).otherwise(head)
    return F.when(c == "", c).otherwise(fixed)


def drop_point_zero(col) -> Column:
    """Remove one trailing '.0' (activity-code repair)."""
    return F.regexp_replace(_c(col), r"\.0\z", "")


def repair_code(col) -> Column:
    return drop_point_zero(col)


def repair_phone(col) -> Column:
    """Drop one trailing '.0', then prepend '0' to a number starting 67, 68 or 69."""
    s = drop_point_zero(col)
    mobile = "^(" + "|".join(MOBILE_PREFIXES) + ")"
    return F.when(s.rlike(mobile), F.concat(F.lit("0"), s)).otherwise(s)


def fold_diacritics(col) -> Column:
    """š→s, č→c, ć→c, ž→z, đ→dj and capitals (Đ→Dj); nothing else changes."""
    out = F.translate(_c(col), FOLD_FROM, FOLD_TO)
    for src, dst in FOLD_PAIRS:
        out = F.regexp_replace(out, src, dst)
    return out


def local_amount(col) -> Column:
    """First run of digits, dots and commas; dots removed, commas made dots.

    NULL when there is no run; '' when the run was only dots.
    """
    run = F.regexp_substr(_c(col), F.lit(AMOUNT))
    return F.translate(run, ",.", ".")


# --- audit predicates (NULL and '' are never issues) ----------------------------

def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def pib_issue(col) -> Column:
    c = _c(col)
    return F.coalesce(
        _present(c) & ((F.length(F.substring_index(c, ".", 1)) != TAX_ID_LENGTH) | c.contains(".")),
        F.lit(False),
    )


def phone_issue(col) -> Column:
    c = _c(col)
    mobile = "^(" + "|".join(MOBILE_PREFIXES) + ")"
    return F.coalesce(_present(c) & (c.contains(".0") | c.rlike(mobile)), F.lit(False))


def kd_issue(col) -> Column:
    c = _c(col)
    return F.coalesce(_present(c) & c.contains(".0"), F.lit(False))


def diacritic_issue(col) -> Column:
    c = _c(col)
    return F.coalesce(_present(c) & c.rlike("[" + DIACRITIC_LETTERS + "]"), F.lit(False))


# --- typed companions -----------------------------------------------------------

def revenue_number(col) -> Column:
    """Decimal(18,2) of a plain decimal string, rounded half away from zero.

    NULL when the text is not an optional sign, digits and an optional
    fraction, or has more than 16 integer digits.
    """
    c = _c(col)
    ok = c.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z")
    int_digits = F.length(F.regexp_replace(F.substring_index(c, ".", 1), r"^[+-]?0*", ""))
    return F.when(ok & (int_digits <= 16), c.try_cast("decimal(18,2)"))


def employee_number(col) -> Column:
    """Integer of a count with one trailing '.0' removed; NULL if not an int32."""
    s = drop_point_zero(col)
    return F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("int"))
