"""Text helpers: phone masking, form fields, amounts and keyword matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_phone(tel: Column) -> Column:
    """Positional phone mask: the first 3 characters, '****', then everything
    from the 8th character on.  Short values grow ('12' -> '12****'); null
    stays null.  Characters are code points."""
    return F.concat(F.substring(tel, 1, 3), F.lit("****"), F.substring(tel, 8, 2_147_483_647))


def decimal_amount(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Money text as DECIMAL(precision, scale); null when it is not a number."""
    return F.when(F.trim(text) != "", text.try_cast(f"decimal({precision},{scale})"))


def form_field(body: Column, name: str) -> Column:
    """Value of the first field called exactly ``name`` (once decoded) in a URL-encoded form
    body, decoded ('+' as space, percent escapes as UTF-8); null when the body
    is null or has no such field.  A field without '=' has the empty value."""
    fields = F.split(body, "&")
    plain = lambda raw: F.coalesce(F.try_url_decode(raw), F.regexp_replace(raw, r"\+", " "))
    wanted = F.filter(fields, lambda f: plain(F.substring_index(f, "=", 1)) == F.lit(name))
    first = F.get(wanted, 0)
    eq = F.instr(first, "=")
    raw = F.when(eq > 0, F.substr(first, eq + 1)).otherwise(F.lit(""))
    # A value with a stray '%' cannot be percent-decoded; it is kept as sent,
    # with '+' read as a space like everywhere else in a form.
    return F.when(first.isNotNull(), plain(raw))


def contains_all_tokens(text: Column, keyword: str) -> Column:
    """True when the lower-cased text contains every white-space-separated
    token of the lower-cased keyword as a substring; a blank keyword matches."""
    tokens = [t for t in keyword.lower().split() if t]
    cond = F.lit(True)
    lowered = F.lower(text)
    for tok in tokens:
        cond = cond & F.coalesce(F.contains(lowered, F.lit(tok)), F.lit(False))
    return cond
