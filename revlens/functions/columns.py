"""Column expressions shared by the jobs.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF. Parsing uses guarded ``try_*`` forms so
bad input becomes null under ANSI mode instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.config import STATE_NAME_CODES

# Characters the text sanitiser keeps: ASCII letters, digits, space and comma.
SANITIZE_DROP = r"[^0-9A-Za-z ,]"
# A word for the term jobs: a maximal run of ASCII letters and digits.
WORD_RUN = r"[0-9A-Za-z]+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_date_prefix(col: Column | str) -> Column:
    """Date in the first ten characters when they form a valid yyyy-MM-dd date, else null."""
    head = F.substring(_c(col), 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(head, "yyyy-MM-dd"))


def loose_date(col: Column | str) -> Column:
    """Year-month-day text with one- or two-digit month and day ('2014-1-6'), else null."""
    c = _c(col)
    parts = F.regexp_extract_all(c, F.lit(r"[0-9]+"), 0)
    padded = F.concat_ws("-", F.get(parts, 0), F.lpad(F.get(parts, 1), 2, "0"),
                         F.lpad(F.get(parts, 2), 2, "0"))
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
                  F.try_to_date(padded, "yyyy-MM-dd"))


def event_time(col: Column | str) -> Column:
    """UTC timestamp from 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd' (midnight), else null.

    The text carries no zone, so an explicit UTC offset is appended: the
    result does not depend on the session time zone.
    """
    c = _c(col)
    utc = F.lit("+00:00")
    return F.coalesce(
        F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
               F.try_to_timestamp(F.concat(c, utc), F.lit("yyyy-MM-dd HH:mm:ssXXX"))),
        F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
               F.try_to_timestamp(F.concat(c, F.lit(" 00:00:00"), utc), F.lit("yyyy-MM-dd HH:mm:ssXXX"))),
    )


def whole_stars(col: Column | str) -> Column:
    """Stars as int when a whole number from 1 to 5, else null."""
    c = _c(col)
    return F.when((c >= 1) & (c <= 5) & (c == F.floor(c)), c.cast("int"))


def digits_int(col: Column | str) -> Column:
    """Integer value of text made of digits only, else null (so '(X)' and '250,000+' are null)."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("int"))


def price_range(attributes: Column | str) -> Column:
    """RestaurantsPriceRange2 trimmed and read as an integer, or 0 when absent or not an integer."""
    raw = F.trim(_c(attributes).getField("RestaurantsPriceRange2"))
    return F.coalesce(F.when(raw.rlike(r"^[+-]?[0-9]+$"), raw.try_cast("int")), F.lit(0))


def state_code(state_name: Column | str) -> Column:
    """Lower-case code of a served state's full name (any case), else null."""
    pairs = []
    for name, code in STATE_NAME_CODES.items():
        pairs += [F.lit(name), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), F.lower(_c(state_name)))


def sanitize(col: Column | str) -> Column:
    """Delete every character other than ASCII letters, digits, space and comma; null stays null."""
    return F.regexp_replace(_c(col), SANITIZE_DROP, "")


def word_runs(col: Column | str) -> Column:
    """Maximal runs of ASCII letters and digits, in text order; null gives an empty array."""
    return F.coalesce(F.regexp_extract_all(_c(col), F.lit(WORD_RUN), 0),
                      F.array().cast("array<string>"))


def whitespace_words(col: Column | str) -> Column:
    """Lower-case, split at every single space; leading and inner empties kept, trailing dropped.

    Same words as ``pyspark.ml.feature.Tokenizer`` gives for sanitised text,
    which holds no whitespace other than spaces.
    """
    lowered = F.lower(F.coalesce(_c(col), F.lit("")))
    # Trailing spaces produce the trailing empties that the tokenizer drops;
    # a text of only spaces therefore yields no words, while '' yields [''].
    trimmed = F.regexp_replace(lowered, r" +$", "")
    return F.when((F.length(lowered) > 0) & (F.length(trimmed) == 0),
                  F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = 6371.0) -> Column:
    """Great-circle distance between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
