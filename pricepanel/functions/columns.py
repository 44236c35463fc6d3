"""Column expressions shared by every job: date parsing, cleaning, calendar labels.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese weekday labels, Sunday first (Spark's dayofweek: 1 = Sunday ... 7 = Saturday).
DAY_NAMES_PT = ["Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado"]

# Portuguese month labels, January first.
MONTH_NAMES_PT = [
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
]

# English labels, offered as an alternative locale.
DAY_NAMES_EN = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
MONTH_NAMES_EN = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

_LABELS = {
    "pt": (DAY_NAMES_PT, MONTH_NAMES_PT),
    "en": (DAY_NAMES_EN, MONTH_NAMES_EN),
}

DATE_HEAD_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

NUMERIC_FIELDS = ["high", "low", "open", "close", "volume", "marketcap"]


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: Column | str) -> Column:
    """Date of a text cell: its first 10 characters when they form a valid yyyy-MM-dd date.

    '2021-01-30 23:59:59', '2021-01-30T00:00:00Z' and '2021-01-30' give 2021-01-30;
    '30/01/2021', '2021-02-30', empty text and NULL give NULL. Never raises.
    """
    head = F.substring(col_of(c), 1, 10)
    return F.when(head.rlike(DATE_HEAD_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))


def nan_to_null(c: Column | str) -> Column:
    """A double with NaN turned into NULL."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def file_name_of(path: Column | str) -> Column:
    """Last segment of a '/'-separated path."""
    return F.substring_index(col_of(path), "/", -1)


def asset_of(path: Column | str) -> Column:
    """Asset key of a price file: its file name without a leading 'coin_' and a trailing '.csv'."""
    name = file_name_of(path)
    return F.regexp_replace(F.regexp_replace(name, r"^coin_", ""), r"\.csv$", "")


def day_name(day_of_week: Column | str, locale: str = "pt") -> Column:
    """Weekday label for 1 = Sunday ... 7 = Saturday; NULL outside that range."""
    days, _ = _LABELS[locale]
    return F.try_element_at(F.array(*[F.lit(d) for d in days]), col_of(day_of_week))


def month_name(month: Column | str, locale: str = "pt") -> Column:
    """Month label for 1 ... 12; NULL outside that range."""
    _, months = _LABELS[locale]
    return F.try_element_at(F.array(*[F.lit(m) for m in months]), col_of(month))


def pct_change(new: Column | str, base: Column | str, places: int = 2) -> Column:
    """round((new - base) / base * 100, places), half away from zero; NULL on a zero base or NULL operand.

    The order of operations is fixed (subtract, divide, scale, round) so results are reproducible.
    """
    return F.round(F.try_divide(col_of(new) - col_of(base), col_of(base)) * 100, places)
