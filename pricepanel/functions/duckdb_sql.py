"""Text helpers that spell the library's rules in DuckDB SQL, for the reference SQL beside each job.

DuckDB rounds binary doubles while Spark rounds their shortest decimal text half away from zero,
so rounding goes through VARCHAR and DECIMAL. Means use an exact DECIMAL sum, as the Spark side does.
"""

from __future__ import annotations


def rnd(expr: str, places: int) -> str:
    """round(expr, places), half away from zero on the value's decimal text, as Spark's round."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,20)), {places}) AS DOUBLE)"


def mean(expr: str) -> str:
    """Exact mean of a 2-place column: DECIMAL sum divided by the count; NULL without values."""
    return f"(CAST(sum(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,2))) AS DOUBLE) / nullif(count({expr}), 0))"


def mean2(expr: str) -> str:
    return rnd(mean(expr), 2)


def std(expr: str) -> str:
    """Sample standard deviation of a 2-place column from exact DECIMAL sums."""
    d = f"CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,2))"
    num = f"CAST(CAST(count({expr}) AS DECIMAL(38,0)) * sum({d} * {d}) - sum({d}) * sum({d}) AS DOUBLE)"
    return f"CASE WHEN count({expr}) >= 2 THEN sqrt({num} / (CAST(count({expr}) AS DOUBLE) * CAST(count({expr}) - 1 AS DOUBLE))) END"


def std2(expr: str) -> str:
    return rnd(std(expr), 2)


def pct(new: str, base: str, places: int = 2) -> str:
    """round((new - base) / base * 100, places); NULL on a zero base."""
    return rnd(f"(({new}) - ({base})) / nullif({base}, 0) * 100", places)


def corr(x: str, y: str) -> str:
    """Pearson correlation over complete pairs, NULL below two pairs or with a constant side."""
    return (
        f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
        f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"
    )


def parse_date(expr: str) -> str:
    head = f"substr({expr}, 1, 10)"
    return (
        f"CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({head}, '%Y-%m-%d') AS DATE) END"
    )


def nan_null(expr: str) -> str:
    return f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"


def asset(path: str) -> str:
    return f"regexp_replace(regexp_replace(regexp_extract({path}, '[^/]*$'), '^coin_', ''), '\\.csv$', '')"


def day_name(dow: str) -> str:
    return f"(['Domingo','Segunda','Terça','Quarta','Quinta','Sexta','Sábado'])[{dow}]"


def month_name(month: str) -> str:
    return (
        "(['Janeiro','Fevereiro','Março','Abril','Maio','Junho','Julho','Agosto','Setembro',"
        f"'Outubro','Novembro','Dezembro'])[{month}]"
    )


# Typed price lines: feed and asset from the file, dates parsed, NaN as NULL.
TYPED_LINES = f"""
SELECT f.feed_id, {asset('l.path')} AS asset, l.path, l.line_no, l.arrived_at,
       {parse_date('l.date')} AS date,
       {nan_null('l.sno')} AS sno, l.name, l.symbol,
       {nan_null('l.high')} AS high, {nan_null('l.low')} AS low, {nan_null('l.open')} AS open,
       {nan_null('l.close')} AS close, {nan_null('l.volume')} AS volume,
       {nan_null('l.marketcap')} AS marketcap
FROM price_lines l JOIN price_files f ON l.path = f.path
"""

# The feature table: one line per feed, asset and date, then lag, returns and calendar labels.
FEATURES = f"""
WITH typed AS ({TYPED_LINES}),
winners AS (
  SELECT * FROM typed WHERE date IS NOT NULL AND close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY feed_id, asset, date ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in
    ("arrived_at", "line_no", "close", "high", "low", "open", "volume", "marketcap", "sno", "name", "symbol"))}) = 1
),
lagged AS (
  SELECT *, lag(close) OVER (PARTITION BY feed_id, asset ORDER BY date) AS prev_close FROM winners
)
SELECT feed_id, asset, date, sno, name, symbol, high, low, open, close, volume, marketcap,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, CAST(day(date) AS INTEGER) AS day,
       {day_name('dayofweek(date) + 1')} AS day_name, {month_name('month(date)')} AS month_name,
       prev_close, {pct('close', 'prev_close')} AS return_pct, {pct('high', 'low')} AS range_pct
FROM lagged
"""


def over_features(body: str) -> str:
    """A full statement: `body` may read the feature table as `features`."""
    return f"WITH features AS ({FEATURES})\n{body}"


def comoments(x: str, y: str) -> str:
    """Exact decimal co-moment sums over complete pairs, as columns _n, _sx, _sy, _sxx, _syy, _sxy."""
    dx = f"CASE WHEN {x} IS NOT NULL AND {y} IS NOT NULL THEN CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,2)) END"
    dy = f"CASE WHEN {x} IS NOT NULL AND {y} IS NOT NULL THEN CAST(CAST({y} AS VARCHAR) AS DECIMAL(38,2)) END"
    return (
        f"count({dx}) AS _n, sum({dx}) AS _sx, sum({dy}) AS _sy, sum(({dx}) * ({dx})) AS _sxx, "
        f"sum(({dy}) * ({dy})) AS _syy, sum(({dx}) * ({dy})) AS _sxy"
    )


def centred(a: str, b: str, ab: str) -> str:
    return f"CAST(CAST(_n AS DECIMAL(38,0)) * {ab} - {a} * {b} AS DOUBLE)"


COVARIANCE = f"CASE WHEN _n >= 2 THEN {centred('_sx', '_sy', '_sxy')} / (CAST(_n AS DOUBLE) * CAST(_n - 1 AS DOUBLE)) END"
SLOPE = (
    f"CASE WHEN _n >= 2 AND {centred('_sx', '_sx', '_sxx')} > 0 "
    f"THEN {centred('_sx', '_sy', '_sxy')} / {centred('_sx', '_sx', '_sxx')} END"
)
CORRELATION = (
    f"CASE WHEN _n >= 2 AND {centred('_sx', '_sx', '_sxx')} > 0 AND {centred('_sy', '_sy', '_syy')} > 0 "
    f"THEN {centred('_sx', '_sy', '_sxy')} / sqrt({centred('_sx', '_sx', '_sxx')} * {centred('_sy', '_sy', '_syy')}) END"
)
