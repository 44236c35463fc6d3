"""Aggregate expressions used by the reports.

Returns are already rounded to 2 places, so their sum is exact in decimal(38,2). Means are
computed as that exact sum divided by the count: the result does not depend on how Spark
splits the partial aggregation, so a mean that falls on a rounding tie always rounds the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricepanel.functions.columns import col_of


def exact_sum(exact: Column, of: Column) -> Column:
    """Sum of the decimals `exact`, each computed from a value of `of`; NULL unless every value has its decimal.

    Wrong prices can give returns beyond what a decimal holds. Their sum must not silently lack them.
    """
    return F.when(F.count(exact) == F.count(of), F.try_sum(exact))


def exact_mean(r: Column | str) -> Column:
    """Mean of the non-NULL values of a 2-place column, from an exact decimal sum; NULL without values.

    Values beyond a decimal's range are averaged as doubles.
    """
    c = col_of(r)
    total = exact_sum(c.try_cast("decimal(38,2)"), c)
    return F.coalesce(F.try_divide(total.cast("double"), F.count(c)), F.avg(c))


def mean_2dp(r: Column | str) -> Column:
    """exact_mean rounded to 2 places, half away from zero."""
    return F.round(exact_mean(r), 2)


def exact_stddev(r: Column | str) -> Column:
    """Sample standard deviation of a 2-place column from exact decimal sums; NULL below two values.

    n * sum(x^2) - sum(x)^2 is exact, so the result does not depend on partitioning. Should any decimal
    overflow (values beyond 1e16), Spark's floating-point stddev_samp over all values is used instead.
    """
    c = col_of(r)
    d = c.try_cast("decimal(38,2)")
    n = F.count(c)
    sq = exact_sum(F.try_multiply(d, d), c)
    s = exact_sum(d, c)
    num = F.try_subtract(F.try_multiply(n.cast("decimal(20,0)"), sq), F.try_multiply(s, s)).cast("double")
    exact = F.sqrt(num / (n.cast("double") * (n - 1).cast("double")))
    return F.when(n >= 2, F.coalesce(exact, F.stddev_samp(c)))


def stddev_2dp(r: Column | str) -> Column:
    """Sample standard deviation of the non-NULL values, 2 places; NULL below two values."""
    return F.round(exact_stddev(r), 2)


def return_profile(r: Column | str = "return_pct", with_count: bool = True) -> list[Column]:
    """mean_return_pct, volatility_pct and (optionally) observations of a return column.

    observations counts every row of the group, NULL returns included.
    """
    aggs = [mean_2dp(r).alias("mean_return_pct"), stddev_2dp(r).alias("volatility_pct")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("observations"))
    return aggs


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over the rows where both are non-NULL.

    NULL below two pairs or when either side is constant; never raises under ANSI mode.
    """
    xc, yc = col_of(x), col_of(y)
    denom = F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc))
    corr = F.try_divide(F.regr_sxy(yc, xc), F.when(denom > 0, denom))
    return F.when(F.regr_count(yc, xc) >= 2, corr)


def exact_comoments(x: Column | str, y: Column | str) -> list[Column]:
    """Aggregate columns over the rows where both 2-place columns are non-NULL.

    _n, _sx, _sy, _sxx, _syy and _sxy are exact decimal sums, NULL if any value overflows. _dxx, _dyy and _dxy
    are centred sums in doubles, for that case.
    """
    xc, yc = col_of(x), col_of(y)
    both = xc.isNotNull() & yc.isNotNull()
    px, py = F.when(both, xc), F.when(both, yc)
    dx, dy = px.try_cast("decimal(38,2)"), py.try_cast("decimal(38,2)")
    return [
        F.count(px).alias("_n"),
        exact_sum(dx, px).alias("_sx"),
        exact_sum(dy, px).alias("_sy"),
        exact_sum(F.try_multiply(dx, dx), px).alias("_sxx"),
        exact_sum(F.try_multiply(dy, dy), px).alias("_syy"),
        exact_sum(F.try_multiply(dx, dy), px).alias("_sxy"),
        F.regr_sxx(yc, xc).alias("_dxx"),
        F.regr_syy(yc, xc).alias("_dyy"),
        F.regr_sxy(yc, xc).alias("_dxy"),
    ]


def _centred(sa: str, sb: str, sab: str, double: str) -> Column:
    """n * sab - sa * sb as a double: exact in decimal, or from the centred sum in doubles."""
    n = F.col("_n").cast("decimal(20,0)")
    exact = F.try_subtract(F.try_multiply(n, F.col(sab)), F.try_multiply(F.col(sa), F.col(sb))).cast("double")
    return F.coalesce(exact, F.col("_n") * F.col(double))


def comoment_stats() -> dict[str, Column]:
    """covariance, slope (y on x) and correlation from the columns of exact_comoments.

    The centred sums are exact, so results do not depend on how the rows were partitioned.
    covariance is NULL below two pairs; slope and correlation also when a side is constant.
    """
    n = F.col("_n")
    cxy = _centred("_sx", "_sy", "_sxy", "_dxy")
    cxx = _centred("_sx", "_sx", "_sxx", "_dxx")
    cyy = _centred("_sy", "_sy", "_syy", "_dyy")
    two = n >= 2
    return {
        "covariance": F.when(two, cxy / (n.cast("double") * (n - 1).cast("double"))),
        "slope": F.when(two & (cxx > 0), cxy / cxx),
        "correlation": F.when(two & (cxx > 0) & (cyy > 0), cxy / (F.sqrt(cxx) * F.sqrt(cyy))),
    }
