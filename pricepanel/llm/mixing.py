"""Mixing sources to target weights by repeating or leaving out documents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.llm.storage import ROW, numbered, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source whose copies are rounded together.
ROUNDED_TOGETHER = 2000


def rates(tilt: float, size: np.ndarray, most: int) -> np.ndarray:
    """Expected copies, of `most` at most, of documents of relative `size`: 1 at no tilt."""
    with np.errstate(over="ignore", invalid="ignore"):
        odds = np.exp(np.clip(tilt * size, -700, 700))
    return most * odds / (most - 1 + odds)


def fitted_tilt(words: np.ndarray, size: np.ndarray, target: float, most: int) -> float:
    """The tilt at which the rates of documents with `words` in all at each relative `size` take `target` words.

    Of all rates that meet the target, these stay closest to one copy each in relative entropy. The
    tilt minimises the convex dual; Newton's steps find it, kept inside the interval known to hold it.
    """
    if target >= most * words.sum():
        return np.inf
    if target <= 0:
        return -np.inf
    low, high, tilt = -np.inf, np.inf, 0.0
    for _ in range(200):
        rate = rates(tilt, size, most)
        excess = float(words @ rate - target)
        if abs(excess) <= 1e-9 * target:
            break
        low, high = (low, tilt) if excess > 0 else (tilt, high)
        slope = float(words @ (size * rate * (1 - rate / most)))
        step = tilt - excess / slope if slope > 0 else np.nan
        if not low < step < high:
            step = (low + high) / 2 if np.isfinite(low + high) else 2 * tilt - np.sign(excess)
        tilt = step
    return tilt


def rounded_copies(rate: np.ndarray, size: np.ndarray, most: int) -> list[int]:
    """Whole copies near each rate, `most` at most, such that copies times size add up to nearly rates times size.

    Each document takes the copies that bring the sum so far nearest. Given by falling size, smaller
    documents make up for what larger ones leave, and the rest is about the smallest size.
    """
    copies, owed = [], 0.0
    for r, s in zip(rate.tolist(), size.tolist()):
        owed += r * s
        copies.append(min(most, max(0, round(owed / s))) if s else 1)
        owed -= copies[-1] * s
    return copies


def target_words(sources: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """`sources` (source, source_size) with their `target`: shares by weight of all words, none over `most` times its size.

    Weights repeat over the sources in code-point order, null last. What a source can't take goes to
    the others by weight: all that stay below their limit get the same level of words per weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limit = (F.col("source_size") * most).cast("double")
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    filled = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("all_words") - F.coalesce(F.sum("limit").over(filled), F.lit(0.0))) / F.sum("weight").over(rest)
    return (
        sources.withColumns({"place": place, "weight": weight, "limit": limit, "all_words": F.sum("source_size").over(Window.partitionBy())})
        .withColumn("level", level)
        # of the levels that fit the source they start at, the highest fits all
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(Window.partitionBy()))
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")))
        .select("source", "source_size", "documents", "target")
    )


def _size() -> Column:
    """A text's number of words, 0 for null."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """How many `copies` of each of `documents` (doc_id, text, source) a mix with the sources' target words takes.

    A document's size is its number of words, 0 for a null text; see `target_words` for the targets.
    Rates of copies come from entropy balancing, one tilt for each source, and are rounded in groups
    of bounded size so that each source's words come near its target. No document is taken more than
    `most` times. The same rows give the same mix, in any order; repeated rows count one by one.

    Columns: doc_id, source, size, source_size, target, copies, taken (copies times size). An empty
    table gives none.
    """
    return _copies(stored(documents.select("doc_id", "source", _size().alias("size")), "mixing"), weights, most)


def _copies(sized: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """The result of `mix_sources` for stored rows (doc_id, source, size), with any further columns they have.

    Rows of equal size are taken in the order of doc_id and then of the further columns.
    """
    sources = target_words(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents")), weights, most
    )
    source_type = sized.schema["source"].dataType.simpleString()

    def same(name: str) -> Column:
        return F.col(f"s.{name}").eqNullSafe(F.col(f"d.{name}"))

    # documents of one size have one rate, so a source's fit takes no more rows than it has different sizes
    summed = sized.where("size > 0").groupBy("source", "size").agg(F.sum("size").alias("words"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        scale = first.source_size / first.documents
        tilt = fitted_tilt(rows["words"].to_numpy(float), rows["size"].to_numpy() / scale, first.target, most)
        return rows[["source", "source_size", "documents", "target"]].head(1).assign(tilt=tilt / scale)

    fitted = (
        summed.alias("d")
        .join(sources.alias("s"), same("source"))
        .select("s.*", "d.words", "d.size")
        .groupBy("source")
        .applyInPandas(fit, f"source {source_type}, source_size long, documents long, target double, tilt double")
    )
    # a source without words has nothing to fit
    plan = sources.where("source_size = 0").withColumn("tilt", F.lit(0.0)).unionByName(fitted)
    order = ["size", *(c for c in sized.columns if c not in ("source", "size"))]
    part = F.pmod(F.xxhash64("d.doc_id", "d.size"), F.ceil(F.col("documents") / ROUNDED_TOGETHER))

    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order, ascending=False)
        size = rows["size"].to_numpy(float)
        rate = rates(rows["tilt"].iloc[0], size, most) if np.isfinite(rows["tilt"].iloc[0]) else np.full(len(rows), most if rows["tilt"].iloc[0] > 0 else 0.0)
        rows["copies"] = rounded_copies(rate, size, most)
        rows["taken"] = rows["copies"] * rows["size"]
        return rows.drop(columns=["tilt", "part"])

    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in sized.schema)
    return (
        sized.alias("d")
        .join(plan.alias("s"), same("source"))
        .select("d.*", "s.source_size", "s.target", "s.tilt", part.alias("part"))
        .groupBy("source", "part")
        .applyInPandas(deal, f"{columns}, source_size long, target double, copies long, taken long")
    )


def take_mix(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """`documents` as `mix_sources` takes them: each as many times as it has copies, all columns as they were.

    Every row has its own copies, also where rows share a doc_id or have none.
    """
    rows = numbered(documents, "mix-rows")
    # texts are told apart by hash before row numbers are, so the order of rows doesn't change the mix
    sized = rows.select("doc_id", "source", _size().alias("size"), F.xxhash64("text").alias("text_hash"), ROW)
    copies = _copies(stored(sized, "mixing"), weights, most).where("copies > 0").select(ROW, F.col("copies").cast("int").alias("mix_copies"))
    taken = rows.join(copies, ROW).withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_copies")))
    return taken.select(*(rows[c] for c in documents.columns))
