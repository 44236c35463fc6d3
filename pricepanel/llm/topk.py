"""Exact nearest vectors by integer inner product."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.llm.storage import stored

#: Vectors and queries that a task scores against each other. Vectors are copied once for each block of queries.
BLOCK_VECTORS, BLOCK_QUERIES = 2048, 1 << 16
#: Queries whose score arrays are filled together.
TOGETHER = 64


def _matrix(rows: pa.Table, width: int) -> np.ndarray:
    """The weights of `rows` as columns per component; missing components are 0."""
    weights = rows.column("weights").combine_chunks()
    lengths = pa.compute.list_value_length(weights).to_numpy()
    out = np.zeros((len(lengths), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = weights.flatten().to_numpy()
    return out


def best_in_block(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The k best of `vectors` for each of `queries` (vec_id, weights each), ties to the smaller vec_id.

    Components are taken one at a time: each query that has one adds its weight times the
    component's postings to its array of scores. Postings that reach most vectors are kept dense.
    Of vectors that share a vec_id, the best score counts.
    """
    vectors = vectors.sort_by("vec_id")
    names, asked = vectors.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
    width = max(pa.compute.max(pa.compute.list_value_length(t.column("weights"))).as_py() or 0 for t in (vectors, queries))
    columns, wanted = np.ascontiguousarray(_matrix(vectors, width).T), _matrix(queries, width)
    distinct, starts = np.unique(names, return_index=True)
    postings = [np.flatnonzero(column) for column in columns]
    found = []
    for begin in range(0, len(asked), TOGETHER):
        ids, weights = asked[begin : begin + TOGETHER], wanted[begin : begin + TOGETHER]
        scores = np.zeros((len(ids), len(names)), dtype=np.int64)
        for component, rows in enumerate(postings):
            having = np.flatnonzero(weights[:, component])
            if 2 * len(rows) > len(names) and 2 * len(having) > len(ids):
                scores += np.multiply.outer(weights[:, component], columns[component])
            elif len(rows) and len(having):
                scores[np.ix_(having, rows)] += np.multiply.outer(weights[having, component], columns[component, rows])
        if len(distinct) < len(names):
            scores = np.maximum.reduceat(scores, starts, axis=1)
        for query, score in zip(ids, scores):
            others = distinct != query
            score, other_names = score[others], distinct[others]
            if len(score) > k:
                best = np.flatnonzero(score >= np.partition(score, -k)[-k])
            else:
                best = np.arange(len(score))
            best = best[np.argsort(-score[best], kind="stable")[:k]]
            found.append((np.full(len(best), query), other_names[best], score[best]))
    query_id, vec_id, score = (np.concatenate(part) for part in zip(*found))
    return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})


def top_neighbours(embeddings: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """For each vector of `embeddings` (vec_id, embedding) where `is_query`, the k others that score best.

    Components become floor(scale * x); the score is the inner product of these integers, as a long.
    A shorter vector's missing components are 0. Ties go to the smaller vec_id. Vectors that are
    null or hold a null or non-finite component take no part, nor do rows without a vec_id. Rows
    that share a vec_id count as one, with the best score that any of their vectors reaches.

    Every query meets every vector, in blocks: block pairs are scored in parallel, and only k rows a
    query and block go on. Columns: query_id, rank (from 1), vec_id, score.
    """
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))  # NaN is larger than any number
    vectors = stored(
        embeddings.where(F.col("vec_id").isNotNull() & F.forall("embedding", finite))
        .withColumn("weights", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")))
        .select("vec_id", "weights")
        .distinct(),
        "topk",
    )
    queries = vectors.where(is_query)
    pieces = {"vectors": math.ceil(vectors.count() / BLOCK_VECTORS), "queries": math.ceil(queries.count() / BLOCK_QUERIES)}

    def blocks(rows: DataFrame, own: str, other: str) -> DataFrame:
        """`rows` in hashed blocks, one copy for each block of the other side."""
        every = F.explode(F.sequence(F.lit(0), F.lit(max(pieces[other], 1) - 1)))
        return rows.withColumns({own: F.pmod(F.xxhash64("vec_id", "weights"), F.lit(max(pieces[own], 1))).cast("int"), other: every}).groupBy("vectors", "queries")

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
        return best_in_block(left, right, k)

    scored = (
        blocks(vectors, "vectors", "queries")
        .cogroup(blocks(queries, "queries", "vectors"))
        .applyInArrow(score, "query_id long, vec_id long, score long")
    )
    scored = scored.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
