"""Exact top-k inner-product search, with a ball tree per shard and shared pruning thresholds."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotorlake.llm import arrays, ball_tree
from rotorlake.llm.corpus import read_corpus
from rotorlake.llm.storage import store, temporary_store
from rotorlake.sources.tables import create_local_df

# Below this squared norm, the inner product of two vectors cannot overflow int64.
_MAX_SQUARED_NORM = 9e18

# Each round multiplies the shards searched by this factor, yielding about factor * k new hits.
_ROUND_GROWTH_FACTOR = 8

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantise_embeddings(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantise each component x of `embedding` to floor(scale * x); return `vec_id` and `vector`.

    Vectors are dropped if they are null, contain a null or non-finite component, or have a norm
    large enough for a score to overflow int64.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid = embeddings.filter(squared_norm < _MAX_SQUARED_NORM)
    return valid.select(
        "vec_id", F.transform(scaled, lambda x: F.floor(x)).alias("vector")
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    valid = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid = valid.dropna().filter(F.forall("vector", lambda x: x.isNotNull()))
    return valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[arrays.expand_counts(lengths)] = vectors.flatten().to_numpy()
    return matrix


def _search_shard(
    k: int, leaf_rows: int, queries: pa.Table, shard: pa.Table
) -> pa.Table:
    columns = [np.empty(0, np.int64)] * 3
    if len(queries) and len(shard):
        query_vecs = _to_matrix(queries["vector"])
        shard_vecs = _to_matrix(shard["vector"])
        dim = min(query_vecs.shape[1], shard_vecs.shape[1])
        query_ids = queries["query_id"].to_numpy()
        query_vecs = query_vecs[:, :dim]
        shard_vecs = shard_vecs[:, :dim]
        thresholds = queries["floor"].fill_null(ball_tree.NO_SCORE).to_numpy()
        search = ball_tree.TopKSearch(query_ids, query_vecs, thresholds, k)
        search.visit(
            ball_tree.build(shard_vecs, leaf_rows),
            shard["vec_id"].to_numpy(),
            shard_vecs,
        )
        hit_idx = np.nonzero(search.best_scores > ball_tree.NO_SCORE)
        columns = [
            query_ids[hit_idx[0]],
            search.best_ids[hit_idx],
            search.best_scores[hit_idx],
        ]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _explode_range(start: int, end: int) -> Column:
    return F.explode(F.sequence(F.lit(start).cast("bigint"), F.lit(end - 1)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
    leaf_rows: int = 128,
) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`. A task searches one shard of about
    `shard_rows` candidates for one block of about `block_rows` queries. Shards are searched in
    rounds of increasing size, and each query's kth best score so far prunes the next round.

    A query never matches its own id, ties go to the smaller id, and all candidates are returned if
    there are fewer than `k`. Rows with a null id, vector or component are dropped. Rows are
    deduplicated by id, keeping the lexicographically greatest vector. Shorter or empty vectors are
    zero-padded. Other columns are ignored, and empty input gives an empty result.
    """
    spark = queries.sparkSession
    search = partial(_search_shard, k, leaf_rows)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    with temporary_store(spark) as store_temp:
        queries = store_temp(
            _deduplicate_vectors(queries).withColumnRenamed("vec_id", "query_id")
        )
        candidates = store_temp(_deduplicate_vectors(candidates))
        n_blocks = queries.count() // block_rows + 1
        n_shards = candidates.count() // shard_rows + 1
        queries = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), n_blocks))
        candidates = candidates.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), n_shards)
        )
        top_k, start, end = (
            create_local_df(spark, [], f"{_HITS_SCHEMA}, rank int"),
            0,
            1,
        )
        while start < n_shards:
            thresholds = top_k.filter(F.col("rank") == k).selectExpr(
                "query_id", "score AS floor"
            )
            round_queries = queries.join(thresholds, "query_id", "left").withColumn(
                "shard", _explode_range(start, end)
            )
            round_shards = candidates.filter(F.col("shard").between(start, end - 1))
            cogrouped = round_queries.groupBy("shard", "block").cogroup(
                round_shards.withColumn("block", _explode_range(0, n_blocks)).groupBy(
                    "shard", "block"
                )
            )
            hits = cogrouped.applyInArrow(
                lambda block, shard: search(block, shard), _HITS_SCHEMA
            )
            ranked = hits.union(top_k.drop("rank")).withColumn(
                "rank", F.row_number().over(by_score)
            )
            top_k = (store if end >= n_shards else store_temp)(
                ranked.filter(F.col("rank") <= k)
            )
            start, end = end, min(end * _ROUND_GROWTH_FACTOR, n_shards)
    return top_k.select("query_id", "rank", "vec_id", "score")


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches among all embeddings for each one whose id is divisible by 20."""
    vectors = quantise_embeddings(read_corpus(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors)


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""
