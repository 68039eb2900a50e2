"""Batches of documents of similar length, with the least padding.

Dynamic programming over the histogram of all lengths chooses where length
buckets end. Documents of a bucket are padded to its longest one, and batches
inside a bucket hold as many documents as fit a budget of padded tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.corpus import numbered, stored

BUCKETS = 16
BATCH_TOKENS = 65_536
#: Lengths up to this are told apart; longer ones are told apart by one part in as many.
EXACT_LENGTHS = 512


def bucket_ends(longest: np.ndarray, count: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """Ends of at most `buckets` buckets that minimise the sum of padded lengths.

    longest and count describe the histogram's classes, in ascending order of length.
    """
    n = len(longest)
    before = np.concatenate([[0.0], np.cumsum(count, dtype=float)])
    best, cuts = np.concatenate([[0.0], np.full(n, np.inf)]), []
    for _ in range(min(buckets, n)):
        now, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        now[0] = 0.0
        for j in range(1, n + 1):
            cost = best[:j] + (before[j] - before[:j]) * longest[j - 1]
            cut[j] = int(cost.argmin())
            now[j] = cost[cut[j]]
        best = now
        cuts.append(cut)
    ends, j = [], n
    for cut in reversed(cuts):
        if j:
            ends.append(int(longest[j - 1]))
            j = cut[j]
    return ends[::-1]


def pack(rows: DataFrame, id_col: str = "doc_id", length_col: str = "length", buckets: int = BUCKETS, budget: int = BATCH_TOKENS, keep: Sequence[str] = ()) -> DataFrame:
    """(id_col, keep, length_col, bucket, padded_length, batch, place) of every row.

    `batch` counts from 0 within a bucket and `place` within a batch. A document longer than the budget is a batch of
    its own. Null lengths count as 0. An empty table gives an empty result. Pass rows without their texts.
    """
    length = F.coalesce(F.col(length_col), F.lit(0)).cast("long")
    rows = stored(rows.select(id_col, *keep, length.alias(length_col)))
    scale = F.greatest(F.floor(F.log2(F.greatest(F.col(length_col), F.lit(1)) / EXACT_LENGTHS)) + 1, F.lit(0)).cast("int")
    step = F.expr(f"shiftright({length_col}, _scale)")
    classes = rows.withColumn("_scale", scale).groupBy("_scale", step.alias("_step")).agg(F.max(length_col).alias("longest"), F.count("*").alias("n"))
    found = sorted((r["longest"], r["n"]) for r in classes.collect())
    ends = bucket_ends(*(np.array(c) for c in zip(*found, strict=True)), buckets) if found else [0]
    bucket = F.size(F.filter(F.array(*map(F.lit, ends)), lambda e: e < F.col(length_col)))
    ranked = numbered(rows.withColumn("bucket", bucket), F.col("bucket"), F.xxhash64(id_col, *keep), F.col(id_col), F.col(length_col))
    first = ranked.groupBy("bucket").agg(F.min("_rank").alias("_first"))
    padded = F.get(F.array(*(F.lit(e).cast("long") for e in ends)), F.col("bucket"))
    placed = ranked.join(F.broadcast(first), "bucket").withColumn("padded_length", padded)
    placed = placed.withColumn("_size", F.greatest(F.expr(f"{budget} div greatest(padded_length, 1)"), F.lit(1))).withColumn("_at", F.col("_rank") - F.col("_first"))
    return placed.select(id_col, *keep, length_col, "bucket", "padded_length", F.expr("_at div _size").alias("batch"), F.expr("_at % _size").alias("place"))
