"""Hard negatives for contrastive training, from exact inner products.

Components are whole numbers. Several candidates' components, biased to be
non-negative, sit in separated fields of one wide integer, so one multiplication by an
anchor's component serves them all, and the sum over all components holds each
candidate's exact product in its own field (Kronecker substitution). Fields are as wide
as the largest sum can get. Packed sums stay below 2**53, where double-precision matrix
products are exact; components too large for that are multiplied as unbounded integers.

Anchors are matched with all rows, block by block: every pair of blocks is a group of
bounded size that keeps its best rows per anchor, and the groups' bests are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seisflow.llm.common import staged

POSITIVES, NEGATIVES = 5, 10
LOWEST, HIGHEST = 30, 90  # a negative's score in per cent of the positive's
SCALE = 256
ANCHOR_BLOCK, CANDIDATE_BLOCK = 8192, 32768
ANCHOR_STRIP, CANDIDATE_STRIP = 512, 2048  # multiplied at once
EXACT_BITS = 53
SCORE_LIMIT = 1 << 56  # greater scores stop here, so that 100 times a score fits 64 bits
LAST = (1 << 63) - 1


def components(vectors: pa.Array) -> np.ndarray:
    """One row of whole numbers a vector, held as doubles; shorter vectors end in zeros."""
    lists = vectors.to_pylist()
    out = np.zeros((len(lists), max(map(len, lists), default=0)))
    for row, values in zip(out, lists):
        row[:len(values)] = values
    return np.floor(SCALE * out)


def inner_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The exact inner product of every anchor (row) with every candidate (column)."""
    n = max(anchors.shape[1], candidates.shape[1])
    a, c = (np.pad(x, ((0, 0), (0, n - x.shape[1]))) for x in (anchors, candidates))
    if 0 in (len(a), len(c), n):
        return np.zeros((len(a), len(c)), np.int64)
    bias_a, bias_c = int(-min(0, a.min())), int(-min(0, c.min()))
    field = (n * (int(a.max()) + bias_a) * (int(c.max()) + bias_c)).bit_length()
    if field > EXACT_BITS:
        whole = np.frompyfunc(int, 1, 1)
        return np.clip(whole(a) @ whole(c).T, -SCORE_LIMIT, SCORE_LIMIT).astype(np.int64)
    a, c = a + bias_a, c + bias_c
    fields = EXACT_BITS // max(1, field)
    padded = np.pad(c, ((0, -len(c) % fields), (0, 0)))
    packed = sum(np.ldexp(padded[k::fields], k * field) for k in range(fields))
    sums = (a @ packed.T).astype(np.int64)
    out = np.empty((len(a), len(padded)), np.int64)
    for k in range(fields):
        out[:, k::fields] = sums >> (k * field) & (1 << field) - 1
    # The biases p and q add themselves: (a + p)(c + q) = ac + q(a + p) + p(c + q) - pq, summed over the components.
    out = out[:, :len(c)]
    out -= (bias_c * a.sum(1) - n * bias_a * bias_c).astype(np.int64)[:, None]
    out -= (bias_a * c.sum(1)).astype(np.int64)[None, :]
    return out


def _best(anchor: np.ndarray, score: np.ndarray, order: np.ndarray, row: np.ndarray, count: int) -> np.ndarray:
    """Positions of the first ``count`` pairs of each anchor, the greatest scores first and then by ``order``."""
    by = np.lexsort((row, order, -score, anchor))
    first = np.searchsorted(anchor[by], anchor[by])
    return by[np.arange(len(by)) - first < count]


def best_in_band(scores: Iterator[tuple[int, np.ndarray, np.ndarray]], low: np.ndarray, high: np.ndarray,
                 order: np.ndarray, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, candidate, score) of each anchor's best ``count`` candidates with low <= score <= high.

    ``scores`` gives strips of candidates: where the strip starts, the scores, and which pairs may count.
    """
    low = low.copy()
    anchor, candidate, score = (np.empty(0, np.int64) for _ in range(3))
    for at, strip, allowed in scores:
        a, c = np.nonzero(allowed & (strip >= low[:, None]) & (strip <= high[:, None]))
        if not len(a):
            continue
        anchor, candidate, score = np.append(anchor, a), np.append(candidate, c + at), np.append(score, strip[a, c])
        kept = _best(anchor, score, order[candidate], rows[candidate], count)
        anchor, candidate, score = anchor[kept], candidate[kept], score[kept]
        # Whoever has enough candidates takes no worse ones from the next strips.
        last = np.flatnonzero(np.bincount(anchor, minlength=len(low)) == count)
        low[last] = score[np.searchsorted(anchor, last, side="right") - 1]
    return anchor, candidate, score


def strips(n: int) -> Iterator[slice]:
    """Ranges of candidates, short ones first: they soon show how good a candidate must be."""
    at, step = 0, 64
    while at < n:
        yield slice(at, at + step)
        at, step = at + step, min(4 * step, CANDIDATE_STRIP)


def _matcher(count: int, same_label: bool):
    """For one pair of blocks: the best ``count`` candidates of every anchor in each of its bands."""
    schema = pa.schema([("anchor", pa.int64()), ("band", pa.int32()), ("row", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def matched(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(anchors) or not len(candidates):
            return schema.empty_table()
        a_rows, c_rows = anchors["row"].to_numpy(), candidates["row"].to_numpy()
        a_labels, c_labels = anchors["label"].to_numpy(), candidates["label"].to_numpy()
        order = candidates["vec_id"].fill_null(LAST).to_numpy()
        a_values, c_values = components(anchors["embedding"]), components(candidates["embedding"])
        bands = anchors["bands"].to_pylist()
        tables = []
        for top in range(0, len(anchors), ANCHOR_STRIP):
            some = slice(top, top + ANCHOR_STRIP)
            products = []
            for part in strips(len(candidates)):
                same = a_labels[some, None] == c_labels[None, part]
                allowed = same & (a_rows[some, None] != c_rows[None, part]) if same_label else ~same
                products.append((part.start, inner_products(a_values[some], c_values[part]), allowed))
            own = bands[some]
            for band in range(max(map(len, own))):
                # An anchor without this band gets one that holds nothing.
                low, high = np.array([(b[band]["low"], b[band]["high"]) if band < len(b) else (1, 0) for b in own], np.int64).T
                anchor, candidate, score = best_in_band(iter(products), low, high, order, c_rows, count)
                tables.append(pa.table([a_rows[some][anchor], np.full(len(anchor), band, np.int32), c_rows[candidate],
                                        candidates["vec_id"].take(candidate), score], schema=schema))
        return pa.concat_tables(tables) if tables else schema.empty_table()

    return matched


def _into_blocks(anchors: DataFrame, candidates: DataFrame, same_label: bool) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``across`` and ``down``, the numbers of blocks that the anchors and the candidates they meet fill."""
    def blocks(size: int) -> Column:
        return F.ceil(F.count(F.lit(1)) / F.lit(size)).cast("int")

    across, down = blocks(ANCHOR_BLOCK).alias("across"), blocks(CANDIDATE_BLOCK).alias("down")
    if not same_label:
        sizes = {"across": F.lit(anchors.agg(across).first()[0]), "down": F.lit(candidates.agg(down).first()[0])}
        return anchors.withColumns(sizes), candidates.withColumns(sizes)
    # One row a label, written first so that the joins know how small it is.
    labels = staged(anchors.groupBy("label").agg(across).join(candidates.groupBy("label").agg(down), "label"), "block-sizes")
    return anchors.join(labels, "label"), candidates.join(labels, "label")


def best_matches(anchors: DataFrame, candidates: DataFrame, count: int, same_label: bool) -> DataFrame:
    """(anchor, band, rank, row, vec_id, score): the best ``count`` rows of ``candidates`` for every band of every anchor.

    Both tables hold row (unique), vec_id, label and embedding, and ``anchors`` also bands,
    an array of (low, high). With ``same_label`` only other rows of the anchor's label count,
    otherwise only rows of other labels. Higher scores come first, and of equal ones the
    smaller vec_id.
    """
    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    def one(blocks: str) -> Column:
        return F.pmod(F.xxhash64("row"), blocks).cast("int")

    left, right = _into_blocks(anchors, candidates, same_label)
    left = left.where("down > 0").withColumn("x", one("across")).withColumn("y", every("down"))
    right = right.where("across > 0").withColumn("y", one("down")).withColumn("x", every("across"))
    group = F.col("label") if same_label else F.lit(0).cast("long")
    # Both sides may come from the same table; columns named anew tell them apart.
    names = [group.alias("group"), *(F.col(name).alias(name) for name in ("x", "y", "row", "vec_id", "label", "embedding"))]
    pairs = left.select(*names, "bands").groupBy("group", "x", "y").cogroup(right.select(*names).groupBy("group", "x", "y"))
    found = pairs.applyInArrow(_matcher(count, same_label), "anchor long, band int, row long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "band").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's positives.

    ``embeddings`` holds vec_id, embedding and label; ``is_anchor`` picks the anchors. A
    component x counts as floor(256 x), and a row's score is its inner product with the
    anchor. An anchor's positives are its best rows of the same label; for each, the best
    rows of other labels are returned that score ``lowest`` to ``highest`` per cent of it.
    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score.

    Rows with a null label or vector, or a component that is null or not finite, take no
    part. Missing components at the end of shorter vectors count as zeros. Rows that repeat
    a vec_id are rows of their own; one without a vec_id comes last among equal scores. All
    rows of a label may be fewer than asked for, and then all are taken. Scores beyond 2**56
    stop there. Other columns are ignored; an empty table gives an empty result.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = embeddings.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~odd)
    rows = staged(usable.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.col("label").cast("long"),
                                "embedding", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "embeddings")
    anchors = rows.where("is_anchor").drop("is_anchor")
    candidates = rows.drop("is_anchor")

    def band(low: Column, high: Column) -> Column:
        return F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))

    everything = F.array(band(F.lit(-SCORE_LIMIT), F.lit(SCORE_LIMIT)))
    best = staged(best_matches(anchors.withColumn("bands", everything), candidates, positives, True), "positives")
    # The whole numbers n with lowest * score <= 100 * n <= highest * score.
    score = F.col("score")
    near = band(F.expr(f"-(-{lowest} * score - pmod(-{lowest} * score, 100)) div 100"), F.expr(f"({highest} * score - pmod({highest} * score, 100)) div 100"))
    positive = F.struct("rank", F.col("vec_id").alias("positive_id"), score.alias("positive_score"), near.alias("band"))
    wanted = best.groupBy("anchor").agg(F.array_sort(F.collect_list(positive)).alias("positives"))
    asked = staged(anchors.join(wanted, F.col("row") == F.col("anchor")).drop("anchor"), "anchors")
    found = best_matches(asked.withColumn("bands", F.col("positives.band")), candidates, negatives, False)
    known = asked.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"), F.posexplode("positives").alias("band", "positive"))
    return found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(known, ["anchor", "band"]).select(
        "anchor_id", "positive.positive_id", "rank", "negative_id", "positive.positive_score", "negative_score")
