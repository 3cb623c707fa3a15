"""Market basket analysis over a small catalogue, using binary incidence matrices within each task.

A baskets DataFrame has the column ``items``, an array of distinct bigints. Tasks count by matrix
multiplication and emit only their totals, so baskets are never exploded into pairs or triples.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.plans.actions import pickle_by_value
from clubstats.plans.lineage import materialize

# Limits each task's count matrix to 128 MB.
MAX_CELLS = 16_000_000
ITEMSETS_PER_MATMUL = 512


def find_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int, max_cells: int = MAX_CELLS
) -> DataFrame:
    """Return itemsets of up to ``max_size`` items found in at least ``min_count`` baskets: ``items``, ``n_baskets``.

    Frequent itemsets grow by one item per level. Each level processes its candidates in chunks of
    ``max_cells`` counts, scanning the baskets once per chunk.
    """

    def filter_frequent(counts: DataFrame) -> DataFrame:
        return materialize(counts.where(F.col("n_baskets") >= min_count))

    item_counts = (
        baskets.select(F.explode("items").alias("item")).groupBy("item").count()
    )
    levels = [
        filter_frequent(
            item_counts.select(
                F.array("item").alias("items"), F.col("count").alias("n_baskets")
            )
        )
    ]
    items = np.sort(pc.list_flatten(levels[0].toArrow()["items"]).to_numpy())
    is_ascending = F.element_at("items", -1) > F.element_at("items", -2)
    while len(items) and len(levels) < max_size:
        prefixes = (row["items"] for row in levels[-1].toLocalIterator())
        extensions = []
        while sets := list(islice(prefixes, max(1, max_cells // len(items)))):
            extensions.append(
                filter_frequent(
                    count_extensions(baskets, np.array(sets, np.int64), items).where(
                        is_ascending
                    )
                )
            )
        if not extensions:
            break
        levels.append(reduce(DataFrame.unionByName, extensions))
    return reduce(DataFrame.unionByName, levels)


def count_extensions(
    baskets: DataFrame, sets: np.ndarray, items: np.ndarray
) -> DataFrame:
    """Count the baskets that contain each itemset in ``sets`` extended by each of the sorted ``items``."""
    count_fn = partial(pickle_by_value(_count_batch_extensions), sets=sets, items=items)
    partial_counts = baskets.select("items").mapInArrow(
        count_fn, "items array<long>, n_baskets long"
    )
    return partial_counts.groupBy("items").agg(F.sum("n_baskets").alias("n_baskets"))


def recommend_top_k_items(
    baskets: DataFrame, id_col: str, items: np.ndarray, weights: np.ndarray, k: int
) -> DataFrame:
    """Return the top ``k`` of the sorted ``items`` not already in each basket: ``place``, ``item``, ``score``.

    An item's score is the sum of its column of ``weights`` over the rows of the basket's items.
    """
    top_k_fn = partial(
        pickle_by_value(_select_top_k), items=items, weights=weights, k=k
    )
    return baskets.select(id_col, "items").mapInArrow(
        top_k_fn, f"{id_col} long, place int, item long, score double"
    )


def _build_incidence_matrix(batch: pa.RecordBatch, items: np.ndarray) -> np.ndarray:
    """Build a matrix with one row per basket and one column per item, true where the basket contains the item."""
    basket_idx = pc.list_parent_indices(batch["items"])
    item_idx = pc.index_in(pc.list_flatten(batch["items"]), pa.array(items))
    incidence = np.zeros((batch.num_rows, len(items)), dtype=bool)
    incidence[
        basket_idx.filter(item_idx.is_valid()).to_numpy(),
        item_idx.drop_null().to_numpy(),
    ] = True
    return incidence


def _count_batch_extensions(
    batches: Iterator[pa.RecordBatch], sets: np.ndarray, items: np.ndarray
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(sets), len(items)), dtype=np.int64)
    columns = np.searchsorted(items, sets)
    for batch in batches:
        incidence = _build_incidence_matrix(batch, items)
        for start in range(0, len(sets), ITEMSETS_PER_MATMUL):
            chunk = slice(start, start + ITEMSETS_PER_MATMUL)
            has_itemset = incidence[:, columns[chunk]].all(axis=2)
            counts[chunk] += (
                has_itemset.T.astype(float) @ incidence.astype(float)
            ).astype(np.int64)
    row, column = np.nonzero(counts)
    extensions = pa.FixedSizeListArray.from_arrays(
        np.column_stack([sets[row], items[column]]).ravel(), sets.shape[1] + 1
    )
    yield pa.record_batch(
        [extensions.cast(pa.list_(pa.int64())), counts[row, column]],
        names=["items", "n_baskets"],
    )


def _select_top_k(
    batches: Iterator[pa.RecordBatch], items: np.ndarray, weights: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        incidence = _build_incidence_matrix(batch, items)
        scores = np.where(incidence, -np.inf, incidence.astype(float) @ weights)
        top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        basket_idx, rank = np.nonzero(~np.take_along_axis(incidence, top_k, axis=1))
        item_idx = top_k[basket_idx, rank]
        yield pa.record_batch(
            [
                batch[0].take(basket_idx),
                (rank + 1).astype(np.int32),
                items[item_idx],
                scores[basket_idx, item_idx],
            ],
            names=[batch.schema.names[0], "place", "item", "score"],
        )
