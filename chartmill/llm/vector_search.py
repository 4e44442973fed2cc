"""Exact top-k search by inner product in a vector-approximation file (Weber, Schek and Blott).

The file is a table of pages. A page quantises each dimension into equal-frequency cells, and stores the cell
ids of its vectors separately from the exact values. A search scans the cells, which give lower and upper bounds
on the distance (the negative inner product) of every vector. It then reads exact vectors in order of their lower
bounds, and stops when the next bound is worse than the kth result.

Queries are processed in bounded blocks. Each task searches its pages for a block and emits k rows per query.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, row_number, size, transform, when

from chartmill.llm import arrays
from chartmill.llm.runtime import (
    Fields,
    iter_weighted_blocks,
    rebatch_into_tables,
    map_partitions,
    materialise,
    materialise_parts,
)

_PAGE_SCHEMA = "ids array<bigint>, lows array<bigint>, highs array<bigint>, cells binary, vectors array<bigint>"
_CANDIDATE_SCHEMA = "query int, query_id bigint, vec_id bigint, score bigint"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"

_QUERIES_PER_BATCH = 256
_VALUES_PER_BATCH = 2**21
_INT64_INFO = np.iinfo(np.int64)


def to_fixed_point(vector: Column | str, scale: int) -> Column:
    """Convert each component to ``floor(scale * x)``. Non-finite components become null."""
    return transform(
        vector, lambda x: when(F.abs(x) < float("inf"), floor(x.cast("double") * scale))
    )


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    typed_df = df.select(
        col(vec_id).cast("bigint"), col(vector).cast("array<bigint>")
    ).toDF("id", "vector")
    return typed_df.where("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to a common length of at least 1."""
    values, offsets = arrays.flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.to_numpy()
    return matrix


def _pages(
    bits: int, page_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Fields]:
    for table in rebatch_into_tables(batches, page_rows):
        vectors = _to_padded_matrix(table["vector"].combine_chunks())
        num_cells = min(2**bits, len(vectors))
        order = np.argsort(vectors, axis=0)
        cell_by_rank = np.arange(len(vectors)) * num_cells // len(vectors)
        cells = np.empty(vectors.shape, np.uint8)
        np.put_along_axis(cells, order, cell_by_rank[:, None], axis=0)
        sorted_values = np.take_along_axis(vectors, order, axis=0)
        cell_offsets = np.searchsorted(cell_by_rank, range(num_cells + 1))
        yield {
            "ids": [table["id"].to_numpy()],
            "lows": [sorted_values[cell_offsets[:-1]].ravel()],
            "highs": [sorted_values[cell_offsets[1:] - 1].ravel()],
            "cells": [cells.tobytes()],
            "vectors": [vectors.ravel()],
        }


def build_approximation_file(
    df: DataFrame,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    bits: int = 6,
    page_rows: int = 2048,
) -> DataFrame:
    """Build a paged index of integer vectors, with ``2 ** bits`` cells per dimension, without a shuffle.

    The result is an ordinary table, which can be saved and searched later. Rows with a null id, vector or
    component are dropped, and other columns are ignored.
    """
    if not 1 <= bits <= 8:
        raise ValueError(f"a cell number has 1 to 8 bits, got {bits}")
    return materialise(
        map_partitions(
            _filter_valid_vectors(df, vec_id, vector),
            functools.partial(_pages, bits, page_rows),
            _PAGE_SCHEMA,
        )
    )


class _Page:
    def __init__(self, row: pa.StructScalar):
        self.ids = row["ids"].values.to_numpy()
        self.vectors = row["vectors"].values.to_numpy().reshape(len(self.ids), -1)
        cells = np.frombuffer(row["cells"].as_buffer(), np.uint8).reshape(
            self.vectors.shape
        )
        cell_edges = (
            row[field].values.to_numpy().reshape(-1, cells.shape[1]).astype(float)
            for field in ("lows", "highs")
        )
        lows, highs = (np.take_along_axis(edges, cells, axis=0) for edges in cell_edges)
        # Widen the radii slightly so the bounds stay valid under floating-point rounding.
        self.centres = (lows + highs) / 2
        self.radii = (highs - lows) / 2 + 1e-9 * (abs(lows) + abs(highs))

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds implied by the cells, per query and vector."""
        num_dims = min(queries.shape[1], self.vectors.shape[1])
        weights = queries[:, :num_dims].astype(float)
        approx_scores = weights @ self.centres[:, :num_dims].T
        max_errors = abs(weights) @ self.radii[:, :num_dims].T
        return np.minimum(approx_scores - max_errors, _INT64_INFO.max), np.maximum(
            approx_scores + max_errors, _INT64_INFO.min
        )

    def scores(self, queries: np.ndarray, vector_indices: np.ndarray) -> np.ndarray:
        """Compute the exact score of each query with its paired vector, clamped to the int64 range."""
        num_dims = min(queries.shape[1], self.vectors.shape[1])
        left = queries[:, :num_dims]
        right = self.vectors[vector_indices, :num_dims]
        exact = np.einsum("ij,ij->i", left, right)
        approx = np.einsum("ij,ij->i", left, right, dtype=float)
        return np.where(
            abs(approx - exact) < 2.0**62,
            exact,
            np.where(approx > 0, _INT64_INFO.max, _INT64_INFO.min),
        )


class _TopKSearch:
    """Tracks the running top k for each query in a batch, as rows of (query, id, score) sorted by rank."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, skip_own: bool):
        self.ids = ids
        self.vectors = vectors
        self.k = k
        self.skip_own = skip_own
        self.best = np.zeros((0, 3), np.int64)
        self.kth = np.full(len(ids), -np.inf)

    def _offer(self, candidates: np.ndarray) -> None:
        merged = np.concatenate(
            [self.best, candidates[candidates[:, 2] >= self.kth[candidates[:, 0]]]]
        )
        merged = merged[np.lexsort((merged[:, 1], ~merged[:, 2], merged[:, 0]))]
        ranks = np.arange(len(merged)) - np.searchsorted(merged[:, 0], merged[:, 0]) + 1
        self.best = merged[ranks <= self.k]
        self.kth[merged[ranks == self.k, 0]] = merged[ranks == self.k, 2]

    def visit(self, page: _Page) -> int:
        """Update the top k from a page and return the number of exact vectors read."""
        lower_bounds, upper_bounds = page.bounds(self.vectors)
        is_eligible = (self.ids[:, None] != page.ids) | (not self.skip_own)
        thresholds = self.kth
        if len(page.ids) >= self.k:
            thresholds = np.maximum(
                thresholds,
                np.partition(np.where(is_eligible, lower_bounds, -np.inf), -self.k)[
                    :, -self.k
                ],
            )
        query_indices, vector_indices = np.nonzero(
            is_eligible & (upper_bounds >= thresholds[:, None])
        )
        order = np.lexsort(
            (-upper_bounds[query_indices, vector_indices], query_indices)
        )
        query_indices, vector_indices, ranks = (
            query_indices[order],
            vector_indices[order],
            np.arange(len(query_indices))
            - np.searchsorted(query_indices, query_indices),
        )
        num_reads = 0
        batch_size = self.k
        max_batch_size = max(_VALUES_PER_BATCH // self.vectors.size, 1)
        while len(query_indices):
            in_batch = ranks < min(batch_size, max_batch_size)
            scores = page.scores(
                self.vectors[query_indices[in_batch]], vector_indices[in_batch]
            )
            self._offer(
                np.column_stack(
                    [
                        query_indices[in_batch],
                        page.ids[vector_indices[in_batch]],
                        scores,
                    ]
                )
            )
            is_pending = ~in_batch & (
                upper_bounds[query_indices, vector_indices] >= self.kth[query_indices]
            )
            query_indices = query_indices[is_pending]
            vector_indices = vector_indices[is_pending]
            ranks = ranks[is_pending] - min(batch_size, max_batch_size)
            num_reads = num_reads + len(scores)
            batch_size = 2 * batch_size
        return num_reads


def _search_pages(
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    skip_own: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Fields]:
    query_slices = [
        slice(start, start + _QUERIES_PER_BATCH)
        for start in range(0, len(ids), _QUERIES_PER_BATCH)
    ]
    searches = [
        _TopKSearch(ids[query_slice], vectors[query_slice], k, skip_own)
        for query_slice in query_slices
    ]
    for page in (_Page(row) for batch in batches for row in batch.to_struct_array()):
        for search in searches:
            search.visit(page)
    for query_slice, search in zip(query_slices, searches, strict=True):
        query_indices, vec_ids, scores = search.best.T
        yield {
            "query": query_slice.start + query_indices,
            "query_id": search.ids[query_indices],
            "vec_id": vec_ids,
            "score": scores,
        }


def search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    skip_own: bool = True,
    block_values: int = 2**21,
) -> DataFrame:
    """Return each query's top ``k`` by inner product, as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    With ``skip_own``, rows with the same id as the query are excluded. A block of queries has at most
    ``block_values`` components, which bounds the data sent to every task.

    Ties are broken by the smaller id. Queries with a null id, vector or component are dropped. Shorter or empty
    vectors are zero-padded, and scores are clamped to the int64 range. Duplicate indexed rows remain separate
    candidates, while queries are deduplicated. An empty index or query set gives no rows. Other columns are ignored.
    """
    if k < 1:
        raise ValueError(f"at least one result per query is needed, got {k}")
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )

    def search_block(block: list[Row]) -> DataFrame:
        ids, vectors = zip(*block, strict=True)
        matrix = _to_padded_matrix(pa.array(vectors, pa.list_(pa.int64())))
        candidates = map_partitions(
            index,
            functools.partial(_search_pages, np.array(ids), matrix, k, skip_own),
            _CANDIDATE_SCHEMA,
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= k)

    blocks = iter_weighted_blocks(
        _filter_valid_vectors(queries, vec_id, vector).distinct(),
        size("vector") + 16,
        block_values,
    )
    return materialise_parts(
        index.sparkSession, map(search_block, blocks), _RESULT_SCHEMA
    )
