"""Near-duplicate detection using locality-sensitive hashing (LSH) over banded SetSketch registers.

1. Identical texts are deduplicated into one node, with a sketch of its word shingles.
2. Nodes with an identical band of registers share a bucket.
3. Each node is paired with the most central node of each of its buckets. Pairs with a high enough estimated
   similarity are verified on the full shingle sets, and the resulting edges form connected components.
4. A bucket that still spans several components may contain more edges. Its nodes are paired across components
   only, by prefix filtering on their rarest shingles, which has no false negatives.

This avoids enumerating all pairs in a bucket, so a large duplicate cluster costs about one comparison per member.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from chartmill.llm import arrays, setsketch
from chartmill.llm.columns import temp_column_name, sanitise_text
from chartmill.llm.runtime import (
    Fields,
    with_kernel_columns,
    rebatch_into_tables,
    map_partitions,
    materialise,
)
from chartmill.llm.words import Words, utf8_bytes
from chartmill.operators.graph import connected_components
from chartmill.operators.joins import lookup

_LINKS_AT_ONCE = 500_000
_ESTIMATE_MARGIN_STDDEVS = 6


@dataclass(frozen=True)
class SimilarityRule:
    """Texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, with A to Z lower-cased. With the default bands, a pair right at the
    threshold shares no bucket about once in a million, and a pair at 80 percent once in 400 million.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 50
    band_registers: int = 5

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to remain a candidate."""
        threshold = self.percent / 100
        return threshold - _ESTIMATE_MARGIN_STDDEVS * math.sqrt(
            max(threshold * (1 - threshold), 0.05) / self.registers
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return arrays.deduplicate_lists(
            *Words.of(pc.ascii_lower(texts)).shingles(self.shingle_words)
        )

    def shingle_sets(self, texts: pa.Array) -> Fields:
        shingles, offsets = self._sets(texts)
        return {"shingles": arrays.to_list_array(shingles.view(np.int64), offsets)}

    def sketches(self, texts: pa.Array) -> Fields:
        shingles, offsets = self._sets(texts)
        registers = setsketch.sketch(shingles, offsets, self.registers)
        return {
            "size": np.diff(offsets),
            "sketch": [row.tobytes() for row in registers],
        }

    def estimates(
        self, left: pa.Array, right: pa.Array, left_size: pa.Array, right_size: pa.Array
    ) -> Fields:
        sides = (
            np.frombuffer(utf8_bytes(side)[0], setsketch.REGISTER_DTYPE)
            for side in (left, right)
        )
        registers = (side.reshape(-1, self.registers) for side in sides)
        return {
            "estimate": setsketch.estimate_jaccard(
                *registers, left_size.to_numpy(), right_size.to_numpy()
            )
        }

    def buckets(self, sketch: str) -> Column:
        width = self.band_registers * setsketch.REGISTER_DTYPE.itemsize
        bands = (
            f"xxhash64({band}, substring({sketch}, {band * width + 1}, {width}))"
            for band in range(self.bands)
        )
        return expr(f"array({', '.join(bands)})")


def _fingerprint(text: str) -> Column:
    return unhex(sha2(sanitise_text(text), 256))


def _find_candidates(
    texts: DataFrame, nodes: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return the nodes that share a bucket, with their ``shingles``, shared ``buckets`` and ``centrality``."""
    members = nodes.where("size > 0").select(
        "node", explode(rule.buckets("sketch")).alias("bucket")
    )
    shared_buckets = (
        members.groupBy("bucket").agg(count("*").alias("members")).where("members > 1")
    )
    candidates = materialise(
        lookup(members, shared_buckets, ["bucket"], "inner")
        .groupBy("node")
        .agg(
            collect_list("bucket").alias("buckets"),
            F.sum("members").alias("centrality"),
        )
        .join(nodes, "node")
    )
    with_text = lookup(
        texts, candidates, ["id", "fingerprint"], "inner", match_nulls=True
    ).dropDuplicates(["node"])
    return with_kernel_columns(
        with_text, rule.shingle_sets, ["text"], "shingles array<bigint>"
    ).drop("id", "fingerprint", "text")


def _join_pair_attributes(
    pairs: DataFrame, nodes: DataFrame, *columns: str
) -> DataFrame:
    for side in ("source", "target"):
        attributes = nodes.selectExpr(
            f"node AS {side}", *(f"{column} AS {side}_{column}" for column in columns)
        )
        pairs = lookup(pairs, attributes, [side], "inner")
    return pairs


def _pair_with_bucket_centres(candidates: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Pair each node with its bucket centres, dropping pairs whose estimated similarity is too low."""
    members = candidates.select(
        "node", "centrality", explode("buckets").alias("bucket")
    )
    centres = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node"))["node"].alias("target")
    )
    pairs = lookup(members, centres, ["bucket"], "inner").selectExpr(
        "node AS source", "target"
    )
    with_sketches = _join_pair_attributes(
        pairs.where("source <> target").distinct(), candidates, "sketch", "size"
    )
    inputs = ["source_sketch", "target_sketch", "source_size", "target_size"]
    with_estimates = with_kernel_columns(
        with_sketches, rule.estimates, inputs, "estimate double"
    )
    return with_estimates.where(col("estimate") >= rule.least_estimate).select(
        "source", "target"
    )


def _verified(
    pairs: DataFrame, candidates: DataFrame, rule: SimilarityRule
) -> DataFrame:
    overlap = size(array_intersect("source_shingles", "target_shingles")).cast("bigint")
    is_similar = (100 + rule.percent) * overlap >= rule.percent * (
        col("source_size") + col("target_size")
    )
    return (
        _join_pair_attributes(pairs, candidates, "shingles", "size")
        .where(is_similar)
        .select("source", "target")
    )


def _contract_local_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Fields]:
    """Replace each batch of edges with edges from every node to the minimum node of its local component."""
    for edges in rebatch_into_tables(batches, _LINKS_AT_ONCE):
        nodes, endpoints = np.unique(
            np.stack([side.to_numpy() for side in edges.columns]), return_inverse=True
        )
        roots = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        yield {"source": nodes, "target": nodes[roots]}


def _find_components(edges: DataFrame) -> DataFrame:
    """Find connected components. Contracting edges per partition first avoids most distributed iterations."""
    n_partitions = edges.count() // _LINKS_AT_ONCE + 1
    return connected_components(
        map_partitions(
            edges.coalesce(n_partitions),
            _contract_local_edges,
            "source bigint, target bigint",
        )
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _find_unresolved_candidates(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the candidates in buckets where nodes of different components have not been compared."""
    labelled_nodes = _with_component(candidates.select("node", "buckets"), components)
    members = labelled_nodes.select(
        "node", "component", explode("buckets").alias("bucket")
    )
    bucket_flags = members.groupBy("bucket").agg(
        expr("count(*) > 2 AND min(component) < max(component) AS mixed")
    )
    unresolved = lookup(members, bucket_flags.where("mixed"), ["bucket"], "left_semi")
    return candidates.join(
        unresolved.groupBy("node").agg(F.min("component").alias("component")), "node"
    )


def _select_prefix_shingles(nodes: DataFrame, percent: int) -> DataFrame:
    """Select each node's prefix: the shingles that could be the rarest it shares with a match in another component.

    Given the rarest shared shingle, the overlap is limited to it and the more frequent ones. This keeps the prefix
    short and gives each shingle a ``reach``: the largest set size for which that overlap meets the threshold.
    """
    postings = nodes.select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"), expr("min(component) < max(component) AS crosses")
    )
    ranked = (
        lookup(postings, shingle_stats.where("crosses"), ["shingle"], "inner")
        .groupBy("node", "component", "size")
        .agg(
            sort_array(collect_list(struct("holders", "shingle")))["shingle"].alias(
                "shared"
            )
        )
    )
    slack_expr = f"size(shared) - ({percent} * size + 99) div 100"
    prefixes = ranked.selectExpr(
        "*",
        f"posexplode(slice(shared, 1, int(greatest({slack_expr} + 1, 0)))) AS (rarer, shingle)",
    )
    reach_expr = (
        f"(size(shared) - rarer) * {100 + percent}L div {percent} - size AS reach"
    )
    return prefixes.selectExpr("shingle", "component", "size", "node", reach_expr)


def _find_ppjoin_pairs(prefixes: DataFrame) -> DataFrame:
    """Return all cross-component pairs that pass the prefix and positional filters (Xiao et al., PPJoin).

    Nodes are first joined to an aggregate with one row per shingle, component and set size. This avoids joining
    the members of a large component to each other, or to nodes whose size exceeds their ``reach``.
    """
    targets = prefixes.where("reach >= size").toDF(
        "shingle", "other", "other_size", "target", "other_reach"
    )
    target_groups = targets.groupBy("shingle", "other", "other_size").agg(
        F.max("other_reach").alias("best_reach")
    )
    group_matches = lookup(prefixes, target_groups, ["shingle"], "inner").where(
        "component <> other AND other_size <= least(size, reach) AND size <= best_reach"
        " AND (other_size < size OR other < component)"
    )
    pairs = lookup(
        group_matches, targets, ["shingle", "other", "other_size"], "inner"
    ).where("size <= other_reach")
    return pairs.selectExpr("node AS source", "target").distinct()


def _cluster_texts(
    docs: DataFrame, doc_id: str, text: str, rule: SimilarityRule
) -> DataFrame:
    """Return each distinct text's ``fingerprint``, shingle set ``size`` and component minimum id (``least_id``)."""
    texts = docs.select(col(doc_id), sanitise_text(text), _fingerprint(text)).toDF(
        "id", "text", "fingerprint"
    )
    with_sketches = with_kernel_columns(
        texts, rule.sketches, ["text"], "size bigint, sketch binary"
    )
    distinct_texts = with_sketches.groupBy("fingerprint", "size", "sketch").agg(
        F.min("id").alias("id")
    )
    nodes = materialise(
        distinct_texts.withColumn("node", monotonically_increasing_id())
    )
    candidates = materialise(_find_candidates(texts, nodes, rule))

    components = _find_components(
        materialise(
            _verified(_pair_with_bucket_centres(candidates, rule), candidates, rule)
        )
    )
    prefixes = materialise(
        _select_prefix_shingles(
            materialise(_find_unresolved_candidates(candidates, components)),
            rule.percent,
        )
    )
    extra_edges = materialise(_verified(_find_ppjoin_pairs(prefixes), candidates, rule))
    if not extra_edges.isEmpty():
        components = _find_components(extra_edges.union(components))

    labelled_nodes = _with_component(nodes.drop("sketch"), components)
    min_ids = labelled_nodes.groupBy("component").agg(F.min("id").alias("least_id"))
    return lookup(labelled_nodes, min_ids, ["component"], "inner").select(
        "fingerprint", "size", "least_id"
    )


def mark_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` (whether the row has that id).

    A text shorter than a shingle counts as one shingle, and long texts are not truncated. Null and blank texts
    have no shingles and match nothing. Rows are keyed by text, so duplicate rows get the same result, and rows
    that share only an id do not match. Null ids sort last within a component. Empty input gives empty output.
    Other columns pass through; existing columns with an output name are overwritten.
    """
    join_key = temp_column_name()
    size_col = temp_column_name()
    min_id_col = temp_column_name()
    clusters = _cluster_texts(docs, doc_id, text, rule).toDF(
        join_key, size_col, min_id_col
    )
    component = when(col(size_col) > 0, col(min_id_col)).otherwise(col(doc_id))
    output_cols = {
        "n_shingles": col(size_col),
        "component_id": component,
        "kept": component.eqNullSafe(col(doc_id)),
    }
    return (
        lookup(docs.withColumn(join_key, _fingerprint(text)), clusters, [join_key])
        .withColumns(output_cols)
        .drop(join_key, size_col, min_id_col)
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``mark_near_duplicates`` marks as ``kept``, with their columns unchanged.

    Rows with the same id and text are deduplicated, using a hash of the whole row as the tiebreaker.
    """
    join_key = temp_column_name()
    rank_col = temp_column_name()
    clusters = _cluster_texts(docs, doc_id, text, rule).where("size > 0")
    doc_keys = docs.select(col(doc_id), _fingerprint(text)).toDF("id", "fingerprint")
    duplicates = lookup(doc_keys, clusters, ["fingerprint"], "inner").where(
        "NOT id <=> least_id"
    )
    keyed = docs.withColumn(
        join_key,
        struct(col(doc_id).alias("id"), _fingerprint(text).alias("fingerprint")),
    )
    hashed = keyed.withColumn(rank_col, xxhash64(struct("*").cast("string")))
    deduplicated = hashed.withColumn(
        rank_col, row_number().over(Window.partitionBy(join_key).orderBy(rank_col))
    ).where(f"{rank_col} = 1")
    duplicate_keys = duplicates.select(
        struct("id", "fingerprint").alias(join_key)
    ).distinct()
    return deduplicated.join(duplicate_keys, join_key, "left_anti").drop(
        join_key, rank_col
    )
