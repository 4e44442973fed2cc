"""Remove repeated passages by compacting a de Bruijn graph of word k-mers.

1. A k-mer can only repeat if its minimiser (its short word n-gram with the smallest hash) does. Neighbouring
   k-mers share minimisers, and counting them narrows the corpus to candidate passages. These are deduplicated
   to their first occurrence, since later copies add nothing to the graph and are duplicates in full.
2. The k-mers of these passages are the graph's edges. An aggregation finds the repeated edges and flags
   branches, where occurrences of an edge differ in the preceding or following word.
3. Adjacent edges are merged into short segments, and joining segments to their successors compacts each
   nonbranching path into one row. A passage boundary counts as a branch, so every occurrence of a path's first
   edge is an occurrence of the whole path.
4. Each occurrence is verified against its source text. It is a duplicate only if the same words also occur at
   an earlier position, so a k-mer hash collision never causes a removal.

There are nearly as many minimisers and k-mers as words, so they are shuffled in packed buckets.
"""

import functools
import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from chartmill.llm import arrays
from chartmill.llm.buckets import Buckets, build_records
from chartmill.llm.columns import temp_column_name, sanitise_text
from chartmill.llm.runtime import Fields, with_kernel_columns, map_slices, materialise
from chartmill.llm.words import Words, texts_from_utf8, sequence_hashes, utf8_bytes
from chartmill.operators.joins import lookup

# A site is the bit-packed id of a k-mer occurrence: partition id, passage index and offset within the passage.
_OFFSET_BITS = 12
_PASSAGE_BITS = 28
# Longer passages are split into overlapping chunks. The unused last offset keeps their sites non-adjacent.
_MAX_PASSAGE_KMERS = 2**_OFFSET_BITS - 1
# Edges whose sites differ only in this many low bits share a bucket and can be merged locally.
_PIECE_BITS = 8
# An edge with more occurrences than this in one block is a hot key and would skew its bucket.
_HOT_KEY_THRESHOLD = 32

_SPAN_DTYPE = np.dtype(
    [("doc", "i8"), ("variant", "i8"), ("start", "i4"), ("end", "i4")]
)
_RUN_DTYPE = np.dtype([("minimiser", "i8"), *_SPAN_DTYPE.descr, ("repeated", "?")])
_EDGE_DTYPE = np.dtype(
    [("edge", "i8"), ("site", "i8"), ("merges", "?"), ("forks", "?")]
)
_KMER_DTYPE = np.dtype(
    [("before", "i8"), ("after", "i8"), *_EDGE_DTYPE.descr, ("repeated", "?")]
)
_PROBE_DTYPE = np.dtype(
    [("edge", "i8"), ("site", "i8"), ("is_path", "?"), ("crowded", "?")]
)
_OCCURRENCE_DTYPE = np.dtype([("digest", "i8", 4), *_SPAN_DTYPE.descr, ("later", "?")])

_POSITION_COLUMNS = ("doc", "variant", "start")
_MAX_ID = 2**63 - 1
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def _document_key_columns(doc_id: str, text: str) -> list[Column]:
    """Return the document sort key: the id, plus a hash to distinguish different texts with the same id."""
    return [coalesce(col(doc_id).cast("bigint"), lit(_MAX_ID)), xxhash64(text)]


def _find_minimiser_runs(
    k: int, doc_ids: pa.Array, variants: pa.Array, texts: pa.Array
) -> Fields:
    """Find runs of consecutive k-mers that share a minimiser."""
    words, width = Words.of(texts), max(2 * k // 5, 1)
    hashes = sequence_hashes(words.hashes(), width)
    kmer_starts = words.window_starts(k)
    indexed_hashes = hashes & ~_LOW_32_BITS_MASK | np.arange(
        len(words), dtype=np.uint64
    )
    window_min = indexed_hashes.copy()
    for step in range(1, k - width + 1):
        np.minimum(window_min[:-step], indexed_hashes[step:], out=window_min[:-step])
    minimiser_indices = window_min[kmer_starts] & _LOW_32_BITS_MASK
    run_starts = arrays.run_starts(minimiser_indices)
    row_indices = np.searchsorted(words.bounds, kmer_starts[run_starts], "right") - 1
    starts = kmer_starts[run_starts] - words.bounds[row_indices]
    return {
        "minimiser": hashes[minimiser_indices[run_starts]].view(np.int64),
        "doc": doc_ids.take(row_indices),
        "variant": variants.take(row_indices),
        "start": starts,
        "end": starts + np.diff(run_starts, append=len(kmer_starts)),
    }


def _extract_passages(
    k: int, doc_ids: pa.Array, variants: pa.Array, texts: pa.Array, runs: pa.ListArray
) -> Fields:
    words = Words.of(texts)
    starts, ends = arrays.find_true_runs(words.within(runs), words.bounds)
    n_chunks = -((starts - ends) // _MAX_PASSAGE_KMERS)
    starts = np.repeat(starts, n_chunks) + _MAX_PASSAGE_KMERS * arrays.concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    lengths = np.minimum(np.repeat(ends, n_chunks) - starts, _MAX_PASSAGE_KMERS) + k - 1
    row_indices = np.searchsorted(words.bounds, starts, "right") - 1
    passage_words = (
        words.strings().take(arrays.concat_ranges(starts, lengths)).cast(pa.string())
    )
    return {
        "doc": doc_ids.take(row_indices),
        "variant": variants.take(row_indices),
        "start": starts - words.bounds[row_indices],
        "end": starts - words.bounds[row_indices] + lengths,
        "text": pc.binary_join(
            arrays.to_list_array(passage_words, arrays.lengths_to_offsets(lengths)), " "
        ),
    }


def _count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequency of the key at each index, and the first index of each distinct key."""
    order = np.argsort(keys)
    group_starts = arrays.run_starts(keys[order])
    group_sizes = np.diff(group_starts, append=len(keys))
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.repeat(group_sizes, group_sizes)
    return counts, np.minimum.reduceat(order, group_starts)


def _key_by_minimiser(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Key each minimiser's first run in a block by minimiser. The rest are known repeats and can use any bucket."""
    counts, first_indices = _count_keys(runs["minimiser"])
    runs["repeated"] = counts > 1
    keys = runs["doc"] ^ runs["variant"]
    keys[first_indices] = runs["minimiser"][first_indices]
    return runs, keys


def _key_by_document(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return build_records(_SPAN_DTYPE, records), records["doc"] ^ records["variant"]


def _key_repeated_runs_by_document(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _key_by_document(
        runs.compress(runs["repeated"] | (_count_keys(runs["minimiser"])[0] > 1))
    )


def _merge_adjacent_runs(runs: np.ndarray) -> Fields:
    """Merge each document's adjacent or overlapping runs into ``spans``."""
    order = np.lexsort([runs[name] for name in reversed(_POSITION_COLUMNS)])
    doc_ids, variants, starts, ends = (runs[name][order] for name in _SPAN_DTYPE.names)
    is_new_doc = np.append(
        True, (doc_ids[1:] != doc_ids[:-1]) | (variants[1:] != variants[:-1])
    )
    group_starts = np.flatnonzero(is_new_doc | (starts > np.roll(ends, 1)))
    offsets = np.append(np.flatnonzero(is_new_doc[group_starts]), len(group_starts))
    return {
        "doc": doc_ids[is_new_doc],
        "variant": variants[is_new_doc],
        "spans": arrays.to_struct_list_array(
            offsets,
            start=starts[group_starts],
            end=np.maximum.reduceat(ends, group_starts),
        ),
    }


def _gather_spans_by_document(packed: DataFrame, buckets: Buckets) -> DataFrame:
    schema = "doc bigint, variant bigint, spans array<struct<start: int, end: int>>"
    return buckets.gather(packed, _SPAN_DTYPE, _merge_adjacent_runs, schema)


def _find_candidate_passages(texts: DataFrame, k: int) -> DataFrame:
    """Return passages covering every occurrence of every repeated k-mer, with their words joined by spaces."""
    buckets = Buckets.for_words(texts)
    # A run's bucket depends on its block, so sort to keep blocks deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions("doc", "variant")
    runs = buckets.deal(
        sorted_texts,
        functools.partial(_find_minimiser_runs, k),
        _RUN_DTYPE,
        _key_by_minimiser,
    )
    candidate_spans = materialise(
        _gather_spans_by_document(
            buckets.redeal(runs, _RUN_DTYPE, _key_repeated_runs_by_document), buckets
        )
    )
    texts_with_spans = lookup(texts, candidate_spans, ["doc", "variant"], "inner")
    schema = "doc bigint, variant bigint, start int, end int, text string"
    return map_slices(texts_with_spans, functools.partial(_extract_passages, k), schema)


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Keep the earliest occurrence of each distinct text and assign it a ``passage`` id."""
    partition_id = spark_partition_id().cast("bigint")
    passage_id = (
        shiftleft(partition_id, _PASSAGE_BITS)
        + monotonically_increasing_id() % 2**_PASSAGE_BITS
    )
    earliest = passages.groupBy("text").agg(
        F.min(struct(*_POSITION_COLUMNS)).alias("source")
    )
    return earliest.select("source.*", "text", passage_id.alias("passage"))


def _extract_kmers(k: int, passage_ids: pa.Array, texts: pa.Array) -> Fields:
    """Extract each k-mer with its site and neighbouring word hashes. The site is a sentinel at passage boundaries."""
    words = Words.of(texts)
    hashes = words.hashes()
    starts = words.window_starts(k)
    row_indices = arrays.parent_indices(words.bounds)[starts]
    sites = (
        (passage_ids.to_numpy()[row_indices] << _OFFSET_BITS)
        + starts
        - words.bounds[row_indices]
    )
    signed_hashes = hashes.view(np.int64)
    return {
        "edge": sequence_hashes(hashes, k)[starts].view(np.int64),
        "site": sites,
        "before": np.where(
            starts > words.bounds[row_indices], signed_hashes[starts - 1], sites
        ),
        "after": np.where(
            starts + k < words.bounds[row_indices + 1],
            signed_hashes.take(starts + k, mode="clip"),
            sites,
        ),
    }


def _aggregate_by_edge(kmers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate to one record per edge, with its minimum site and ``repeated``, ``merges`` and ``forks`` flags."""
    sorted_kmers = kmers.take(np.argsort(kmers["edge"]))
    group_starts = arrays.run_starts(sorted_kmers["edge"])
    edges = sorted_kmers.take(group_starts)
    group_sizes = np.diff(group_starts, append=len(sorted_kmers))
    edges["site"] = np.minimum.reduceat(sorted_kmers["site"], group_starts)
    edges["repeated"] |= group_sizes > 1
    for branch_flag, side in (("merges", "before"), ("forks", "after")):
        differs = sorted_kmers[side] != np.repeat(edges[side], group_sizes)
        edges[branch_flag] = np.logical_or.reduceat(
            sorted_kmers[branch_flag] | differs, group_starts
        )
    return edges, edges["edge"]


def _key_repeated_edges_by_site(kmers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges, _ = _aggregate_by_edge(kmers)
    repeated = build_records(_EDGE_DTYPE, edges.compress(edges["repeated"]))
    return repeated, repeated["site"] >> _PIECE_BITS


def _compact_edges(edges: np.ndarray) -> Fields:
    sorted_edges = edges.take(np.argsort(edges["site"]))
    is_boundary = (
        (np.diff(sorted_edges["site"]) > 1)
        | sorted_edges["merges"][1:]
        | sorted_edges["forks"][:-1]
    )
    first_indices = np.flatnonzero(np.append(True, is_boundary))
    last_indices = np.flatnonzero(np.append(is_boundary, True))
    first_edges = {
        name: sorted_edges[name][first_indices] for name in ("edge", "site", "merges")
    }
    return first_edges | {
        "forks": sorted_edges["forks"][last_indices],
        "length": last_indices - first_indices + 1,
    }


def _find_repeated_edges(passages: DataFrame, k: int) -> DataFrame:
    """Find repeated k-mers and group them into nonbranching segments of ``length`` edges.

    Each segment has its first ``edge``, that edge's minimum ``site``, and whether paths merge into or fork after it.
    """
    buckets = Buckets.for_words(passages)
    kmers = buckets.deal(
        passages.select("passage", "text"),
        functools.partial(_extract_kmers, k),
        _KMER_DTYPE,
        _aggregate_by_edge,
    )
    schema = "edge bigint, site bigint, length int, merges boolean, forks boolean"
    return buckets.gather(
        buckets.redeal(kmers, _KMER_DTYPE, _key_repeated_edges_by_site),
        _EDGE_DTYPE,
        _compact_edges,
        schema,
    )


def _nonbranching_paths(edges: DataFrame) -> DataFrame:
    """Return the first ``edge`` and the number of ``edges`` of each maximal nonbranching path.

    Edges that always occur consecutively have adjacent minimum sites, so one self-join finds all path
    boundaries regardless of path length. Each path extends from one boundary to the next.
    """
    segment_ends = edges.selectExpr("site + length AS site", "forks")
    boundaries = (
        edges.drop("forks")
        .join(segment_ends, "site", "full")
        .where("coalesce(merges OR forks, true)")
    )
    passage_window = Window.partitionBy(shiftright("site", _OFFSET_BITS)).orderBy(
        "site"
    )
    paths = boundaries.select(
        "edge",
        (lead("site").over(passage_window) - col("site")).cast("int").alias("edges"),
    )
    return paths.where("edge IS NOT NULL")


def _key_probes_by_edge(probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    probes["crowded"] = _count_keys(probes["edge"])[0] > _HOT_KEY_THRESHOLD
    return probes, np.where(probes["crowded"], probes["site"], probes["edge"])


def _match_probes(probes: np.ndarray) -> Fields:
    edges = np.ascontiguousarray(probes["edge"])
    is_path = probes["is_path"]
    is_path_start = pc.is_in(edges, pa.array(edges[is_path])).to_numpy(
        zero_copy_only=False
    )
    is_candidate = (is_path_start | probes["crowded"]) & ~is_path
    return {"edge": edges[is_candidate], "site": probes["site"][is_candidate]}


def _find_candidate_starts(
    paths: DataFrame, passages: DataFrame, k: int, buckets: Buckets
) -> DataFrame:
    """Find k-mers that start a path. Hot keys pass through unfiltered to a later join that can handle the skew."""
    kmers = buckets.deal(
        passages.select("passage", "text"),
        functools.partial(_extract_kmers, k),
        _PROBE_DTYPE,
        _key_probes_by_edge,
    )
    path_starts = buckets.deal(
        paths.select("edge"),
        lambda edges: {"edge": edges, "is_path": True},
        _PROBE_DTYPE,
        _key_probes_by_edge,
    )
    return buckets.gather(
        kmers.union(path_starts),
        _PROBE_DTYPE,
        _match_probes,
        "edge bigint, site bigint",
    )


def _resolve_path_occurrences(
    doc_ids: pa.Array,
    variants: pa.Array,
    passage_starts: pa.Array,
    texts: pa.Array,
    places: pa.ListArray,
) -> Fields:
    words, (locations, offsets) = Words.of(texts), arrays.flatten_lists(places)
    row_indices = arrays.parent_indices(offsets)
    relative_starts = locations.field("skip").to_numpy()
    start_indices = words.bounds[row_indices] + relative_starts
    end_indices = np.minimum(
        start_indices + locations.field("length").to_numpy(),
        words.bounds[row_indices + 1],
    )
    starts = passage_starts.to_numpy()[row_indices] + relative_starts
    byte_ranges = zip(
        words.starts[start_indices].tolist(),
        words.ends[end_indices - 1].tolist(),
        strict=True,
    )
    digests = b"".join(
        hashlib.sha256(words.data[start:end]).digest() for start, end in byte_ranges
    )
    return {
        "doc": doc_ids.take(row_indices),
        "variant": variants.take(row_indices),
        "start": starts,
        "end": starts + end_indices - start_indices,
        "digest": np.frombuffer(digests, _OCCURRENCE_DTYPE["digest"]),
    }


def _passages_to_occurrences(
    doc_ids: pa.Array,
    variants: pa.Array,
    starts: pa.Array,
    ends: pa.Array,
    digests: pa.Array,
) -> Fields:
    digest = np.frombuffer(utf8_bytes(digests)[0], _OCCURRENCE_DTYPE["digest"])
    return {
        "doc": doc_ids,
        "variant": variants,
        "start": starts,
        "end": ends,
        "digest": digest,
    }


def _is_later_occurrence(occurrences: np.ndarray) -> np.ndarray:
    """Return a mask of the occurrences whose digest also appears at an earlier position."""
    order = np.lexsort(
        [
            *(occurrences[name] for name in reversed(_POSITION_COLUMNS)),
            occurrences["digest"][:, 0],
        ]
    )
    group_starts = arrays.run_starts(occurrences["digest"][order, 0])
    first_indices = np.empty_like(order)
    first_indices[order] = np.repeat(
        order[group_starts], np.diff(group_starts, append=len(order))
    )
    first_occurrences = occurrences.take(first_indices)
    position_differs = np.any(
        [occurrences[name] != first_occurrences[name] for name in _POSITION_COLUMNS],
        axis=0,
    )
    return position_differs & (
        occurrences["digest"] == first_occurrences["digest"]
    ).all(axis=1)


def _key_by_digest(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Key a block's earliest occurrences by digest. The rest are known duplicates and can use any bucket."""
    occurrences["later"] = _is_later_occurrence(occurrences)
    return occurrences, np.where(
        occurrences["later"],
        occurrences["doc"] ^ occurrences["variant"],
        occurrences["digest"][:, 0],
    )


def _key_later_occurrences_by_document(
    occurrences: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    return _key_by_document(
        occurrences.compress(occurrences["later"] | _is_later_occurrence(occurrences))
    )


def _find_occurrences(
    paths: DataFrame, passages: DataFrame, k: int, buckets: Buckets
) -> DataFrame:
    """Locate each path's occurrences in the documents, bucketed by a digest of the matched words."""
    location = expr(
        f"struct(int(site % {2**_OFFSET_BITS}) AS skip, edges + {k - 1} AS length)"
    )
    locations = (
        lookup(
            _find_candidate_starts(paths, passages, k, buckets),
            paths,
            ["edge"],
            "inner",
        )
        .groupBy(shiftright("site", _OFFSET_BITS).alias("passage"))
        .agg(collect_list(location).alias("places"))
    )
    matched_passages = (
        passages.join(locations, "passage")
        .sortWithinPartitions("passage")
        .select(*_POSITION_COLUMNS, "text", "places")
    )
    return buckets.deal(
        matched_passages, _resolve_path_occurrences, _OCCURRENCE_DTYPE, _key_by_digest
    )


def _find_later_occurrences(
    paths: DataFrame, passages: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return each document's ``spans`` that duplicate an earlier path or whole passage."""
    buckets = Buckets.for_words(candidates)
    passage_occurrences = buckets.deal(
        candidates.select(*_SPAN_DTYPE.names, "digest"),
        _passages_to_occurrences,
        _OCCURRENCE_DTYPE,
        _key_by_digest,
    )
    occurrences = _find_occurrences(paths, passages, k, buckets).union(
        passage_occurrences
    )
    return _gather_spans_by_document(
        buckets.redeal(
            occurrences, _OCCURRENCE_DTYPE, _key_later_occurrences_by_document
        ),
        buckets,
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> Fields:
    """Remove the words covered by ``spans``, along with their trailing whitespace."""
    words = Words.of(texts)
    is_removed = words.within(spans)
    starts, ends, offsets = words.character_spans(is_removed)
    start_indices, end_indices = arrays.find_true_runs(is_removed, words.bounds)
    text_ends = words.text_bounds[arrays.parent_indices(offsets) + 1]
    lengths = (
        np.minimum(np.append(words.starts, len(words.data))[end_indices], text_ends)
        - words.starts[start_indices]
    )
    remaining_bytes = np.delete(
        np.frombuffer(words.data, np.uint8),
        arrays.concat_ranges(words.starts[start_indices], lengths),
    )
    return {
        "n_words": words.counts,
        "n_removed": arrays.list_sums(is_removed, words.bounds),
        "removed_spans": arrays.to_struct_list_array(offsets, start=starts, end=ends),
        "kept_text": texts_from_utf8(
            remaining_bytes,
            words.text_bounds - arrays.lengths_to_offsets(lengths)[offsets],
        ),
    }


def remove_repeated_spans(
    docs: DataFrame,
    window_words: int = 20,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every span of ``window_words`` consecutive words that also starts earlier in the corpus.

    Corpus order is by integer id, then by position in the text. Words are split on ASCII whitespace and
    compared exactly as they appear in the input. Adds ``n_words``, ``n_removed``, ``removed_spans`` (code point
    offsets) and ``kept_text``, which preserves the formatting of the remaining text.

    Null and empty texts have no words and an empty ``kept_text``; long texts are not truncated. Duplicate rows
    count as one document and get the same result. Different texts with the same id are ordered by hash, and
    null ids sort last. Empty input gives empty output. Other columns pass through, except that those with the
    same name as an output column are overwritten.
    """
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, got {window_words}")
    texts = docs.select(*_document_key_columns(doc_id, text), sanitise_text(text)).toDF(
        "doc", "variant", "text"
    )
    candidates = materialise(
        _find_candidate_passages(texts, window_words).withColumn(
            "digest", unhex(sha2("text", 256))
        )
    )
    passages = materialise(_deduplicate_passages(candidates))
    paths = materialise(
        _nonbranching_paths(materialise(_find_repeated_edges(passages, window_words)))
    )
    duplicate_spans = materialise(
        _find_later_occurrences(paths, passages, candidates, window_words)
    )

    *join_keys, spans_col = temp_column_name(), temp_column_name(), temp_column_name()
    keyed_docs = docs.withColumns(
        dict(zip(join_keys, _document_key_columns(doc_id, text), strict=True))
    )
    schema = "n_words bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>, kept_text string"
    docs_with_spans = lookup(
        keyed_docs, duplicate_spans.toDF(*join_keys, spans_col), join_keys
    )
    return with_kernel_columns(
        docs_with_spans, _remove_spans, [sanitise_text(text), spans_col], schema
    ).drop(*join_keys, spans_col)
