"""Benchmark decontamination with a generalised suffix automaton of the normalised test items.

The words of every training text stream through the automaton, which tracks the longest run of words that also
occurs in a benchmark item. A run is removed if it meets the minimum length or the minimum item coverage.

The benchmark is split into blocks of bounded byte size, each with its own automaton and pass over the corpus.
A single block needs no shuffle. Otherwise the matches from earlier passes are joined in before the final pass.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    sha2,
)

from chartmill.llm import arrays
from chartmill.llm.columns import replace_spans, temp_column_name, sanitise_text
from chartmill.llm.runtime import (
    Fields,
    with_kernel_columns,
    iter_weighted_blocks,
    materialise_parts,
)
from chartmill.llm.suffix_automaton import SuffixAutomaton
from chartmill.llm.words import LOWER_ALPHANUMERIC, Words
from chartmill.operators.joins import lookup

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_MATCHES_SCHEMA = f"runs {_SPANS_TYPE}, item_ids array<string>"


def _tokenize_lowercase(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), LOWER_ALPHANUMERIC)


@dataclass(frozen=True)
class _Block:
    """A block of benchmark items, indexed for matching."""

    item_ids: list[str | None]
    vocabulary: pa.Array
    automaton: SuffixAutomaton

    @classmethod
    def of(cls, items: list[Row], min_words: int, min_coverage: float) -> "_Block":
        words = _tokenize_lowercase(
            pa.array([item.text for item in items], pa.string())
        )
        encoded = words.strings().dictionary_encode()
        thresholds = [
            max(min(min_words, math.ceil(min_coverage * count)), 1)
            for count in words.counts.tolist()
        ]
        automaton = SuffixAutomaton(
            arrays.to_list_array(encoded.indices, words.bounds).to_pylist(), thresholds
        )
        return cls([item.id for item in items], encoded.dictionary, automaton)

    def _match(self, words: Words) -> tuple[np.ndarray, list[set[str]]]:
        """Return a mask of the matched words and the ids of the matching items for each text."""
        tokens = (
            pc.index_in(words.strings(), self.vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        widths, items = self.automaton.windows(
            *self.automaton.scan(tokens, words.bounds), words.bounds
        )
        ends = np.flatnonzero(widths) + 1
        match_mask = arrays.interval_mask(ends - widths[ends - 1], ends, len(words))
        return match_mask, [
            {self.item_ids[item] for item in matched} - {None} for matched in items
        ]

    def hits(self, texts: pa.Array) -> Fields:
        """Return the word runs and item ids matched by this block, to be merged in the final pass."""
        words = _tokenize_lowercase(texts)
        match_mask, item_ids = self._match(words)
        starts, ends = arrays.find_true_runs(match_mask, words.bounds)
        offsets = np.searchsorted(starts, words.bounds)
        text_starts = words.bounds[arrays.parent_indices(offsets)]
        return {
            "runs": arrays.to_struct_list_array(
                offsets, start=starts - text_starts, end=ends - text_starts
            ),
            "item_ids": item_ids,
        }

    def report(
        self, texts: pa.Array, prior_runs: pa.ListArray, prior_ids: pa.ListArray
    ) -> Fields:
        words = _tokenize_lowercase(texts)
        match_mask, item_ids = self._match(words)
        match_mask |= words.within(prior_runs)
        starts, ends, offsets = words.character_spans(match_mask)
        return {
            "n_words": words.counts,
            "n_hit": arrays.list_sums(match_mask, words.bounds),
            "item_ids": [
                sorted(ids.union(prior or ()))
                for ids, prior in zip(item_ids, prior_ids.to_pylist())
            ],
            "hit_spans": arrays.to_struct_list_array(offsets, start=starts, end=ends),
        }


def _find_matches_by_text(
    docs: DataFrame, text: str, blocks: Iterator[_Block]
) -> DataFrame:
    """Scan the corpus once per block and aggregate the matches by text ``fingerprint``."""
    texts = docs.select(sanitise_text(text).alias("text")).withColumn(
        "fingerprint", sha2("text", 256)
    )
    block_matches = (
        with_kernel_columns(texts, block.hits, ["text"], _MATCHES_SCHEMA)
        .drop("text")
        .where("size(runs) > 0")
        for block in blocks
    )
    matches = materialise_parts(
        docs.sparkSession,
        (df.distinct() for df in block_matches),
        f"fingerprint string, {_MATCHES_SCHEMA}",
    )
    return matches.groupBy("fingerprint").agg(
        *(flatten(collect_list(name)) for name in ("runs", "item_ids"))
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_words: int = 10,
    min_coverage: float = 1.0,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_bytes: int = 2**21,
) -> DataFrame:
    """Remove word runs that match at least ``min_words`` words, or a ``min_coverage`` fraction, of an item.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. Adds ``n_words``,
    ``n_hit``, the matched ``item_ids`` (distinct, as sorted strings), the ``hit_spans`` in code points,
    and ``clean_text`` with those spans removed.

    Null and empty texts have no words and are left unchanged; long texts are not truncated. Items without words
    match nothing, items with a null id match but are not listed, and items with identical text are all listed.
    Duplicate rows in ``docs`` are preserved, empty input gives empty output, and an empty benchmark matches
    nothing. Other columns pass through, including nulls; existing columns with an output name are overwritten.
    """
    items = (
        benchmark.select(col(item_id).cast("string"), sanitise_text(item_text))
        .toDF("id", "text")
        .distinct()
    )
    item_bytes = octet_length(concat_ws(" ", "id", "text")) + 16
    build_block = functools.partial(
        _Block.of, min_words=min_words, min_coverage=min_coverage
    )
    blocks = iter_weighted_blocks(items, item_bytes, block_bytes)
    final_block = build_block(next(blocks, []))
    prior_matches = _find_matches_by_text(docs, text, map(build_block, blocks))

    join_key = temp_column_name()
    runs_col = temp_column_name()
    ids_col = temp_column_name()
    if prior_matches.isEmpty():
        with_prior = docs.withColumns(
            {
                runs_col: lit(None).cast(_SPANS_TYPE),
                ids_col: lit(None).cast("array<string>"),
            }
        )
    else:
        with_prior = lookup(
            docs.withColumn(join_key, sha2(sanitise_text(text), 256)),
            prior_matches.toDF(join_key, runs_col, ids_col),
            [join_key],
        )
    schema = (
        f"n_words bigint, n_hit bigint, item_ids array<string>, hit_spans {_SPANS_TYPE}"
    )
    annotated = with_kernel_columns(
        with_prior, final_block.report, [sanitise_text(text), runs_col, ids_col], schema
    ).drop(join_key, runs_col, ids_col)
    return annotated.withColumn(
        "clean_text", replace_spans(col(text), col("hit_spans"), "")
    )
