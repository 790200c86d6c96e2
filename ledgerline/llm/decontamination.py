"""Detect benchmark contamination in training text using Wu-Manber multi-pattern search."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    sort_array,
    struct,
)

from ledgerline.llm.columns import (
    doc_key,
    text_bytes,
    with_struct_fields,
    apply_findings,
)
from ledgerline.llm.words import split_normalized_words
from ledgerline.scratch import materialize

# Size limit for benchmark text per broadcast. Its lookup tables use about 250 MB per task.
BLOCK_BYTES = 2**22
_HITS_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"

Words = tuple[bytes, ...]
Item = tuple[str, bytes]


class WuManber:
    """Wu-Manber multi-pattern matcher that operates on words instead of characters.

    A window the length of the shortest pattern (`frame`) slides over the text. Its trailing block
    of words determines the shift or, if the shift is zero, the candidate patterns to compare.
    """

    def __init__(self, patterns: Sequence[Words]):
        self.frame = min(map(len, patterns))
        self.block = min(3, (self.frame + 2) // 3)
        self.longest_shift = self.frame - self.block + 1
        self.shifts: dict[int, int] = {}
        self.buckets: dict[int, list[Words]] = defaultdict(list)
        # Smaller shifts overwrite larger ones, so each block keeps its minimum shift.
        for end in range(self.block, self.frame + 1):
            block_hashes = (
                hash(pattern[end - self.block : end]) for pattern in patterns
            )
            self.shifts.update(dict.fromkeys(block_hashes, self.frame - end))
        for pattern in patterns:
            self.buckets[hash(pattern[self.frame - self.block : self.frame])].append(
                pattern
            )

    def search(self, words: Words) -> Iterator[tuple[int, Words]]:
        """Yield `(start, pattern)` for every match, including overlapping matches."""
        end = self.frame
        while end <= len(words):
            suffix_hash = hash(words[end - self.block : end])
            shift = self.shifts.get(suffix_hash, self.longest_shift)
            if not shift:
                start = end - self.frame
                for pattern in self.buckets[suffix_hash]:
                    if words[start : start + len(pattern)] == pattern:
                        yield start, pattern
            end += shift or 1


class _BenchmarkSearch:
    """Index of benchmark n-grams, grouped by length so short patterns do not slow down the rest."""

    def __init__(self, items: Iterable[Item], ngram_size: int):
        self.items_of: dict[Words, list[str]] = defaultdict(list)
        for item_id, text in items:
            if words := tuple(split_normalized_words(text)):
                for start in range(max(len(words) - ngram_size, 0) + 1):
                    self.items_of[words[start : start + ngram_size]].append(item_id)
        patterns_by_length = defaultdict(list)
        for pattern in self.items_of:
            patterns_by_length[len(pattern).bit_length()].append(pattern)
        self.searches = [WuManber(patterns) for patterns in patterns_by_length.values()]

    def hits(self, text: bytes) -> tuple[int, list[int], list[str]]:
        words = tuple(split_normalized_words(text))
        hit_positions, matched_patterns = set(), set()
        for matcher in self.searches:
            for start, pattern in matcher.search(words):
                hit_positions.update(range(start, start + len(pattern)))
                matched_patterns.add(pattern)
        item_ids = {
            item_id
            for pattern in matched_patterns
            for item_id in self.items_of[pattern]
        }
        return len(words), sorted(hit_positions), sorted(item_ids)


def _blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[tuple[list[Item], bool]]:
    """Yield `(items, has_more)` for blocks that exceed `block_bytes` by at most one item."""
    item_id_col = coalesce(col("item_id").cast("string"), lit(""))
    block, size = [], 0
    for item_id, text in benchmark.select(item_id_col, text_bytes()).toLocalIterator():
        if size >= block_bytes:
            yield block, True
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += len(item_id) + len(text)
    yield block, False


def _find_hits(spark: SparkSession, items: list[Item], ngram_size: int) -> Column:
    broadcast_items = spark.sparkContext.broadcast(items)
    result_type = pa.struct(
        {
            "n_words": pa.int64(),
            "hit_words": pa.list_(pa.int32()),
            "item_ids": pa.list_(pa.utf8()),
        }
    )

    @arrow_udf(_HITS_SCHEMA)
    def search_benchmark(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _BenchmarkSearch(broadcast_items.value, ngram_size)
        for texts in batches:
            yield pa.array([index.hits(text.as_py()) for text in texts], result_type)

    return search_benchmark(text_bytes())


def _merge_previous_hits(
    docs: DataFrame, previous_hits: Sequence[DataFrame]
) -> DataFrame:
    array_cols = ("hit_words", "item_ids")
    agg_exprs = (flatten(collect_set(name)).alias(name) for name in array_cols)
    hits = reduce(DataFrame.union, previous_hits).groupBy("doc").agg(*agg_exprs)

    def merge_hits(previous: Column) -> Column:
        unions = {
            name: array_union(name, coalesce(previous[name], name))
            for name in array_cols
        }
        return struct(
            *(sort_array(union).alias(name) for name, union in unions.items())
        )

    return apply_findings(docs, hits, merge_hits)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_hit_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the `benchmark` items (`item_id`, `text`).

    Searches for every n-gram of `ngram_size` words in each item; shorter items are matched whole.
    Adds `n_words`, `hit_words` (positions of matched words), `n_hit`, `item_ids` (sorted as
    strings) and `contaminated` (true when at least `min_hit_percent` percent of the words match).

    Documents with null or empty text are not contaminated, and items with such text are ignored.
    Items with the same ID count as one, and a null ID is reported as an empty string.

    The benchmark is broadcast in blocks of `block_bytes`, and each block requires one scan of the
    documents. No shuffle is needed if the benchmark fits in a single block.
    """
    previous_hits = []
    for items, has_more in _blocks(benchmark, block_bytes):
        annotated = with_struct_fields(
            docs, _find_hits(docs.sparkSession, items, ngram_size)
        )
        if has_more:
            matched = annotated.filter(F.size("item_ids") > 0)
            previous_hits.append(
                materialize(matched.select(doc_key(), "hit_words", "item_ids"))
            )
    if previous_hits:
        annotated = _merge_previous_hits(annotated, previous_hits)
    n_hit = F.size("hit_words").cast("bigint")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    return annotated.withColumns({"n_hit": n_hit, "contaminated": is_contaminated})
