"""Find every fixed-width window that also occurs earlier in the corpus.

1. Shuffle only the segment anchors (see `windows`). A segment with a unique anchor cannot contain
   a duplicate.
2. Extract the other segments. Among identical segments, all but the first are full duplicates.
3. Partition the remaining, highly repetitive segments by anchor into bounded blocks, so identical
   windows land in the same block, where they are compared exactly.
4. Split anchors with too many segments for one block (e.g. boilerplate phrases) by repeating these
   steps on their remaining segments, using whole windows as anchors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    lag,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from ledgerline.llm.collisions import filter_colliding_rows, is_hot, salt_hot_keys
from ledgerline.llm.columns import doc_key, text_bytes
from ledgerline.llm.windows import ANCHOR_SCHEMA, SEGMENT_SCHEMA, SPAN_SCHEMA, Windows
from ledgerline.operators.hot_keys import HotKeys
from ledgerline.operators.parallel import get_parallelism
from ledgerline.scratch import Stage

BLOCK_SEGMENTS = 4096
_SAMPLE_FRACTION = 1 / 16


def _find_hot_anchors(texts: DataFrame, windows: Windows, stage: Stage) -> HotKeys:
    """Detect hot anchors from a sample. Sampling affects only load balancing, not correctness."""
    sample = texts.sample(_SAMPLE_FRACTION, seed=0)
    return HotKeys.find(
        stage(sample.mapInArrow(windows.anchor, ANCHOR_SCHEMA)), ["anchor"]
    )


def _find_candidate_segments(
    texts: DataFrame, windows: Windows, hot_keys: HotKeys, stage: Stage
) -> DataFrame:
    """Return the segments whose anchor occurs more than once."""
    collisions = filter_colliding_rows(
        texts.mapInArrow(windows.anchor, ANCHOR_SCHEMA), hot_keys
    )
    segment_ranges = collect_set(struct("offset", "windows", "anchor")).alias("cuts")
    candidate_ranges = stage(collisions.groupBy("doc", "start").agg(segment_ranges))
    return texts.join(candidate_ranges, ["doc", "start"]).mapInArrow(
        windows.cut, SEGMENT_SCHEMA
    )


def _deduplicate_segments(
    segments: DataFrame, windows: Windows, hot_keys: HotKeys
) -> DataFrame:
    """Return duplicate segments with null `text`, and distinct segments that share an anchor.

    Each salt bucket of a hot anchor keeps its own first occurrence; the next step compares them.
    """
    ordered_window = Window.partitionBy("anchor", "salt").orderBy(
        "text", "doc", "start"
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    length = (octet_length("text") / windows.symbol_type.itemsize).cast("int")

    def differs_from_previous(value: Column) -> Column:
        return ~lag(value).over(ordered_window).eqNullSafe(value)

    return (
        salt_hot_keys(segments, hot_keys)
        .withColumn("is_first", differs_from_previous(col("text")))
        .withColumn("has_own_place", differs_from_previous(struct("doc", "start")))
        .filter("has_own_place")
        .withColumn("rivals", count_if("is_first").over(unbounded_window) - 1)
        .filter(~col("is_first") | (col("rivals") > 0) | is_hot(hot_keys))
        .withColumns(
            {"end": col("start") + length, "text": expr("if(is_first, text, null)")}
        )
    )


def _compare_in_blocks(
    segments: DataFrame, windows: Windows, block_segments: int
) -> DataFrame:
    num_partitions = get_parallelism(segments.sparkSession)
    num_blocks = max(num_partitions, segments.count() // block_segments)
    return (
        segments.select(
            "doc", "start", "text", pmod(xxhash64("anchor"), num_blocks).alias("block")
        )
        .repartition(num_partitions, "block")
        .groupBy("block")
        .applyInArrow(lambda block: windows.compare(block), SPAN_SCHEMA)
    )


def _search_spans(
    texts: DataFrame, windows: Windows, stage: Stage, block_segments: int
) -> DataFrame:
    hot_keys = _find_hot_anchors(texts, windows, stage)
    segments = stage(
        _deduplicate_segments(
            _find_candidate_segments(texts, windows, hot_keys, stage), windows, hot_keys
        )
    )
    spans = segments.filter("not is_first").select("doc", "start", "end")
    candidates = segments.filter("is_first")
    can_split = windows.anchor_width < windows.width
    is_skewed = ((col("rivals") >= block_segments) | is_hot(hot_keys)) & lit(can_split)
    spans = spans.union(
        _compare_in_blocks(candidates.filter(~is_skewed), windows, block_segments)
    )
    skewed_segments = candidates.filter(is_skewed).select("doc", "start", "text")
    if skewed_segments.isEmpty():
        return spans
    return spans.union(
        _search_spans(skewed_segments, windows.anchored_whole(), stage, block_segments)
    )


def find_repeated_spans(
    docs: DataFrame,
    windows: Windows,
    stage: Stage,
    block_segments: int = BLOCK_SEGMENTS,
) -> DataFrame:
    """Return spans (`doc`, `start`, `end`), in symbol offsets, covering all repeated windows."""
    texts = docs.select(doc_key(), lit(0).alias("start"), text_bytes().alias("text"))
    return _search_spans(texts, windows, stage, block_segments)
