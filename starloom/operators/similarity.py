"""An exact edit-distance join that uses blocking to avoid all-pairs comparisons in large groups.

Two edits cannot affect all three segments of a string, so a similar string contains one segment
unchanged at nearly the same offset (Li et al., "Pass-Join", 2011). With that segment removed, the
remainders are still at most two edits apart. An oversized candidate block can therefore be split
recursively by segment until its sub-blocks are small enough to compare, without losing any match.

A prefix or suffix common to a whole block does not affect any edit distance. It is stripped before
segmenting, since a segment within it would put every row into the same sub-block.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    col,
    count_if,
    expr,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    levenshtein,
    lit,
    overlay,
    reverse,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from starloom.functions.keys import all_of
from starloom.operators.joins import lookup_join, prefix_columns, key_join_condition
from starloom.session import checkpoint, get_shuffle_partitions

MAX_EDITS = 2
SEGMENT_COUNT = MAX_EDITS + 1

# (left length minus right length, segment index, shift). At least one unchanged segment has no more
# edits on either side of it than there are segments on that side.
_SEGMENT_ALIGNMENTS = [
    (length_diff, segment, shift)
    for length_diff in range(-MAX_EDITS, MAX_EDITS + 1)
    for segment in range(SEGMENT_COUNT)
    for shift in range(-segment, segment + 1)
    if abs(length_diff - shift) <= MAX_EDITS - segment
]
_UNSHIFTED_ALIGNMENTS = [(0, segment, 0) for segment in range(SEGMENT_COUNT)]


def find_similar_pairs(
    left: DataFrame,
    right: DataFrame,
    equal: Sequence[str],
    texts: Sequence[str],
    pairs_per_row: int = 32,
) -> DataFrame:
    """Return all distinct pairs that match on ``equal`` and are within two edits in every ``texts`` column.

    Values must not be null. The result contains the left values, ``right_<text>`` and ``<text>_distance``.
    A block is compared directly once that takes at most ``pairs_per_row`` comparisons per row.
    This setting affects performance only, not the result.
    """
    columns = [*equal, *texts]
    sides = [
        df.select(*columns, lit(is_left).alias("_left"))
        for df, is_left in ((left, True), (right, False))
    ]
    entries = sides[0].union(sides[1]).distinct()
    entries = entries.select(
        "*", xxhash64(*equal).alias("_block"), array(*texts).alias("_rests")
    )

    matches = []
    while True:
        entries = checkpoint(
            lookup_join(
                entries,
                _build_candidate_blocks(entries, len(texts), pairs_per_row),
                "_block",
            )
        )
        matches.append(_compare_candidates(entries.where(isnull("_cut")), equal, texts))
        oversized = entries.where(isnotnull("_cut"))
        if oversized.isEmpty():
            return reduce(DataFrame.union, matches).distinct()
        # Splitting multiplies the row count, so repartition first to distribute the work across all tasks.
        entries = _split_blocks(
            oversized.repartition(get_shuffle_partitions(left.sparkSession), *texts),
            columns,
            len(texts),
        )
        entries = entries.distinct()


def _common_prefix_length(texts: Column) -> Column:
    """Return an aggregate expression for the common prefix length, which depends only on the min and max strings."""
    min_text, max_text = F.min(texts), F.max(texts)
    lengths = sequence(lit(0), F.length(min_text))
    return array_max(
        F.filter(
            lengths, lambda length: F.left(min_text, length) == F.left(max_text, length)
        )
    )


def _build_candidate_blocks(
    entries: DataFrame, text_count: int, pairs_per_row: int
) -> DataFrame:
    """Return blocks with rows from both sides. ``_cut`` identifies an oversized block's highest-cardinality text."""
    split_options = []
    for index in range(text_count):
        remainder = col("_rests")[index]
        prefix_length = _common_prefix_length(remainder)
        affix_length = least(
            prefix_length + _common_prefix_length(reverse(remainder)),
            F.min(F.length(remainder)),
        )
        right_length = when(~col("_left"), F.length(remainder))
        max_length = F.max(right_length) - affix_length
        split_option = struct(
            approx_count_distinct(remainder, 0.25).alias("variety"),
            lit(index).alias("text"),
            prefix_length.alias("head"),
            affix_length.alias("shared"),
            (F.min(right_length) - affix_length).alias("shortest"),
            max_length.alias("longest"),
        )
        split_options.append(when(max_length >= SEGMENT_COUNT, split_option))

    left_count = count_if("_left")
    right_count = count_if(~col("_left"))
    pair_count = left_count.cast("double") * right_count
    best_split = when(
        pair_count > (left_count + right_count) * pairs_per_row,
        array_max(array(*split_options)),
    )
    return (
        entries.groupBy("_block")
        .agg(pair_count.alias("pairs"), best_split.alias("_cut"))
        .where("pairs > 0")
        .drop("pairs")
    )


def _alignments_array(alignments: Sequence[tuple[int, int, int]]) -> Column:
    structs = (
        f"named_struct('longer', {a}, 'piece', {b}, 'shift', {c})"
        for a, b, c in alignments
    )
    return expr(f"array({', '.join(structs)})")


def _split_blocks(
    entries: DataFrame, columns: Sequence[str], text_count: int
) -> DataFrame:
    """Assign right rows to one sub-block per segment of the selected text, and left rows to all they could match."""
    text = get("_rests", "_cut.text")
    aligned = entries.select(
        "*",
        substring(
            text, col("_cut.head") + 1, F.length(text) - col("_cut.shared")
        ).alias("_text"),
        inline(
            when(col("_left"), _alignments_array(_SEGMENT_ALIGNMENTS)).otherwise(
                _alignments_array(_UNSHIFTED_ALIGNMENTS)
            )
        ),
    )
    right_length = F.length("_text") - col("longer")
    segment_start, segment_end = (
        floor((col("piece") + offset) * right_length / SEGMENT_COUNT).cast("int")
        for offset in (0, 1)
    )
    start = segment_start + col("shift")
    size = segment_end - segment_start
    in_bounds = (start >= 0) & (start + size <= F.length("_text"))
    remainder = overlay("_text", lit(""), start + 1, size)
    remainders = (
        when(col("_cut.text") == i, remainder).otherwise(col("_rests")[i])
        for i in range(text_count)
    )
    return aligned.where(
        in_bounds & right_length.between(col("_cut.shortest"), col("_cut.longest"))
    ).select(
        *columns,
        "_left",
        xxhash64(
            "_block", right_length, "piece", substring("_text", start + 1, size)
        ).alias("_block"),
        array(*remainders).alias("_rests"),
    )


def _compare_candidates(
    entries: DataFrame, equal: Sequence[str], texts: Sequence[str]
) -> DataFrame:
    join_key = ["_block", *equal]
    right_df = prefix_columns(
        entries.where(~col("_left")), "right_", [*join_key, *texts]
    )
    distances = {
        f"{text}_distance": levenshtein(text, f"right_{text}", MAX_EDITS)
        for text in texts
    }
    pairs = (
        entries.where("_left")
        .join(right_df, key_join_condition(join_key, "right_"))
        .withColumns(distances)
    )
    matches = pairs.where(all_of(col(distance) >= 0 for distance in distances))
    return matches.select(
        *equal, *texts, *(f"right_{text}" for text in texts), *distances
    )
