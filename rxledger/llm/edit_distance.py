"""Bounded edit distance and a prefilter for it, using only built-in Spark functions. Characters are code points."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_THRESHOLD = 30
SKETCH_WORDS = 4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does no subexpression elimination inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _bitwise_or_all(*masks: Column) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), masks)


def _common_affix_length(
    a: Column,
    b: Column,
    get_affix: Callable[[Column, Column], Column],
    max_length: Column,
) -> Column:
    """Binary search for the length of the common prefix or suffix (per ``get_affix``), capped at ``max_length``."""

    def search(limit: Column) -> Column:
        def try_extend(length: Column, step: Column) -> Column:
            can_extend = (step <= limit - length) & (
                get_affix(a, length + step) == get_affix(b, length + step)
            )
            return F.when(can_extend, length + step).otherwise(length)

        return F.aggregate(
            F.lit([2**power for power in reversed(range(31))]), F.lit(0), try_extend
        )

    return let(max_length, search)


def _strip_common_affixes(a: Column, b: Column) -> Column:
    """Return both strings as character arrays without their common prefix and suffix.

    A space is prepended to each so that neither array is empty.
    """
    min_length = F.least(F.length(a), F.length(b))

    def strip_affixes(prefix_len: Column, suffix_len: Column) -> Column:
        remainders = (
            F.substring(text, prefix_len + 1, F.length(text) - prefix_len - suffix_len)
            for text in (a, b)
        )
        return F.array(
            *(F.split(F.concat(F.lit(" "), remainder), "") for remainder in remainders)
        )

    return let(
        _common_affix_length(a, b, F.left, min_length),
        lambda prefix_len: let(
            _common_affix_length(a, b, F.right, min_length - prefix_len),
            lambda suffix_len: strip_affixes(prefix_len, suffix_len),
        ),
    )


def _banded_edit_distance(pattern: Column, text: Column, threshold: int) -> Column:
    """Run Myers' bit-vector algorithm on a diagonal band of the distance matrix (Hyyrö, 2003).

    Bit ``threshold`` is the main diagonal. ``up`` and ``down`` mark the cells of a column with a vertical delta
    of +1 and -1 from the cell above, and ``score`` tracks the diagonal that ends in the last cell.
    """
    band_mask = 2 ** (2 * threshold + 1) - 1
    upper_mask = 2**threshold - 1
    length_diff = F.size(pattern) - F.size(text)

    def make_state(up: Column, down: Column, score: Column) -> Column:
        return F.struct(
            up.cast("long").alias("up"),
            down.cast("long").alias("down"),
            score.cast("int").alias("score"),
        )

    def build_match_mask(character: Column, col_index: Column) -> Column:
        offsets = range(-threshold, threshold + 1)
        bits = (
            F.when(F.get(pattern, col_index + offset) == character, 2**bit).otherwise(0)
            for bit, offset in enumerate(offsets)
        )
        return _bitwise_or_all(*bits).cast("long")

    def advance(state: Column, match_mask: Column) -> Column:
        up = state["up"]
        down = state["down"]
        score = state["score"]

        def compute_next_state(diag_zero: Column) -> Column:
            horiz_pos = down.bitwiseOR(F.bitwise_not(diag_zero.bitwiseOR(up)))
            horiz_neg = diag_zero.bitwiseAND(up)
            shifted = F.shiftright(diag_zero, 1)
            new_up = horiz_neg.bitwiseOR(
                F.bitwise_not(shifted.bitwiseOR(horiz_pos))
            ).bitwiseAND(band_mask)
            return make_state(
                new_up,
                shifted.bitwiseAND(horiz_pos),
                score + 1 - F.bit_get(diag_zero, threshold + length_diff),
            )

        diag_zero_expr = _bitwise_or_all(
            (match_mask.bitwiseAND(up) + up).bitwiseXOR(up), match_mask, down
        ).bitwiseAND(band_mask)
        return F.when(score > threshold, state).otherwise(
            let(diag_zero_expr, compute_next_state)
        )

    initial_state = make_state(
        F.lit(band_mask - upper_mask), F.lit(upper_mask), F.abs(length_diff)
    )
    return F.aggregate(F.transform(text, build_match_mask), initial_state, advance)[
        "score"
    ]


def edit_distance_within(a: Column, b: Column, threshold: int) -> Column:
    """Return the Levenshtein distance of two strings, or null if it exceeds ``threshold`` or either input is null."""
    if not 0 <= threshold <= MAX_THRESHOLD:
        raise ValueError(f"The threshold must be from 0 to {MAX_THRESHOLD}.")
    score = let(
        _strip_common_affixes(a, b),
        lambda stripped: _banded_edit_distance(stripped[0], stripped[1], threshold),
    )
    return F.when(
        a.isNotNull() & b.isNotNull(),
        let(score, lambda distance: F.when(distance <= threshold, distance)),
    )


def bigram_sketch(text: Column) -> Column:
    """Return a 256-bit sketch in which each bit is the parity of the number of character bigrams that hash to it."""

    def hash_bigrams(chars: Column) -> Column:
        return F.transform(
            chars,
            lambda char, i: F.pmod(
                F.hash(char, F.get(chars, i + 1)), 64 * SKETCH_WORDS
            ),
        )

    def build_word(buckets: Column, word_index: int) -> Column:
        def flip_bit(bits: Column, bucket: Column) -> Column:
            flipped = bits.bitwiseXOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), bucket % 64)
            )
            return F.when(F.shiftright(bucket, 6) == word_index, flipped).otherwise(
                bits
            )

        return F.aggregate(buckets, F.lit(0).cast("long"), flip_bit)

    return let(
        let(F.split(text, ""), hash_bigrams),
        lambda buckets: F.array(*(build_word(buckets, n) for n in range(SKETCH_WORDS))),
    )


def may_be_within_distance(a: Column, b: Column, threshold: int) -> Column:
    """Check whether two ``bigram_sketch`` values could come from texts within ``threshold`` edits.

    An edit flips at most 4 bits, so there are no false negatives.
    """
    return (
        sum(F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SKETCH_WORDS))
        <= 4 * threshold
    )
