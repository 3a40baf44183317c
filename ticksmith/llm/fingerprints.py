"""Document fingerprints that tell how much of two versions is the same.

A text is a set of paragraph digests.  Its fingerprint is an invertible Bloom
lookup table: each digest is combined by exclusive or into one cell of each of
three rows.  Combining the tables of two versions cancels what they share.  A
cell that is left with a single digest shows it, taking that digest out of its
other cells shows more, and so on until all differing digests are found.  If
cells remain that nothing opens, the tables were too small for the difference,
and larger ones are tried.

Everything is a column expression of built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells in each of a table's three rows: the fingerprint's, then those tried
# when the difference is too large for it.
WIDTHS = (32, 512, 8192)
ROUNDS = 12
CHECK_BITS = 24
CHECK = (1 << CHECK_BITS) - 1
# Where the number of a row's cell starts in a digest.
ROW_BITS = (24, 37, 50)
# The start of a line, then the rest of it in longer pieces.
PARAGRAPH = r"(?m)^.{1,40}|.{1,160}"


def digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs; long ones count in pieces.

    The low bits of a digest repeat a hash of the others, which tells a single
    digest from several in one cell.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))

    def digest(piece: Column) -> Column:
        high = F.xxhash64(piece).bitwiseAND(F.lit(~CHECK))
        return high.bitwiseOR(F.xxhash64(high).bitwiseAND(F.lit(CHECK)))

    return F.array_distinct(F.transform(pieces, digest))


def _fold(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _row(values: Column, bits: int, start: int) -> Column:
    """One row of a table of 2 ** ``bits`` cells.  The bits of a digest from
    ``start`` on name its cell; the digests are dealt out by three bits at a
    time, so each is looked at a few times and not once for every cell."""
    digit = min(3, bits)
    below = bits - digit

    def part(number: Column) -> Column:
        return F.filter(
            values, lambda v: F.shiftright(v, start + below).bitwiseAND(F.lit((1 << digit) - 1)) == number
        )

    numbers = F.array(*(F.lit(n).cast("long") for n in range(1 << digit)))
    if not below:
        return F.transform(numbers, lambda n: _fold(part(n)))
    return F.flatten(F.transform(numbers, lambda n: _let(part(n), lambda some: _row(some, below, start))))


def table(values: Column, width: int) -> list[Column]:
    """The three rows of the lookup table of some digests."""
    return [_row(values, width.bit_length() - 1, start) for start in ROW_BITS]


def _xor(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))


def _alone(cell: Column) -> Column:
    """Whether a cell holds exactly one digest."""
    high = cell.bitwiseAND(F.lit(~CHECK))
    return (cell != 0) & (F.xxhash64(high).bitwiseAND(F.lit(CHECK)) == cell.bitwiseAND(F.lit(CHECK)))


def peel(rows: list[Column], width: int) -> Column:
    """The digests in a table: an array, or null if some can't be told apart."""

    def cells(state: Column) -> Column:
        return F.concat(state["r0"], state["r1"], state["r2"])

    def state_of(rows: list[Column], found: Column, more: Column) -> Column:
        return F.struct(*(x.alias(f"r{r}") for r, x in enumerate(rows)), found.alias("found"), more.alias("more"))

    def open_cells(state: Column) -> Column:
        def without(seen: Column) -> Column:
            rows = [_xor(state[f"r{r}"], taken) for r, taken in enumerate(table(seen, width))]
            return state_of(rows, F.concat(state["found"], seen), F.size(seen) > 0)

        return _let(F.array_distinct(F.filter(cells(state), _alone)), without)

    start = state_of(rows, F.array().cast("array<bigint>"), F.lit(True))
    end = F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, _: F.when(s["more"], open_cells(s)).otherwise(s)
    )
    return _let(end, lambda state: F.when(F.forall(cells(state), lambda c: c == 0), state["found"]))


def differing(a: Column, b: Column) -> Column:
    """The digests that only one of two versions has.

    Tables that fail are followed by larger ones; beyond the largest, the
    digests are compared one by one.
    """

    def attempt(width: int) -> Column:
        return peel([_xor(x, y) for x, y in zip(table(a, width), table(b, width), strict=True)], width)

    return F.coalesce(*map(attempt, WIDTHS), F.concat(F.array_except(a, b), F.array_except(b, a)))


def likeness(a: Column, b: Column) -> Column:
    """Shared paragraphs as a share of all paragraphs of two versions, 0 to 1.

    Both arguments are digests.  Two texts without any paragraph are alike.
    """
    both = F.size(a) + F.size(b)
    return _let(F.size(differing(a, b)), lambda d: F.when(both == 0, 1.0).otherwise((both - d) / (both + d)))


def fingerprint(values: Column) -> Column:
    """The smallest lookup table of a text's digests, as hexadecimal text
    after their number.  Equal texts have equal fingerprints."""
    cells = F.transform(F.concat(*table(values, WIDTHS[0])), lambda c: F.lpad(F.hex(c), 16, "0"))
    return F.concat_ws(":", F.size(values), F.array_join(cells, ""))
