"""Document fingerprints that tell how much two versions of a text share.

A text is cut into paragraphs (sentences or lines), each with a digest. A fingerprint is an
invertible Bloom lookup table: every digest is added to one cell in each of three parts,
and a cell holds only how many digests it got and their XOR. Subtracting two fingerprints
cancels what both texts have; the rest is peeled: a cell with one digest left gives it away,
it is taken out of its other cells, and so on. Where too many digests differ for that, the
digests are dealt over more and larger tables. Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A sentence or line with what ends it; long ones are cut every 160 characters.
PARAGRAPH = r"[^.!?\n]{1,160}[.!?\n]*|[.!?\n]+"
PARTS, CELLS = 3, 8
#: Cells in each part of the tables tried in turn for the digests dealt to one of them.
LARGER = (16, 48, 192)
_DEALT = 16
_CHECK_BITS = 20


def _long(value: int | Column) -> Column:
    return (value if isinstance(value, Column) else F.lit(value)).cast("bigint")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _checked(digest: Column) -> Column:
    """The digest's upper bits with a check of them below, and the lowest bit set. A XOR of
    several such numbers does not pass for one."""
    upper = digest.bitwiseAND(_long(-1 << _CHECK_BITS))
    return upper.bitwiseOR(F.xxhash64(upper).bitwiseAND(_long((1 << _CHECK_BITS) - 2))).bitwiseOR(_long(1))


def paragraph_digests(text: Column) -> Column:
    """Sorted distinct digests of a text's paragraphs; none for a null or empty text."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    return F.sort_array(F.array_distinct(F.transform(found, lambda p: _checked(F.xxhash64(p)))))


def _cell(digest: Column, part: int, cells: int) -> Column:
    """The digest's cell in a part; each part uses other bits."""
    return F.pmod(F.shiftrightunsigned(digest, _CHECK_BITS + 14 * part), F.lit(cells))


def sketch(digests: Column, cells: int = CELLS) -> Column:
    """The table of some digests: ``n`` and ``keys`` for each cell, part after part."""

    def owners(part: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(cells - 1)), lambda i: F.filter(digests, lambda d: _cell(d, part, cells) == i))

    return F.transform(
        F.concat(*map(owners, range(PARTS))),
        lambda own: F.struct(_long(F.size(own)).alias("n"), F.aggregate(own, _long(0), lambda keys, d: keys.bitwiseXOR(d)).alias("keys")),
    )


def _minus(x: Column, y: Column) -> Column:
    return F.struct((x["n"] - y["n"]).alias("n"), x["keys"].bitwiseXOR(y["keys"]).alias("keys"))


def peel(a: Column, b: Column, cells: int, rounds: int = 6) -> Column:
    """How many digests are only in table ``a`` (``first``) and only in ``b`` (``second``),
    or null if some can't be recovered. Both have ``cells`` cells in each part."""

    def remove(state: Column, single: Column) -> Column:
        def without(cell: Column, i: Column) -> Column:
            return F.aggregate(F.filter(single, lambda s: F.array_contains(s["cells"], i)), cell, _minus)

        first = _long(F.size(F.filter(single, lambda s: s["n"] > 0)))
        return F.struct(
            F.transform(state["cells"], without).alias("cells"),
            (state["first"] + first).alias("first"),
            (state["second"] + F.size(single) - first).alias("second"),
        )

    def turn(state: Column, _: Column) -> Column:
        single = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (_checked(c["keys"]) == c["keys"]))
        placed = F.transform(
            F.array_distinct(single),
            lambda c: F.struct(
                c["n"].alias("n"), c["keys"].alias("keys"), F.array(*[(_cell(c["keys"], part, cells) + part * cells).cast("int") for part in range(PARTS)]).alias("cells")
            ),
        )
        return _with(placed, lambda found: F.when(F.size(found) == 0, state).otherwise(remove(state, found)))

    start = F.struct(F.zip_with(a, b, _minus).alias("cells"), _long(0).alias("first"), _long(0).alias("second"))
    end = F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, turn)
    return _with(end, lambda s: F.when(F.forall(s["cells"], lambda c: (c["n"] == 0) & (c["keys"] == 0)), F.struct(s["first"].alias("first"), s["second"].alias("second"))))


def _dealt(digests: Column, bits: Column) -> Column:
    """Sorted digests cut into 2 to the ``bits`` groups by their uppermost bits. Even numbers
    that mark the borders are sorted in, so that no group has to search all digests."""
    borders = F.transform(F.sequence(_long(0), F.call_function("shiftleft", _long(1), bits) - 1), lambda k: F.call_function("shiftleft", k, 64 - bits).bitwiseXOR(_long(-(1 << 63))))

    def groups(mixed: Column) -> Column:
        places = F.filter(F.transform(mixed, lambda x, i: F.when(x.bitwiseAND(_long(1)) == 0, i + 1).otherwise(0)), lambda i: i > 0)
        return _with(F.concat(places, F.array(F.size(mixed) + 1)), lambda at: F.zip_with(F.slice(at, F.lit(1), F.size(at) - 1), F.slice(at, F.lit(2), F.size(at) - 1), lambda i, j: F.slice(mixed, i + 1, j - i - 1)))

    return _with(F.sort_array(F.concat(digests, borders)), groups)


def _difference_of_group(x: Column, y: Column) -> Column:
    """Tries larger tables until the digests that differ are recovered. If even the largest
    fails, as when digests share all cells, the groups themselves are compared."""
    tries = [peel(sketch(x, cells), sketch(y, cells), cells) for cells in LARGER]
    rest = F.struct(_long(F.size(F.array_except(x, y))).alias("first"), _long(F.size(F.array_except(y, x))).alias("second"))
    return F.coalesce(*tries, rest)


def difference(a: Column, b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """Digests only in ``a`` and only in ``b``: from the fingerprints if they hold enough,
    else from tables that grow with the texts."""
    bits = F.greatest(F.lit(0), F.ceil(F.log2((F.size(a) + F.size(b) + 1) / _DEALT))).cast("int")
    groups = F.zip_with(_dealt(a, bits), _dealt(b, bits), _difference_of_group)
    start = F.struct(_long(0).alias("first"), _long(0).alias("second"))
    dealt = F.aggregate(groups, start, lambda s, g: F.struct((s["first"] + g["first"]).alias("first"), (s["second"] + g["second"]).alias("second")))
    return F.coalesce(peel(sketch_a, sketch_b, CELLS), dealt)


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``, the fingerprint of the column ``text`` as hexadecimal text, and what
    ``with_likeness`` needs. Equal texts have equal fingerprints; a null text counts as empty."""
    cells = F.array_join(F.transform(f"_{name}_sketch", lambda c: F.concat(F.hex(c["n"]), F.lit("."), F.hex(c["keys"]))), "-")
    return docs.withColumn(f"_{name}", paragraph_digests(F.col(text))).withColumn(f"_{name}_sketch", sketch(F.col(f"_{name}"))).withColumn(name, cells)


def with_likeness(docs: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """Adds ``name``, the share of paragraphs that the texts of two fingerprints have in
    common, of those that either has: 1 for equal texts, also for empty ones."""
    found = docs.withColumn("_differ", difference(*[F.col(c) for c in (f"_{a}", f"_{b}", f"_{a}_sketch", f"_{b}_sketch")]))
    both = F.size(f"_{a}") + F.col("_differ.second")
    return found.withColumn(name, F.when(both == 0, 1.0).otherwise((F.size(f"_{a}") - F.col("_differ.first")) / both)).drop("_differ")
