"""What changed between two versions of a text, from sketches of a fixed size.

A text is fingerprinted by an invertible Bloom lookup table over its paragraphs. Each paragraph's
digest goes into one cell of each of three small tables; a cell holds how many digests it got, their
XOR and a check sum. Subtracting two versions' cells cancels the paragraphs that they share. A cell
left with one digest gives it away; taking it out of its other cells frees more of them, until all
differing digests are known. Where too many differ for this to end, both versions' digests are dealt
over eight times as many cells by a few of their bits, and each part is tried again.

Everything is one column expression over the two texts, so nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Tables, and the cells of each: 24 cells recover about 16 differences.
TABLES, PLACES = 3, 8
#: A digest's top nine bits place it in the tables; three others deal it at each retry.
_PLACE_BITS, _DEAL_BITS, _RETRIES = 3, 3, 18
#: Rounds of taking out digests; a sketch that isn't empty by then counts as failed.
_ROUNDS = 16
_CHANGES = "array<struct<count: int, digest: bigint>>"
#: A line, or part of a long one: 100 characters and what follows to the end of a sentence, but at
#: most 200 more.
PARAGRAPH = r"[^\n]{0,100}[^\n.!?]{0,200}[\n.!?]*"
_BLANKS = " \t\r\n"


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def paragraph_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs, without the blanks around them. Null
    and empty texts have none."""
    found = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0)), lambda p: F.btrim(p, F.lit(_BLANKS)))
    return F.array_distinct(F.transform(F.filter(found, lambda p: p != ""), lambda p: F.xxhash64(p)))


def _place(digest: Column, table: int) -> Column:
    return F.shiftrightunsigned(digest, 64 - _PLACE_BITS * (table + 1)).bitwiseAND(F.lit(PLACES - 1))


def _take(cell: Column, digest: Column, count: Column) -> Column:
    return F.struct(
        (cell["count"] + count).alias("count"),
        cell["digests"].bitwiseXOR(digest).alias("digests"),
        cell["checks"].bitwiseXOR(F.hash(digest)).alias("checks"),
    )


def _cells(changes: Column) -> Column:
    """The cells of the three tables, one after another, after each of ``changes``."""
    empty = F.struct(F.lit(0).alias("count"), F.lit(0).cast("bigint").alias("digests"), F.lit(0).alias("checks"))

    def cells(table: int) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(PLACES - 1)),
            lambda place: F.aggregate(F.filter(changes, lambda c: _place(c["digest"], table) == place), empty, lambda cell, c: _take(cell, c["digest"], c["count"])),
        )

    return F.concat(*map(cells, range(TABLES)))


def _signed(digests: Column, count: int) -> Column:
    return F.transform(digests, lambda d: F.struct(F.lit(count).alias("count"), d.alias("digest")))


def sketch(digests: Column) -> Column:
    """The cells that hold ``digests``."""
    return _with(_signed(digests, 1), _cells)


def subtract(new: Column, old: Column) -> Column:
    """Cells of the digests that only one of two sketches holds; old ones count below zero."""
    return F.zip_with(
        new, old,
        lambda a, b: F.struct(
            (a["count"] - b["count"]).alias("count"),
            a["digests"].bitwiseXOR(b["digests"]).alias("digests"),
            a["checks"].bitwiseXOR(b["checks"]).alias("checks"),
        ),
    )


def peel(cells: Column) -> Column:
    """``cells`` left and ``found``, the digests recovered, each with its ``count`` (1 or -1).
    All of them are known if no cell is left with anything in it."""
    def single(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (F.hash(cell["digests"]) == cell["checks"])

    def without(cells: Column, found: Column) -> Column:
        def free(table: int) -> Column:
            return F.transform(
                F.slice(cells, table * PLACES + 1, PLACES),
                lambda cell, place: F.aggregate(F.filter(found, lambda d: _place(d["digest"], table) == place), cell, lambda left, d: _take(left, d["digest"], -d["count"])),
            )

        return F.concat(*map(free, range(TABLES)))

    def step(state: Column, _: Column) -> Column:
        singles = F.transform(F.filter(state["cells"], single), lambda c: F.struct(c["count"].alias("count"), c["digests"].alias("digest")))
        return F.when(state["ended"], state).otherwise(_with(F.array_distinct(singles), lambda found: F.struct(
            F.when(F.size(found) == 0, state["cells"]).otherwise(without(state["cells"], found)).alias("cells"),
            F.concat(state["found"], found).alias("found"),
            (F.size(found) == 0).alias("ended"),
        )))

    start = F.struct(cells.alias("cells"), F.array().cast(_CHANGES).alias("found"), F.lit(False).alias("ended"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, step)


def _deal(changes: Column, retry: Column) -> Column:
    """``changes`` in eight parts, by three bits of the digests for each retry. Empty parts go."""
    def bits(change: Column) -> Column:
        return F.call_function("shiftrightunsigned", change["digest"], retry * _DEAL_BITS).bitwiseAND(F.lit(7))

    parts = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda n: F.filter(changes, lambda c: bits(c) == n))
    return F.filter(parts, lambda p: F.size(p) > 0)


def differences(new: Column, old: Column, new_sketch: Column, old_sketch: Column) -> Column:
    """``added`` and ``removed``: the digests that only one of two versions holds, and
    ``retries``, how often larger sketches were needed.

    ``new`` and ``old`` are the versions' ``paragraph_digests``, read only for retries. These end:
    digests that share a cell in every table are dealt apart by their other bits.
    """
    def complete(peeled: Column) -> Column:
        return F.forall(peeled["cells"], lambda c: (c["count"] == 0) & (c["digests"] == 0))

    def attempt(part: Column, retry: Column) -> Column:
        return _with(
            peel(_cells(part)),
            lambda peeled: F.when(complete(peeled), F.struct(F.array().cast(f"array<{_CHANGES}>").alias("parts"), peeled["found"].alias("found"))).otherwise(
                F.struct(_deal(part, retry).alias("parts"), F.array().cast(_CHANGES).alias("found"))
            ),
        )

    def again(state: Column, retry: Column) -> Column:
        return F.when(F.size(state["parts"]) == 0, state).otherwise(_with(
            F.transform(state["parts"], lambda part: attempt(part, retry)),
            lambda tried: F.struct(
                F.flatten(F.transform(tried, lambda t: t["parts"])).alias("parts"),
                F.concat(state["found"], F.flatten(F.transform(tried, lambda t: t["found"]))).alias("found"),
                retry.alias("retries"),
            ),
        ))

    def retried() -> Column:
        parts = _with(F.concat(_signed(new, 1), _signed(old, -1)), lambda changes: _deal(changes, F.lit(0)))
        start = F.struct(parts.alias("parts"), F.array().cast(_CHANGES).alias("found"), F.lit(0).alias("retries"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(_RETRIES - 1)), start, again, lambda s: F.struct(s["found"], s["retries"]))

    def side(found: Column, count: int) -> Column:
        return F.transform(F.filter(found, lambda d: d["count"] == count), lambda d: d["digest"])

    first = lambda peeled: F.when(complete(peeled), F.struct(peeled["found"].alias("found"), F.lit(0).alias("retries"))).otherwise(retried())
    return _with(
        _with(peel(subtract(new_sketch, old_sketch)), first),
        lambda done: F.struct(side(done["found"], 1).alias("added"), side(done["found"], -1).alias("removed"), done["retries"].alias("retries")),
    )


def likeness(new: Column, old: Column, changes: Column) -> Column:
    """Shared paragraphs of two versions as a share of all their distinct ones; 1 if both have
    none. ``changes`` are their ``differences``."""
    def share(changes: Column) -> Column:
        every = F.size(new) + F.size(changes["removed"])
        return F.when(every == 0, F.lit(1.0)).otherwise((F.size(new) - F.size(changes["added"])) / every)

    return _with(changes, share)


def fingerprint(cells: Column) -> Column:
    """A sketch as text: 32 hexadecimal digits for each cell (count, digests, check)."""
    digits = lambda number, width: F.lpad(F.hex(number), width, "0")
    return F.array_join(F.transform(cells, lambda c: F.concat(digits(c["count"], 8), digits(c["digests"], 16), F.substring(digits(c["checks"], 16), 9, 8))), "")
