"""Fill-in-the-middle examples: a text's middle is moved to its end, so that a model learns to write it.

A text is cut into prefix, middle and suffix between units: words of ASCII letters,
or single other characters. Marks tell the parts apart::

    psm:  <P>prefix<S>suffix<M>middle        spm:  <S>suffix<P>prefix<M>middle

All texts of a batch are moved at once. The cuts, found in one scan, enter a
difference array; its running sum is the distance that each byte travels, by which
bytes are scattered to their new places. ``restored_text`` finds the marks in the
result and gathers the bytes back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .flat import flat_bytes, portions, to_arrow

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = 3
PLAIN, PSM, SPM = "plain", "psm", "spm"
INFILLED = T.StructType(
    [T.StructField(name, T.LongType()) for name in ("n_units", "prefix_chars", "middle_chars")]
    + [T.StructField("output", T.BinaryType())]
)
# Bytes whose distances are held at once, and bytes between two counts of a mask.
BLOCK = 1 << 20
STRIDE = 4096
_LETTER = np.zeros(256, bool)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = True


def unit_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which bytes begin a unit: a run of ASCII letters, or any other character."""
    letter = _LETTER[data]
    inside = np.zeros(len(data), bool)
    inside[1:] = letter[:-1]
    inside[bounds[:-1][bounds[:-1] < len(data)]] = False
    return np.where(letter, ~inside, data & 0xC0 != 0x80)


def set_before(mask: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many elements of ``mask`` are set before each place."""
    edges, which = np.unique(np.append(places, 0), return_inverse=True)
    between = np.add.reduceat(np.append(mask, False), edges, dtype=np.int64)
    return (np.cumsum(between) - between)[which[:-1]]


def places_of(mask: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Where the set elements with these numbers, from 0, lie in ``mask``; its length for one past the last."""
    if not len(mask):
        return np.zeros(len(numbers), np.int64)
    ends = np.cumsum(np.add.reduceat(mask, np.arange(0, len(mask), STRIDE), dtype=np.int64))
    strides = np.searchsorted(ends, numbers, "right")
    found = np.full(len(numbers), len(mask), np.int64)
    for i in np.flatnonzero(strides < len(ends)):
        start = int(strides[i]) * STRIDE
        earlier = ends[strides[i] - 1] if strides[i] else 0
        found[i] = start + np.flatnonzero(mask[start : start + STRIDE])[numbers[i] - earlier]
    return found


def distances(starts: np.ndarray, travelled: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of places from 0 to ``size``, and the distance that each place's byte travels.

    Stretches that begin at ``starts``, in order, travel ``travelled`` bytes each.
    """
    steps = np.diff(travelled, prepend=0)
    carried = 0
    for at in range(0, size, BLOCK):
        end = min(at + BLOCK, size)
        first, last = np.searchsorted(starts, (at, end))
        block = np.zeros(end - at, np.int64)
        np.add.at(block, starts[first:last] - at, steps[first:last])
        block[0] += carried
        np.cumsum(block, out=block)
        carried = block[-1]
        yield np.arange(at, end), block


def move_middles(
    data: np.ndarray, bounds: np.ndarray, cuts: np.ndarray, moved: np.ndarray, suffix_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The texts with their parts in new order and marked, and their offsets.

    ``cuts`` holds two rows, the bytes at which each text's middle and suffix begin.
    """
    start, end = bounds[:-1], bounds[1:]
    prefix, middle, suffix = cuts[0] - start, cuts[1] - cuts[0], end - cuts[1]
    new_bounds = bounds + np.append(0, np.cumsum(3 * MARK * moved))
    ahead = new_bounds[:-1] - start
    travelled = ahead + np.where(
        moved,
        np.where(
            suffix_first,
            [2 * MARK + suffix, 3 * MARK + suffix, MARK - prefix - middle],
            [MARK + 0 * suffix, 3 * MARK + suffix, 2 * MARK - middle],
        ),
        0,
    )
    out = np.empty(new_bounds[-1], np.uint8)
    for places, distance in distances(np.stack([start, *cuts]).T.ravel(), travelled.T.ravel(), len(data)):
        out[places + distance] = data[places]
    for mark, part in ((PREFIX, 0), (MIDDLE, 1), (SUFFIX, 2)):
        begins = (np.stack([start, *cuts])[part] + travelled[part] - MARK)[moved]
        for i, letter in enumerate(mark):
            out[begins + i] = letter
    return out, new_bounds


def put_back(data: np.ndarray, bounds: np.ndarray, moved: np.ndarray, suffix_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that ``move_middles`` was given, from its result and their order alone."""
    start, end = bounds[:-1], bounds[1:]

    def after_mark(mark: bytes) -> np.ndarray:
        """Where the part behind each text's first such mark begins."""
        is_mark = np.ones(max(len(data) - MARK + 1, 0), bool)
        for i, letter in enumerate(mark):
            is_mark &= data[i : len(data) - MARK + 1 + i] == letter
        found = np.append(np.flatnonzero(is_mark), len(data))
        return np.where(moved, found[np.searchsorted(found, start)] + MARK, start)

    prefix, middle, suffix = after_mark(PREFIX), after_mark(MIDDLE), after_mark(SUFFIX)
    of_prefix = np.where(moved, np.where(suffix_first, middle, suffix) - MARK - prefix, end - start)
    of_middle = np.where(moved, end - middle, 0)
    old_bounds = bounds - np.append(0, np.cumsum(3 * MARK * moved))
    starts = np.stack([old_bounds[:-1], old_bounds[:-1] + of_prefix, old_bounds[:-1] + of_prefix + of_middle])
    travelled = np.stack([prefix, middle, suffix]) - starts
    text = np.empty(old_bounds[-1], np.uint8)
    for places, distance in distances(starts.T.ravel(), travelled.T.ravel(), len(text)):
        text[places] = data[places + distance]
    return text, old_bounds


@F.arrow_udf(INFILLED)
def _infilled(texts: pa.Array, forms: pa.Array, firsts: pa.Array, seconds: pa.Array) -> pa.Array:
    done = []
    for a, b in portions(texts):
        data, bounds = flat_bytes(texts[a:b])
        form = forms[a:b].to_numpy(zero_copy_only=False)
        starts = unit_starts(data, bounds)
        before = set_before(starts, bounds)
        units = np.diff(before)
        drawn = np.stack([firsts[a:b].to_numpy(), seconds[a:b].to_numpy()]) % (units + 1)
        drawn.sort(axis=0)
        cuts = np.stack([np.where(d < units, places_of(starts, before[:-1] + d), bounds[1:]) for d in drawn])
        moved = form != PLAIN
        characters = [set_before(data & 0xC0 != 0x80, at) for at in (bounds[:-1], *cuts)]
        out = to_arrow(*move_middles(data, bounds, cuts, moved, form == SPM)).cast(pa.binary())
        parts = [pa.array(np.diff(characters, axis=0)[i], mask=~moved) for i in range(2)]
        done.append(pa.StructArray.from_arrays([pa.array(units), *parts, out], INFILLED.names))
    return pa.concat_arrays(done)


@F.arrow_udf(T.BinaryType())
def _restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    done = []
    for a, b in portions(outputs):
        form = forms[a:b].to_numpy(zero_copy_only=False)
        done.append(to_arrow(*put_back(*flat_bytes(outputs[a:b]), form != PLAIN, form == SPM)).cast(pa.binary()))
    return pa.concat_arrays(done)


def draws(doc_id: Column, seed: int = 1) -> Column:
    """Four numbers below 2**32 that depend on the id and the seed alone. A null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)))


def infill(
    docs: DataFrame,
    drawn: Column,
    text: str = "text",
    infilled: str = "infilled",
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
) -> DataFrame:
    """Add the struct ``infilled`` to ``docs``: ``form, n_units, prefix_chars, middle_chars, output``.

    The first two numbers of ``drawn`` (see ``draws``) choose the cuts, evenly among all places
    between units, the third whether the text stays ``plain``, the fourth between ``psm`` and
    ``spm``. A null text is empty. Empty texts and texts that hold a mark stay plain; plain texts have
    null part lengths. All rows and other columns are kept, but a column already called ``infilled``
    is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    marked = body.contains(PREFIX.decode()) | body.contains(SUFFIX.decode()) | body.contains(MIDDLE.decode())
    form = (
        F.when((body == "") | marked | (drawn[2] % 100 >= 100 - plain_percent), PLAIN)
        .when(drawn[3] % 100 < suffix_first_percent, SPM)
        .otherwise(PSM)
    )
    others = [c for c in docs.columns if c.lower() != infilled.lower()]
    moved = _infilled(body.cast("binary"), form, drawn[0], drawn[1])
    found = docs.select(*others, F.struct(form.alias("form"), moved.alias("moved")).alias(infilled))
    part = lambda name: F.col(f"{infilled}.moved.{name}")
    return found.select(
        *others,
        F.struct(
            F.col(f"{infilled}.form"),
            *(part(name) for name in ("n_units", "prefix_chars", "middle_chars")),
            part("output").cast("string").alias("output"),
        ).alias(infilled),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from, rebuilt from it and its form."""
    return _restored(output.cast("binary"), form).cast("string")
