"""Fill-in-the-middle training texts: the middle of a document moved behind its suffix.

A batch of texts is one run of bytes.  Scanning it for the cuts gives the
pieces; an array of differences at their beginnings, summed up, gives every
byte its displacement, and one scatter writes all outputs of the batch.  The
inverse finds the markers in the outputs and gathers the bytes back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = len(PREFIX)
PLAIN, PSM, SPM = 0, 1, 2
FORMS = ("plain", "psm", "spm")
#: Bytes that are moved at once; longer texts are moved alone.
BYTES_AT_ONCE = 4_000_000


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 1,
    plain_percent: int = 10,
    spm_percent: int = 20,
) -> DataFrame:
    """``docs`` with ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    A text of ``n`` code points is cut at two places, drawn from a hash of
    seed and id: reruns agree, and rows with equal ids and texts have equal
    results.  ``psm`` puts the middle last, ``spm`` puts the suffix first as
    well.  A null text counts as empty; a null id is hashed like an empty one.
    Empty texts, texts that contain a marker, and ``plain_percent`` of the others stay as
    they are (``plain``; no pieces).  The input's columns come back as the
    struct ``row``, without its text.
    """
    carried = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    name = F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))
    rows = docs.select(F.struct(*carried).alias("row"), text.alias("text"), F.sha2(F.concat(F.lit(f"{seed}:"), name), 256).alias("hash"))
    h1, h2, h3, h4 = (F.conv(F.substring("hash", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    n = F.char_length("text").cast("long")
    rows = rows.select("row", "text", n.alias("n"), (h1 % (n + 1)).alias("a"), (h2 % (n + 1)).alias("b"), h3.alias("h3"), h4.alias("h4"))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("n") == 0) | marked | (F.col("h3") % 100 >= 100 - plain_percent)
    form = F.when(plain, PLAIN).when(F.col("h4") % 100 < spm_percent, SPM).otherwise(PSM)
    rows = rows.select("row", "text", "n", F.least("a", "b").alias("first"), F.greatest("a", "b").alias("second"), form.alias("form"))
    moved = F.col("form") != PLAIN
    return rows.select(
        "row", "n", F.element_at(F.array(*map(F.lit, FORMS)), F.col("form") + 1).alias("form"),
        F.when(moved, F.col("first")).alias("prefix_chars"), F.when(moved, F.col("second") - F.col("first")).alias("middle_chars"),
        _rearranged(F.col("text"), F.col("first"), F.col("second"), F.col("form")).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output`` in the given form."""
    return _restored(output, F.array_position(F.array(*map(F.lit, FORMS)), form).cast("int") - 1)


@F.arrow_udf(StringType())
def _rearranged(texts: pa.Array, first: pa.Array, second: pa.Array, form: pa.Array) -> pa.Array:
    columns = [np.asarray(c) for c in (first, second, form)]
    return pa.concat_arrays([scatter(t, *(c[at] for c in columns)) for t, at in _runs(texts)])


@F.arrow_udf(StringType())
def _restored(outputs: pa.Array, form: pa.Array) -> pa.Array:
    form = np.asarray(form)
    return pa.concat_arrays([gather(t, form[at]) for t, at in _runs(outputs)])


def _runs(texts: pa.Array) -> Iterator[tuple[pa.Array, slice]]:
    """The texts in runs of about ``BYTES_AT_ONCE`` bytes."""
    run = _offsets(texts)[1:] // BYTES_AT_ONCE
    cuts = np.flatnonzero(np.diff(run)) + 1
    for begin, end in zip([0, *cuts], [*cuts, len(texts)], strict=True):
        yield texts[begin:end], slice(begin, end)


def _offsets(texts: pa.Array) -> np.ndarray:
    """Where each text begins in the array's bytes, and the end of the last."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if len(texts) == 0:
        return np.zeros(1, np.int64)
    return np.frombuffer(texts.buffers()[1], kind, len(texts) + 1, texts.offset * kind().itemsize).astype(np.int64)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and their bounds in it."""
    bounds = _offsets(texts)
    data = texts.buffers()[2] if len(texts) else None
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def _texts(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An array of texts from their bytes and bounds."""
    parts = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, parts).cast(pa.string())


def _displacements(begins: list[np.ndarray], shifts: list[np.ndarray], size: int) -> np.ndarray:
    """The shift of each of ``size`` bytes, from where pieces begin and how far each moves.

    Pieces are given in the order of their bytes, piece after piece of each text.
    """
    begin, shift = np.stack(begins, 1).ravel(), np.stack(shifts, 1).ravel()
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, begin, np.diff(shift, prepend=0))
    return np.cumsum(steps[:-1])


def scatter(texts: pa.Array, first: np.ndarray, second: np.ndarray, form: np.ndarray) -> pa.Array:
    """Rearrange texts, cut after ``first`` and ``second`` code points, to their forms."""
    data, bounds = _bytes(texts)
    begin, end = bounds[:-1], bounds[1:]
    letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    before = np.searchsorted(letters, begin)
    cut1, cut2 = letters[before + first], letters[before + second]

    moved = form != PLAIN
    sizes = end - begin + 3 * MARK * moved
    out_bounds = np.concatenate([[0], np.cumsum(sizes)])
    out = out_bounds[:-1]
    prefix, suffix = cut1 - begin, end - cut2
    to_prefix = np.where(form == SPM, out + suffix + 2 * MARK, out + MARK)
    to_suffix = np.where(form == SPM, out + MARK, out + prefix + 2 * MARK)
    to_middle = out + prefix + suffix + 3 * MARK
    shifts = [np.where(moved, to - at, out - begin) for to, at in ((to_prefix, begin), (to_middle, cut1), (to_suffix, cut2))]

    result = np.empty(out_bounds[-1], np.uint8)
    result[np.arange(len(data)) + _displacements([begin, cut1, cut2], shifts, len(data))] = data
    for marker, to in ((PREFIX, to_prefix), (SUFFIX, to_suffix), (MIDDLE, to_middle)):
        for i, letter in enumerate(marker.encode()):
            result[to[moved] - MARK + i] = letter
    return _texts(result, out_bounds)


def gather(outputs: pa.Array, form: np.ndarray) -> pa.Array:
    """The texts that ``scatter`` turned into ``outputs``.

    Outputs of a form other than plain hold each marker exactly once.
    """
    data, bounds = _bytes(outputs)
    moved = form != PLAIN
    at = {}
    for marker in (PREFIX, SUFFIX, MIDDLE):
        fits = np.ones(max(0, len(data) - MARK + 1), bool)
        for i, letter in enumerate(marker.encode()):
            fits &= data[i : len(data) - MARK + 1 + i] == letter
        found = np.flatnonzero(fits)
        owner = np.searchsorted(bounds, found, side="right") - 1
        found, owner = found[moved[owner]], owner[moved[owner]]
        if not np.array_equal(owner, np.flatnonzero(moved)):
            raise ValueError(f"an output does not hold {marker} exactly once")
        at[marker] = bounds[:-1].copy()
        at[marker][owner] = found + MARK
    end = np.where(form == SPM, at[PREFIX], at[SUFFIX]) - MARK
    last = at[MIDDLE] - MARK
    prefix = np.where(form == SPM, last, end) - at[PREFIX]
    suffix = np.where(form == SPM, end, last) - at[SUFFIX]
    sizes = np.diff(bounds) - 3 * MARK * moved
    text_bounds = np.concatenate([[0], np.cumsum(sizes)])
    begin = text_bounds[:-1]
    to_middle = np.where(moved, begin + prefix, begin)
    to_suffix = np.where(moved, begin + sizes - suffix, begin)
    shifts = [np.where(moved, at[m] - to, bounds[:-1] - begin) for m, to in ((PREFIX, begin), (MIDDLE, to_middle), (SUFFIX, to_suffix))]
    source = np.arange(text_bounds[-1]) + _displacements([begin, to_middle, to_suffix], shifts, text_bounds[-1])
    return _texts(data[source], text_bounds)
