"""Fill-in-the-middle examples: a text is cut in three and its middle moves to the end.

All texts of a batch lie one after another in one buffer.  A scan finds where their tokens
end.  Each part of a text then moves by one distance, so a difference array needs an entry
only where a part begins; its running sum is the distance of every byte, and one scatter
writes all texts of the batch.  Texts are restored the same way: the markers tell where the
parts are, and each byte is gathered from its distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.texts import prepare_workers, read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKER_BYTES = 3
PLAIN, SUFFIX_FIRST, PREFIX_FIRST = "plain", "spm", "psm"
# Shares, in percent, of texts that are cut and of cut texts that begin with their suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 50, 80
SEED = 42

# Bytes that are moved at a time; distances take eight times as much.
BLOCK = 1 << 20

_CUT = pa.struct([("output", pa.string()), ("form", pa.string()), ("n", pa.int64()),
                  ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and where each begins, the end last.

    Null texts have no bytes.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def as_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def token_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the tokens end: words with the white space before them, and white space that ends a text."""
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    last = np.zeros(len(data), bool)
    last[offsets[1:][np.diff(offsets) > 0] - 1] = True
    ends = last.copy()
    ends[:-1] |= ~space[:-1] & space[1:]
    return np.flatnonzero(ends) + 1


def markers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, text and letter of every marker."""
    found = np.flatnonzero((data[:-2] == PREFIX[0]) & (data[2:] == PREFIX[2])) if len(data) > 2 else np.zeros(0, np.int64)
    found = found[np.isin(data[found + 1], [PREFIX[1], SUFFIX[1], MIDDLE[1]])]
    text = np.searchsorted(offsets, found, "right") - 1
    whole = found + MARKER_BYTES <= offsets[text + 1]
    return found[whole], text[whole], data[found[whole] + 1]


def distances(starts: np.ndarray, moves: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places 0 to ``size``, in blocks, and how far each moves.

    ``moves`` says how far all from the place in ``starts`` on move, up to the next start.
    Starts rise, and of equal ones the last counts.
    """
    changes, total = np.diff(moves, prepend=0), 0
    edges = np.searchsorted(starts, np.minimum(np.arange(0, size + BLOCK, BLOCK), size))
    for i, first in enumerate(range(0, size, BLOCK)):
        difference = np.zeros(min(BLOCK, size - first), np.int64)
        here = slice(edges[i], edges[i + 1])
        np.add.at(difference, starts[here] - first, changes[here])
        difference[0] += total
        moved = np.cumsum(difference, out=difference)
        total = moved[-1]
        yield np.arange(first, first + len(moved)), moved


def characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of characters between each start and end."""
    return np.array([np.count_nonzero((data[a:b] & 0xC0) != 0x80) for a, b in zip(starts, ends)], np.int64)


def cut_texts(texts: pa.Array, draw_a: np.ndarray, draw_b: np.ndarray, forms: np.ndarray) -> pa.Array:
    """Cut and reorder a batch of texts; ``forms`` says what each becomes if it can be cut."""
    data, offsets = text_buffer(texts)
    starts, ends = offsets[:-1], offsets[1:]
    tokens = np.concatenate([[0], token_ends(data, offsets)])
    before = np.searchsorted(tokens, starts, "right") - 1
    n = np.searchsorted(tokens, ends, "right") - 1 - before
    forms = np.where(n == 0, PLAIN, forms)
    forms[markers(data, offsets)[1]] = PLAIN
    cut, suffix_first = forms != PLAIN, forms == SUFFIX_FIRST

    # Every text begins where a token before it ended, or at 0.
    units = np.sort(np.stack([draw_a % (n + 1), draw_b % (n + 1)]), axis=0)
    one, two = tokens[before + units]
    prefix, middle, suffix = one - starts, two - one, ends - two
    out_offsets = np.concatenate([[0], np.cumsum(ends - starts + cut * 3 * MARKER_BYTES)])
    base = out_offsets[:-1]
    prefix_at = base + cut * np.where(suffix_first, suffix + 2 * MARKER_BYTES, MARKER_BYTES)
    suffix_at = base + np.where(suffix_first, MARKER_BYTES, prefix + 2 * MARKER_BYTES)
    middle_at = base + prefix + suffix + 3 * MARKER_BYTES
    part_starts = np.stack([starts, one, two], axis=1)
    targets = np.stack([prefix_at, np.where(cut, middle_at, base + prefix), np.where(cut, suffix_at, base + prefix + middle)], axis=1)

    output = np.zeros(out_offsets[-1], np.uint8)
    for places, moved in distances(part_starts.ravel(), (targets - part_starts).ravel(), len(data)):
        output[places + moved] = data[places]
    for marker, at in ((PREFIX, prefix_at), (SUFFIX, suffix_at), (MIDDLE, middle_at)):
        for i, byte in enumerate(marker):
            output[at[cut] - MARKER_BYTES + i] = byte
    lengths = [pa.array(characters(data, a, b), mask=~cut) for a, b in ((starts, one), (one, two))]
    return pa.StructArray.from_arrays(
        [as_texts(output, out_offsets), pa.array(forms.tolist(), pa.string()), pa.array(n), *lengths], fields=list(_CUT))


def restore_texts(outputs: pa.Array, forms: np.ndarray) -> pa.Array:
    """The texts that a batch of outputs was made of."""
    data, offsets = text_buffer(outputs)
    starts, ends = offsets[:-1], offsets[1:]
    cut, suffix_first = forms != PLAIN, forms == SUFFIX_FIRST
    found, text, letter = markers(data, offsets)
    at = {}
    for marker in (PREFIX, SUFFIX, MIDDLE):
        at[marker] = starts.copy()
        mine = cut[text] & (letter == marker[1])
        at[marker][text[mine]] = found[mine] + MARKER_BYTES
    prefix = np.where(cut, np.where(suffix_first, at[MIDDLE], at[SUFFIX]) - MARKER_BYTES - at[PREFIX], ends - starts)
    middle = np.where(cut, ends - at[MIDDLE], 0)
    text_offsets = np.concatenate([[0], np.cumsum(ends - starts - cut * 3 * MARKER_BYTES)])
    base = text_offsets[:-1]
    part_starts = np.stack([base, base + prefix, base + prefix + middle], axis=1)
    sources = np.stack([at[PREFIX], at[MIDDLE], at[SUFFIX]], axis=1)
    restored = np.zeros(text_offsets[-1], np.uint8)
    for places, moved in distances(part_starts.ravel(), (sources - part_starts).ravel(), len(restored)):
        restored[places] = data[places + moved]
    return as_texts(restored, text_offsets)


def numbers(column: pa.Array) -> np.ndarray:
    return column.fill_null(0).to_numpy(zero_copy_only=False)


def middle_column(text: Column, draw_a: Column, draw_b: Column, form: Column) -> Column:
    """Struct of ``output``, ``form``, ``n`` (tokens), ``prefix_chars`` and ``middle_chars``.

    The two draws, whole numbers from 0 on, choose the cuts.  ``form`` is ``psm`` (prefix,
    suffix, middle), ``spm`` (suffix first) or ``plain``.  Empty and null texts and those that
    hold a marker stay plain, whose lengths are null.
    """

    @F.arrow_udf("output string, form string, n long, prefix_chars long, middle_chars long")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, one, other, forms in batches:
            yield cut_texts(texts, numbers(one), numbers(other), np.array(forms.to_pylist(), object))

    return cut(text, draw_a.cast("long"), draw_b.cast("long"), form)


def restored_column(output: Column, form: Column) -> Column:
    """The exact text that an output of the given form was made of."""

    @F.arrow_udf("string")
    def restore(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outputs, forms in batches:
            yield restore_texts(outputs, np.array(forms.to_pylist(), object))

    return restore(output, form)


def move_middles(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED,
                 cut_percent: int = CUT_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """All rows of ``docs`` with a struct ``example``, see :func:`middle_column`.

    A hash of seed and id decides whether, where and how a text is cut, so reruns agree and
    rows that share an id and a text are cut alike.  Rows without an id are cut as if it were
    empty.  A column ``example`` that ``docs`` already has is replaced.
    """
    prepare_workers(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    form = F.when(draw(2) % 100 >= cut_percent, PLAIN).when(draw(3) % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    return docs.withColumn("example", middle_column(F.col(text_col), draw(0), draw(1), form))


def middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its form, lengths, and digests of it and of what it restores to."""
    made = move_middles(read_table(spark, folder, "documents").select("doc_id", "text"))
    restored = restored_column(F.col("example.output"), F.col("example.form"))
    return made.select("doc_id", "example.n", "example.form", "example.prefix_chars", "example.middle_chars",
                       F.sha2("example.output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
