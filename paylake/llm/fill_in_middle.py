"""Fill-in-the-middle training texts: the middle of a document moves behind its end, and back again.

A text is cut into lines, two cuts between lines split it into prefix, middle and suffix, and the parts are put
together as ``<P>prefix<S>suffix<M>middle`` ("psm") or ``<S>suffix<P>prefix<M>middle`` ("spm"). Cuts and form are
drawn from a hash of the doc_id, so a rerun gives the same texts.

The parts of a whole Arrow batch move at once. Within a part all bytes are displaced equally, so the displacement
is noted where it changes, summed up along the batch, and every byte is scattered to its new place. Restoring finds
the marks in the output, works out the same displacements and gathers the bytes back.

Defined cases: a NULL text is an empty one. An empty text, one that already holds a mark, and a share of the others
(``rate``) stay plain: they are passed on as they are. A NULL doc_id draws like an empty id. Rows are never merged, and
other columns are carried along, except those named like a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.llm.text import full_text

MARKS = (b"<P>", b"<S>", b"<M>")
MARK = 3  # bytes in a mark
RESULTS = {"n_lines": T.LongType(), "form": T.StringType(), "prefix_chars": T.LongType(), "middle_chars": T.LongType(),
           "output": T.StringType()}
BYTES_AT_ONCE = 8_000_000  # whole texts together; a longer text is moved alone


def draws(doc_id: Column, seed: int) -> Column:
    """Four numbers from 0 to 2^32 - 1 that depend on the id and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)])


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each one starts, followed by the end."""
    texts = texts.cast(pa.large_binary())
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    content = texts.buffers()[2]
    data = np.frombuffer(content, np.uint8) if content is not None else np.empty(0, np.uint8)
    return data[starts[0]: starts[-1]], starts - starts[0]


def _texts(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.string(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)])


def _marks_in(data: np.ndarray, mark: bytes) -> np.ndarray:
    """Where the mark begins; one that only two neighbouring texts form together counts too, see ``_holds``."""
    at = np.flatnonzero(data[:-2] == mark[0]) if len(data) > 2 else np.empty(0, np.int64)
    return at[(data[at + 1] == mark[1]) & (data[at + 2] == mark[2])]


def _holds(at: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which texts hold a whole mark."""
    first = np.searchsorted(at, starts[:-1])
    return np.append(at, np.iinfo(np.int64).max // 2)[first] + MARK <= starts[1:]


def _sources(starts: np.ndarray, prefix: np.ndarray, middle: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts its place in the output, and where each output starts.

    ``prefix`` and ``middle`` are lengths in bytes; ``form`` is 0 (plain), 1 (psm) or 2 (spm).
    """
    size = np.diff(starts)
    suffix = size - prefix - middle
    out = np.concatenate([[0], np.cumsum(size + 3 * MARK * (form > 0))])
    moved = (out - starts)[:-1]
    psm, spm = form == 1, form == 2
    shifts = np.stack([moved + psm * MARK + spm * (2 * MARK + suffix),
                       moved + (form > 0) * (3 * MARK + suffix),
                       moved + psm * (2 * MARK - middle) + spm * (MARK - prefix - middle)], axis=1).ravel()
    begins = np.stack([starts[:-1], starts[:-1] + prefix, starts[:-1] + prefix + middle], axis=1).ravel()
    changes = np.zeros(starts[-1] + 1, np.int64 if out[-1] > np.iinfo(np.int32).max else np.int32)
    np.add.at(changes, begins, np.diff(shifts, prepend=0).astype(changes.dtype))
    place = np.cumsum(changes[:-1], dtype=changes.dtype)
    place += np.arange(len(place), dtype=changes.dtype)
    return place, out


def _mark_places(out: np.ndarray, prefix: np.ndarray, suffix: np.ndarray, form: np.ndarray) -> list[np.ndarray]:
    """Where the prefix, suffix and middle marks of the moved texts stand in the output."""
    start, psm = out[:-1][form > 0], form[form > 0] == 1
    prefix, suffix = prefix[form > 0], suffix[form > 0]
    return [np.where(psm, start, start + MARK + suffix), np.where(psm, start + MARK + prefix, start), start + 2 * MARK + prefix + suffix]


def _rearranged(texts: pa.Array, drawn: np.ndarray, rate: int, spm_share: int) -> list[pa.Array]:
    """The columns of ``RESULTS`` for the texts; ``drawn`` has their four numbers."""
    data, starts = _flat(texts)
    size, begin, end = np.diff(starts), starts[:-1], starts[1:]
    breaks = np.flatnonzero(data == ord("\n"))
    first, last = np.searchsorted(breaks, begin), np.searchsorted(breaks, end)
    full = last - first
    lines = full + ((size > 0) & (np.append(data, 0)[end - 1] != ord("\n")))

    def cut(after: np.ndarray) -> np.ndarray:
        """The offset behind so many lines."""
        behind = np.append(breaks, 0)[first + np.maximum(after, 1) - 1] + 1
        return np.where(after == 0, begin, np.where(after <= full, behind, end))

    a, b = drawn[:, 0] % (lines + 1), drawn[:, 1] % (lines + 1)
    plain = (size == 0) | (drawn[:, 2] % 100 >= rate)
    for mark in MARKS:
        plain |= _holds(_marks_in(data, mark), starts)
    form = np.where(plain, 0, np.where(drawn[:, 3] % 100 < spm_share, 2, 1))
    head, tail = cut(np.minimum(a, b)), cut(np.maximum(a, b))
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])  # UTF-8 bytes that start a character

    place, out = _sources(starts, head - begin, tail - head, form)
    output = np.empty(out[-1], np.uint8)
    output[place] = data
    for mark, at in zip(MARKS, _mark_places(out, head - begin, end - tail, form)):
        output[at[:, None] + np.arange(MARK)] = np.frombuffer(mark, np.uint8)
    return [pa.array(lines), pa.array(np.array(["plain", "psm", "spm"])[form]), pa.array(chars[head] - chars[begin], mask=plain),
            pa.array(chars[tail] - chars[head], mask=plain), _texts(output, out)]


def _restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The texts that the outputs were made of."""
    data, out = _flat(outputs)
    form = np.select([np.asarray(forms) == "psm", np.asarray(forms) == "spm"], [1, 2], 0)
    begin, end = out[:-1], out[1:]
    p, s, m = (np.append(at, 0)[np.searchsorted(at, begin)] for at in (_marks_in(data, mark) for mark in MARKS))
    prefix = np.where(form == 0, 0, np.where(form == 1, s - p, m - p) - MARK)
    suffix = np.where(form == 0, 0, np.where(form == 1, m - s, p - s) - MARK)
    middle = np.where(form == 0, 0, end - m - MARK)
    starts = np.concatenate([[0], np.cumsum(np.where(form == 0, end - begin, prefix + middle + suffix))])
    place, _ = _sources(starts, prefix, middle, form)
    return _texts(data[place], starts)


def _by_size(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The same rows in runs of about ``BYTES_AT_ONCE`` bytes of text."""
    for batch in batches:
        ends = np.cumsum(np.diff(_flat(batch.column(text))[1]))
        at = 0
        while at < len(ends):
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + BYTES_AT_ONCE, side="right")))
            yield batch.slice(at, to - at)
            at = to


def _with_columns(rows: DataFrame, source: str, dropped: list[str], added: dict[str, T.DataType],
                  make: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Replace the ``dropped`` columns by those that ``make`` returns for a run of rows."""
    kept = [f for f in rows.schema.fields if f.name not in dropped]
    names = [*[f.name for f in kept], *added]

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _by_size(batches, source):
            yield pa.RecordBatch.from_arrays([*[run.column(f.name) for f in kept], *make(run)], names=names)

    return rows.mapInArrow(made, T.StructType([*kept, *[T.StructField(name, kind) for name, kind in added.items()]]))


def rearrange(docs: DataFrame, text: str = "text", seed: int = 7, rate: int = 100, spm_share: int = 50) -> DataFrame:
    """Every row without its text, with the columns of ``RESULTS``.

    ``rate`` is the percentage of texts whose middle is moved, ``spm_share`` the percentage of these in the form "spm".
    ``n_lines`` counts the text's lines; the lengths of prefix and middle are in characters, NULL for plain texts.
    """
    ready = docs.drop(*RESULTS).withColumns({"__draws": draws(F.col("doc_id"), seed), "__text": full_text(F.col(text))}).drop(text)

    def make(run: pa.RecordBatch) -> list[pa.Array]:
        drawn = run.column("__draws").flatten().to_numpy().reshape(-1, 4)
        return _rearranged(run.column("__text"), drawn, rate, spm_share)

    return _with_columns(ready, "__text", ["__text", "__draws"], RESULTS, make)


def restore(rearranged: DataFrame, output: str = "output", form: str = "form", into: str = "restored") -> DataFrame:
    """Replace the output column by the text it was made of, read from the output and its form alone."""
    return _with_columns(rearranged, output, [output, into], {into: T.StringType()},
                         lambda run: [_restored(run.column(output), run.column(form))])
