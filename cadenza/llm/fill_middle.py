"""Fill-in-the-middle training texts, made and undone with a piece table.

A document starts as one descriptor over its immutable text. Two cuts split it
into prefix, middle and suffix; arranging permutes the descriptors and puts
descriptors of a sentinel buffer between them. Text is copied once, when the
output is written, and digests are streamed from descriptor to descriptor. The
sentinels in an output lead back to the descriptors, and the inverse permutation
restores the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cadenza.llm.words import WHITE_SPACE, slices, text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Which parts follow which sentinels in each form.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
ADDED = [
    StructField("n_units", LongType()),
    StructField("form", StringType()),
    StructField("prefix_chars", LongType()),
    StructField("middle_chars", LongType()),
    StructField("output", StringType()),
    StructField("output_sha256", StringType()),
]
RESTORED = [StructField("restored", StringType()), StructField("restored_sha256", StringType())]

_IS_WHITE = np.zeros(256, bool)
_IS_WHITE[list(WHITE_SPACE)] = True


def _digest(pieces: list[memoryview]) -> str:
    stream = hashlib.sha256()
    for piece in pieces:
        stream.update(piece)
    return stream.hexdigest()


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12)]


def _arranged(form: str, parts: dict[bytes, memoryview]) -> list[memoryview]:
    """Descriptors of the output: each part behind its sentinel, in the form's order."""
    return [piece for mark in FORMS[form] for piece in (memoryview(mark), parts[mark])]


def _original(form: str, output: memoryview) -> list[memoryview]:
    """Descriptors of the text that an output was made from."""
    if form not in FORMS:
        return [output]
    raw, marks = output.obj, FORMS[form]
    at = [0]
    for mark in marks[1:]:
        at.append(raw.index(mark, at[-1] + len(mark)))
    ends = [*at[1:], len(raw)]
    parts = {mark: output[start + len(mark) : end] for mark, start, end in zip(marks, at, ends)}
    return [parts[PREFIX], parts[MIDDLE], parts[SUFFIX]]


def _formatted(seed: int, fim_percent: int, spm_percent: int) -> Callable:
    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        data, offsets = text_bytes(batch.column("text"))
        raw = data.tobytes()
        view = memoryview(raw)
        white = _IS_WHITE[data]
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        last_of_text = np.zeros(len(data) + 1, bool)
        last_of_text[offsets] = True
        # A unit is a word with the white space before it; white space at the end is one more.
        next_white = np.concatenate([white[1:], [True]]) if len(data) else white
        ends = np.flatnonzero((~white & next_white) | last_of_text[1:]) + 1
        first = np.searchsorted(ends, offsets, side="right")
        for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
            low, high = int(offsets[i]), int(offsets[i + 1])
            n = int(first[i + 1] - first[i])
            h1, h2, h3, h4 = _draws(seed, doc_id)
            marked = any(raw.find(mark, low, high) >= 0 for mark in (PREFIX, SUFFIX, MIDDLE))
            if n == 0 or marked or h3 % 100 >= fim_percent:
                text = view[low:high]
                yield n, "plain", None, None, str(text, "utf-8"), _digest([text])
                continue
            one, two = (low if k == 0 else int(ends[first[i] + k - 1]) for k in sorted((h1 % (n + 1), h2 % (n + 1))))
            form = "spm" if h4 % 100 < spm_percent else "psm"
            pieces = _arranged(form, {PREFIX: view[low:one], MIDDLE: view[one:two], SUFFIX: view[two:high]})
            yield n, form, int(chars[one] - chars[low]), int(chars[two] - chars[one]), str(b"".join(pieces), "utf-8"), _digest(pieces)

    return rows


def _restored(batch: pa.RecordBatch) -> Iterator[tuple]:
    for form, output in zip(batch.column("form").to_pylist(), batch.column("output").to_pylist()):
        pieces = _original(form, memoryview((output or "").encode()))
        yield str(b"".join(pieces), "utf-8"), _digest(pieces)


def _appending(docs: DataFrame, text: str, rows: Callable, added: list[StructField]) -> DataFrame:
    """Append the columns that `rows` gives for each row of a batch; earlier ones of these names go."""
    names = [field.name for field in added]
    kept = [field for field in docs.schema.fields if field.name not in names]
    schema = StructType([*kept, *added])
    keep = [field.name for field in kept]
    types = [pa.int64() if isinstance(field.dataType, LongType) else pa.string() for field in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                columns = zip(*rows(part))
                arrays = [pa.array(column, kind) for column, kind in zip(columns, types)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *arrays], names=[*keep, *names])

    return docs.mapInArrow(run, schema)


def fill_in_middle(docs: DataFrame, seed: int = 42, fim_percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """Move the middle of texts behind the rest, between sentinels.

    A text of n units (words with the white space before them) is cut before or
    after any of them; seed and doc_id alone decide where, and which form it takes:
    'plain' (unchanged), 'psm' (prefix, suffix, middle) or 'spm' (suffix, prefix,
    middle). Empty texts and texts that hold a sentinel stay plain. Returns all
    columns of `docs` with n_units, form, prefix_chars and middle_chars (NULL if
    plain), output and output_sha256; columns of these names are replaced. A NULL
    text counts as empty, a NULL doc_id as an id of its own, and repeated rows
    give repeated outputs.
    """
    return _appending(docs, "text", _formatted(seed, fim_percent, spm_percent), ADDED)


def restore_order(formatted: DataFrame) -> DataFrame:
    """Rebuild texts from output and form alone: adds restored and restored_sha256.

    A NULL output counts as empty and gives an empty text.
    """
    return _appending(formatted, "output", _restored, RESTORED)
