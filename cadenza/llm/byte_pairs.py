"""Byte-level BPE encoding and decoding of a corpus, each distinct word encoded once.

Texts are cut into words at places where the split pattern always starts a new
match. Within a slice of documents each distinct word has a number, and a document
is the sequence of its words' numbers. All slices' words are shuffled by content, so
equal words meet and are encoded once for the whole corpus; their token ids go back
to the slices, where each document is put together by position. Decoding looks ids
up in the table of token bytes, whose size is that of the vocabulary.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from cadenza.llm.words import WHITE_SPACE, text_bytes

#: The split pattern of the vocabulary: each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that share one numbering of words.
SLICE_BYTES = 16 << 20
WORDS_IN_BATCH = 1 << 16
#: How many words of a task are gathered before their ids go back to the slices.
WORDS_SENT_BACK = 1 << 20


def _byte_set(*members: int) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(members)] = True
    return found


#: The first bytes of all Unicode white space in UTF-8: ASCII, U+0085 and U+00A0, U+1680, U+2000 to U+205F, U+3000.
_MAY_BE_WHITE = _byte_set(*WHITE_SPACE, 0xC2, 0xE1, 0xE2, 0xE3)
_ALPHANUMERIC = _byte_set(*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B))
_PUNCTUATION = _byte_set(*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a file of lines 'base64-token rank'; read where the job is started."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words start: at texts, at a space before other than white space, and
    between an ASCII letter or digit and the punctuation after it. The split pattern
    starts a match at each of these places, whatever is around them."""
    starts = np.zeros(len(data) + 1, bool)
    if len(data):
        starts[:-2] = (data[:-1] == 0x20) & ~_MAY_BE_WHITE[data[1:]]
        # The last space of a text has the next text behind it.
        starts[offsets[1:] - 1] = False
        starts[1:-1] |= _ALPHANUMERIC[data[:-1]] & _PUNCTUATION[data[1:]]
    starts[offsets] = True
    return np.flatnonzero(starts)


def _numbered_words(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray, int]:
    """Distinct words of some texts, the numbers of all words in order, words per text, and a key of the content."""
    data, offsets = text_bytes(texts)
    starts = _word_starts(data, offsets)
    buffers = [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, buffers).dictionary_encode()
    content = hashlib.blake2b(np.ascontiguousarray(data), digest_size=8)
    content.update(offsets.astype(np.int64))
    key = int.from_bytes(content.digest(), "big", signed=True)
    # Frequent words get small numbers, which take less room.
    appeared = coded.indices.to_numpy()
    by_use = np.argsort(-np.bincount(appeared, minlength=len(coded.dictionary)), kind="stable")
    numbers = np.empty(len(by_use), np.int32)
    numbers[by_use] = np.arange(len(by_use), dtype=np.int32)
    return coded.dictionary.take(pa.array(by_use)), numbers[appeared], np.diff(np.searchsorted(starts, offsets)), key


def _packed(values: np.ndarray) -> bytes:
    """Compress integers below 2**31, their first, second, third and last bytes side by side."""
    return pa.compress(values.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * count, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, count).T).view(np.int32).reshape(count)


def _text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Gather batches until they hold enough text to share a numbering; a longer text makes a slice longer."""
    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        low = 0
        ends = size + text_bytes(batch.column("text"))[1][1:]
        while low < batch.num_rows:
            high = int(np.searchsorted(ends, SLICE_BYTES)) + 1
            waiting.append(batch.slice(low, min(high, batch.num_rows) - low))
            if high > batch.num_rows:
                size = int(ends[-1])
                break
            yield pa.Table.from_batches(waiting)
            waiting, size, low = [], 0, high
            ends = ends - ends[high - 1]
    if waiting:
        yield pa.Table.from_batches(waiting)


def _slice_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each slice's distinct words with their numbers."""
    for rows in _text_slices(batches):
        words, _, _, key = _numbered_words(rows.column("text"))
        for at in range(0, len(words), WORDS_IN_BATCH):
            some = words.slice(at, WORDS_IN_BATCH).cast(pa.binary())
            numbers = pa.array(np.arange(at, at + len(some), dtype=np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), key)), numbers, some], names=["slice", "number", "word"])


def _slice_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each slice's documents: their ids, words per document and the numbers of all words in order."""
    for rows in _text_slices(batches):
        words, numbers, counts, key = _numbered_words(rows.column("text"))
        columns = [
            pa.array([key]),
            pa.array([len(words)], pa.int32()),
            pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
            pa.array([counts], pa.list_(pa.int64())),
            pa.array([_packed(numbers)]),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["slice", "n_distinct", "doc_ids", "counts", "numbers"])


def _ids_by_slice(words: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row for each slice: numbers of some of its words (as steps), ids per word and the ids."""
    words = pa.Table.from_batches(words)
    slices, numbers = words.column("slice").to_numpy(), words.column("number").to_numpy()
    order = np.lexsort((numbers, slices))
    slices, numbers, ids = slices[order], numbers[order], words.column("ids").combine_chunks().take(pa.array(order))
    sizes, flat = pc.list_value_length(ids).to_numpy(), ids.flatten().to_numpy()
    ends = np.concatenate([[0], np.cumsum(sizes)])
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(slices)) + 1, [len(slices)]])
    rows = [
        (slices[low], high - low, _packed(np.diff(numbers[low:high], prepend=0)), _packed(sizes[low:high]), _packed(flat[ends[low] : ends[high]]))
        for low, high in zip(cuts, cuts[1:])
    ]
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["slice", "n", "steps", "sizes", "ids"])


def _encoder(ranks: dict[bytes, int]) -> Callable:
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Words come sorted, so one that was encoded already can only be the last of the batch before."""
        vocabulary = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        last: dict[bytes, list[int]] = {}
        for batch in batches:
            coded = batch.column("word").dictionary_encode()
            words = coded.dictionary.to_pylist()
            ids = [last[word] if word in last else vocabulary.encode_ordinary(word.decode()) for word in words]
            last = dict(zip(words[-1:], ids[-1:]))
            found = pa.array(ids, pa.list_(pa.int32())).take(coded.indices)
            yield pa.RecordBatch.from_arrays([batch.column("slice"), batch.column("number"), found], names=["slice", "number", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send ids back in few large rows: single ones would take four times the room."""
        waiting: list[pa.RecordBatch] = []
        for batch in encoded(batches):
            waiting.append(batch)
            if sum(map(len, waiting)) >= WORDS_SENT_BACK:
                yield _ids_by_slice(waiting)
                waiting = []
        if sum(map(len, waiting)):
            yield _ids_by_slice(waiting)

    return run


def _assembled(documents: pa.Table, words: pa.Table) -> pa.Table:
    """Put the documents of a slice together from the ids of its words."""
    sizes = np.zeros(documents.column("n_distinct")[0].as_py(), np.int32)
    starts = np.zeros(len(sizes), np.int32)
    parts, at = [np.zeros(0, np.int32)], 0
    for row in words.to_pylist():
        numbers = np.cumsum(_unpacked(row["steps"], row["n"]))
        own = _unpacked(row["sizes"], row["n"])
        sizes[numbers], starts[numbers] = own, at + np.cumsum(own) - own
        at += int(own.sum())
        parts.append(_unpacked(row["ids"], int(own.sum())))
    if not sizes.all():
        raise ValueError("the documents changed between two reads; write them to a table first")
    ids = np.concatenate(parts)
    found = []
    for row in documents.to_pylist():
        counts = np.array(row["counts"], np.int64)
        order = _unpacked(row["numbers"], int(counts.sum()))
        # Where each token of the documents lies among the ids: its word's start and its place in the word.
        own = sizes[order]
        ends = np.zeros(len(own) + 1, np.int32)
        np.cumsum(own, out=ends[1:])
        places = np.repeat(starts[order] - ends[:-1], own)
        places += np.arange(ends[-1], dtype=np.int32)
        texts = pa.array(ends[np.concatenate([[0], np.cumsum(counts)])], pa.int32())
        found.append(pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "ids": pa.ListArray.from_arrays(texts, pa.array(ids[places]))}))
    return pa.concat_tables(found)


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of every text, as the vocabulary's own library encodes it without special tokens.

    Returns one row per input row with doc_id and ids; other columns are left
    out. NULL and empty texts have no ids. Repeated and missing ids are kept as
    they are. `docs` is read twice and must give the same rows both times, as
    stored tables do; otherwise the job fails.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    words = texts.mapInArrow(_slice_words, "slice long, number int, word binary")
    encoded = words.repartition("word").sortWithinPartitions("word").mapInArrow(_encoder(ranks), "slice long, n int, steps binary, sizes binary, ids binary")
    documents = texts.mapInArrow(_slice_documents, "slice long, n_distinct int, doc_ids array<long>, counts array<long>, numbers binary")
    return documents.groupBy("slice").cogroup(encoded.groupBy("slice")).applyInArrow(_assembled, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add `decoded`, the bytes that the tokens in `ids` stand for; a column of this name is replaced.

    The token table has one row per vocabulary entry, so each task holds it whole
    and joins all ids of a batch with it at once. NULL ids give empty bytes; ids
    that are not in the vocabulary fail the job.
    """
    encoded = encoded.drop("decoded")
    names = encoded.columns
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(tokens, pa.large_binary())
        for batch in batches:
            ids = batch.column("ids")
            found = table.take(ids.flatten())
            lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
            ends = np.concatenate([[0], np.cumsum(pc.binary_length(found).to_numpy())])[np.concatenate([[0], np.cumsum(lengths)])]
            whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int64)), found.buffers()[2]])
            yield pa.RecordBatch.from_arrays([*batch.columns, whole.cast(pa.binary())], names=[*names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))
