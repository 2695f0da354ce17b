"""Pack tokenized documents into fixed-size training sequences.

Every document becomes its token ids and an end id. Whole windows of a long document are sequences of their
own. What is left of the documents is balanced over windows by Karmarkar-Karp multiway differencing: partial
partitions with the largest imbalance are merged so that the heavy windows of one meet the light windows of
the other. The number of windows follows from the capacity: it rises by one whenever the pieces hold more
than the windows so far. As documents may be cut anywhere, the small excess that differencing leaves in some
windows is cut off and moved to the windows that are short by as much, so windows end up full.

Packing happens inside each input partition, a few hundred documents at a time: nothing is shuffled, memory
is bounded by one Arrow batch of texts, and a lost task is simply run again with the same result.
"""

from __future__ import annotations

import heapq
import json
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from railpulse.llm.bpe import BYTE_SYMBOLS

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ID_BYTES = 4


@lru_cache(maxsize=2)
def byte_level_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """A function from text to its token ids as packed 32-bit integers.

    The ids are those of the byte-level tokenizer file without added special tokens; special tokens that are
    spelled out in the text keep their own ids.
    """
    spec = json.loads(tokenizer_json)
    byte_of = {symbol: value for value, symbol in enumerate(BYTE_SYMBOLS)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(byte_of.get, t)): rank for t, rank in spec["model"]["vocab"].items() if t not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> bytes:
        if any(map(text.__contains__, special)):
            return array("I", encoding.encode(text, allowed_special="all")).tobytes()
        return array("I", encoding.encode_ordinary(text)).tobytes()

    return encode


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Karmarkar-Karp: distribute items over ``windows`` groups of nearly equal total size.

    A partial partition is the list of its non-empty groups, heaviest first. The two partitions with the
    largest spread are merged heaviest group to lightest group until one is left. Ties go by input order.
    """
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    if windows == 1 or not heap:
        return [list(range(len(sizes)))] + [[] for _ in range(windows - 1)]
    order = len(sizes)
    while len(heap) > 1:
        _, _, heavy = heapq.heappop(heap)
        _, _, light = heapq.heappop(heap)
        meet = max(0, len(heavy) + len(light) - windows)
        both = heavy[: len(heavy) - meet] + light[: len(light) - meet]
        for (a, of_a), (b, of_b) in zip(heavy[len(heavy) - meet :], reversed(light[len(light) - meet :])):
            both.append((a + b, of_a + of_b))
        both.sort(key=lambda group: -group[0])
        least = both[-1][0] if len(both) == windows else 0
        heapq.heappush(heap, (least - both[0][0], order, both))
        order += 1
    groups = [items for _, items in heap[0][2]]
    return groups + [[] for _ in range(windows - len(groups))]


#: A piece of a document: (document, first token, token count).
Piece = tuple[int, int, int]


def _cut(piece: Piece, size: int) -> tuple[Piece, Piece]:
    doc, start, length = piece
    return (doc, start, size), (doc, start + size, length - size)


def balance(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows made of ``pieces``, and the pieces (less than one window) that are left over."""
    pieces, rest = list(pieces), []
    windows, spare = divmod(sum(p[2] for p in pieces), capacity)
    while spare:
        piece = pieces.pop()
        if piece[2] > spare:
            kept, piece = _cut(piece, piece[2] - spare)
            pieces.append(kept)
        spare -= piece[2]
        rest.append(piece)
    if not windows:
        return [], rest[::-1]
    packed = [[pieces[i] for i in group] for group in difference([p[2] for p in pieces], windows)]
    excess: list[Piece] = []
    for window in packed:
        over = sum(p[2] for p in window) - capacity
        while over > 0:
            piece = window.pop()
            if piece[2] > over:
                kept, piece = _cut(piece, piece[2] - over)
                window.append(kept)
            over -= piece[2]
            excess.append(piece)
    for window in packed:
        room = capacity - sum(p[2] for p in window)
        while room > 0:
            piece = excess.pop()
            if piece[2] > room:
                piece, left = _cut(piece, room)
                excess.append(left)
            room -= piece[2]
            window.append(piece)
    return packed, rest[::-1]


def powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    """Lay pieces out in windows whose sizes are the powers of two that their total is made of."""
    total, windows, pieces = sum(p[2] for p in pieces), [], pieces[::-1]
    for size in (1 << b for b in reversed(range(total.bit_length())) if total >> b & 1):
        windows.append([])
        while size:
            piece = pieces.pop()
            if piece[2] > size:
                piece, left = _cut(piece, size)
                pieces.append(left)
            size -= piece[2]
            windows[-1].append(piece)
    return windows


PACKED = "doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
    group: int = 512,
) -> DataFrame:
    """One row per piece of a document and its place in a training sequence.

    ``start`` and ``length`` say which of the document's ``doc_tokens`` ids the piece holds, ``sequence_id``
    and ``offset`` where it lies; ``with_ids`` adds the ids themselves as ``ids``. Sequences hold exactly
    ``capacity`` ids, except for the last ones of each partition, whose sizes are powers of two. A null or
    empty text is a document of one end id. Repeated rows are documents of their own. An empty table gives
    no rows. Columns other than id and text are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    source = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    id_type = source.schema["doc_id"].dataType
    schema = T.StructType.fromDDL(PACKED.format(id=id_type.simpleString()) + ", ids array<int>" * with_ids)
    end = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(tokenizer.value)
        sequence = TaskContext.get().partitionId() << 33
        ids: dict[int, tuple] = {}  # documents with pieces that are not placed yet
        waiting: list[Piece] = []
        rows: list[tuple] = []
        count = 0

        def place(windows: list[list[Piece]]) -> None:
            nonlocal sequence
            for window in windows:
                offset = 0
                for doc, start, length in window:
                    doc_id, packed, base = ids[doc]
                    own = packed[(start - base) * ID_BYTES : (start - base + length) * ID_BYTES]
                    row = (doc_id, start, length, zlib.crc32(own), base + len(packed) // ID_BYTES, sequence, offset)
                    rows.append(row + (own,) if with_ids else row)
                    offset += length
                sequence += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[] for _ in schema]
            arrays = [pa.array(c, k) for c, k in zip(columns, [batch_type] + [pa.int64()] * 6)]
            if with_ids:  # ids stay packed, as lists of numbers would take ten times the memory
                ends = np.cumsum([0, *map(len, columns[7])]) // ID_BYTES
                arrays.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(columns[7]), np.int32)))
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, names=schema.fieldNames())

        batch_type = pa.int64()
        for batch in batches:
            batch_type = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packed = encode(text.as_py() or "") + end
                tokens = len(packed) // ID_BYTES
                whole = tokens - tokens % capacity
                ids[count] = (doc_id, packed, 0)
                place([[(count, start, capacity)] for start in range(0, whole, capacity)])
                if tokens > whole:
                    ids[count] = (doc_id, packed[whole * ID_BYTES :], whole)
                    waiting.append((count, whole, tokens - whole))
                else:
                    del ids[count]
                count += 1
                if len(waiting) >= group:
                    windows, waiting = balance(waiting, capacity)
                    place(windows)
                    ids = {doc: ids[doc] for doc, _, _ in waiting}
                if len(rows) >= (5_000 if with_ids else 20_000):
                    yield flush()
        windows, waiting = balance(waiting, capacity)
        place(windows)
        place(powers_of_two(waiting))
        yield flush()

    return source.mapInArrow(run, schema)
