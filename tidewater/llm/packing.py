"""Packing token sequences into fixed windows by minimum bin slack.

Every document is cut into whole windows and one remainder.  Remainders are
kept back until there are :data:`HELD_REMAINDERS`, then packed: a bitset
dynamic programme over the lengths still held finds the multiset of lengths
that fills a window closest to its capacity, and back-tracking gives how often
it takes each length.  Pieces of windows that would stay clearly short are held
for the next round; if too many are held, and at a task's end, they are cut to
fill whole windows.  So a task never holds more than a fixed number of pieces.

Each task packs the documents it reads, so nothing is shuffled and no statistic
has to be gathered first.  A task leaves only its last window clearly short.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewater.llm.bpe import LibraryCodec, codec

# Remainders held by a task before it packs them; at most capacity * 4 bytes each.
HELD_REMAINDERS = 4096
# A window this much below its capacity is not closed while documents are left.
CLEARLY_SHORT = 1 / 256
# Pieces sent on at once; bounds the memory of a batch.
PIECES_PER_BATCH = 2048
ID_BYTES = 4


def fullest_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill one window closest to ``capacity``.

    The longest piece is always taken, so every call makes progress.  Bit ``s``
    of a set of sums tells whether a sum ``s`` can be reached with the lengths
    seen so far, each used at most as often as it is held.
    """
    longest = max(counts)
    room = capacity - longest
    within = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length, held in counts.items():
        held -= length == longest
        if length > room or not held:
            continue
        steps.append((length, reached))
        for _ in range(min(held, room // length)):
            more = (reached | reached << length) & within
            if more == reached:
                break
            reached = more
        if reached >> room:
            break
    total = reached.bit_length() - 1
    taken = {longest: 1}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


def pack_lengths(counts: dict[int, int], capacity: int) -> Iterator[list[int]]:
    """Windows as lists of lengths, until every length is used as often as ``counts`` says."""
    counts = dict(sorted(counts.items(), reverse=True))
    while counts:
        taken = fullest_window(counts, capacity)
        for _ in range(min(counts[length] // n for length, n in taken.items())):
            yield [length for length, n in taken.items() for _ in range(n)]
            for length, n in taken.items():
                counts[length] -= n
        for length in taken:
            if not counts[length]:
                del counts[length]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """One row per piece: ``id_col, start, length, doc_tokens, sequence_id, offset, ids``.

    A document is the ids of its text followed by ``end_id``; a null or empty
    text is ``end_id`` alone.  ``start`` counts the document's ids before the
    piece, ``offset`` the sequence's ids before it, and ``ids`` holds the piece
    as little-endian unsigned 32-bit integers.  Sequences hold at most
    ``capacity`` ids, without gaps.  Repeated rows are packed each on their own.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    schema = StructType([rows.schema[0]]).add("start", "long").add("length", "long").add("doc_tokens", "long")
    schema = schema.add("sequence_id", "long").add("offset", "long").add("ids", "binary")
    width = capacity * ID_BYTES
    end = end_id.to_bytes(ID_BYTES, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(tokenizer_path, LibraryCodec).encode
        arrow = to_arrow_schema(schema)
        # As for Spark's own increasing ids: the partition, then a count within it.
        sequence = TaskContext.get().partitionId() << 33
        held: dict[int, list[tuple]] = defaultdict(list)
        remainders, out = 0, []

        def windows(last: bool) -> Iterator[list[tuple]]:
            short = []
            for lengths in pack_lengths({n: len(pieces) for n, pieces in held.items()}, capacity):
                pieces = [held[n].pop() for n in lengths]
                if sum(lengths) < capacity * (1 - CLEARLY_SHORT):
                    short += pieces
                else:
                    yield pieces
            held.clear()
            if last or len(short) > HELD_REMAINDERS // 2:
                # Lengths that fit no window well are cut; only a task's last window stays open.
                filled = _cut_to_fill(short, width)
                short = []
                for pieces in filled:
                    if last or sum(len(p[-1]) for p in pieces) == width:
                        yield pieces
                    else:
                        short = pieces
            for piece in short:
                held[len(piece[-1]) // ID_BYTES].append(piece)

        def placed(pieces: list[tuple]) -> Iterator[tuple]:
            offset = 0
            for doc, start, total, ids in pieces:
                length = len(ids) // ID_BYTES
                yield doc, start, length, total, sequence, offset, ids
                offset += length

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)

        for rows_in in batches:
            for i in range(rows_in.num_rows):
                ids = encode(rows_in.column(1)[i].as_py()) + end
                doc, total = rows_in.column(0)[i].as_py(), len(ids) // ID_BYTES
                whole = len(ids) - len(ids) % width
                for at in range(0, whole, width):
                    out += placed([(doc, at // ID_BYTES, total, ids[at : at + width])])
                    sequence += 1
                if whole < len(ids):
                    held[(len(ids) - whole) // ID_BYTES].append((doc, whole // ID_BYTES, total, ids[whole:]))
                    remainders += 1
                if remainders >= HELD_REMAINDERS:
                    for pieces in windows(last=False):
                        out += placed(pieces)
                        sequence += 1
                    remainders = sum(map(len, held.values()))
                if len(out) >= PIECES_PER_BATCH:
                    yield batch()
                    out = []
        for pieces in windows(last=True):
            out += placed(pieces)
            sequence += 1
        if out:
            yield batch()

    return rows.mapInArrow(run, schema)


def _cut_to_fill(pieces: list[tuple], width: int) -> Iterator[list[tuple]]:
    """Windows of ``width`` bytes from ``(doc, start, total, ids)`` pieces, cut where a window ends."""
    window, room = [], width
    for doc, start, total, ids in pieces:
        while ids:
            head, ids = ids[:room], ids[room:]
            window.append((doc, start, total, head))
            start += len(head) // ID_BYTES
            room -= len(head)
            if not room:
                yield window
                window, room = [], width
    if window:
        yield window
