"""Packing documents into training sequences of a fixed length.

The documents of a partition form one stream of tokens in their order.  Sequences
are cut by dynamic programming over the ends of documents and sentences (and
evenly spaced places inside long sentences), so that padding and penalties
for what is cut through are least together.  The best start of a sequence that ends at a
place is the least of `cost so far + position` over a sliding window, which a
monotone queue holds ready.  Sequences of a power of two need no padding."""

from __future__ import annotations

import json
import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"
LENGTH = 2048
END_ID = 1  # closes every document
# What each sequence costs besides its padding, in tokens: by where it is cut, and for being one more.
CUT_DOCUMENT, CUT_SENTENCE, CUT_INSIDE = 0, 2, 64
ONE_MORE = 32
BUFFER = 1_000_000  # tokens that are packed at a time
HELD_BACK = 16  # last sequences of a buffer that are packed again with the next one
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Texts of these characters are split alike by every version of Unicode.
COMMON = r"[\t\n\r\x20-\x7e\xa0-ɏ‐-…]*"


class Tokens:
    """Token ids by a byte-level BPE file of the `tokenizers` library; its special tokens' strings are ordinary text.

    A second library that gives the same ids several times as fast encodes
    texts of common characters."""

    def __init__(self, definition: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_str(definition)
        self.exact.encode_special_tokens = True
        own = json.loads(definition)
        special = {t["content"] for t in own["added_tokens"]}
        # Byte-level vocabularies write printable bytes as themselves, the others as the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        self.bytes = {i: bytes(byte[c] for c in t) for t, i in own["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("given", pat_str=SPLIT, mergeable_ranks={t: i for i, t in self.bytes.items()}, special_tokens={})
        self.is_common = regex.compile(COMMON).fullmatch

    def encode(self, text: str) -> np.ndarray:
        if self.is_common(text):
            return self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.uint32)
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)

    def sentence_ends(self) -> np.ndarray:
        """Whether a sentence ends after a token, by its last sign."""
        ends = np.zeros(self.exact.get_vocab_size(), bool)
        ends[[i for i, t in self.bytes.items() if t.rstrip(b" ").endswith((b".", b"!", b"?", b"\n"))]] = True
        return ends


def _places(ids: np.ndarray, ends: np.ndarray, document_ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the stream may be cut, from 0 to its end, and what each cut costs."""
    cost = np.full(len(ids) + 1, -1, np.int64)
    cost[:: max(1, length // 8)] = CUT_INSIDE
    cost[np.flatnonzero(ends[ids]) + 1] = CUT_SENTENCE
    cost[document_ends[document_ends <= len(ids)]] = CUT_DOCUMENT
    cost[[0, -1]] = CUT_DOCUMENT
    places = np.flatnonzero(cost >= 0)
    return places, cost[places]


def best_cuts(places: np.ndarray, costs: np.ndarray, length: int = LENGTH) -> list[int]:
    """The positions of `places` (ascending from 0, at most `length` apart) that end a sequence, at least cost.

    A sequence costs its padding up to `length` (none at a power of two), its cut and ONE_MORE."""
    of_place = np.full(places[-1] + 1, -1, np.int64)
    of_place[places] = np.arange(len(places))
    whole = [np.zeros((2, 0), np.int64)]  # pairs of places that are a power of two apart
    for power in (1 << k for k in range(length.bit_length()) if 1 << k < length):
        at = np.flatnonzero(places >= power)
        start = of_place[places[at] - power]
        whole.append(np.stack([at, start])[:, start >= 0])
    ends, starts = np.concatenate(whole, axis=1)
    order = np.argsort(ends, kind="stable")
    first = np.searchsorted(ends[order], np.arange(len(places) + 1)).tolist()
    starts = starts[order].tolist()

    position, cost = places.tolist(), (costs + ONE_MORE).tolist()
    best, start_of = [0] * len(position), [0] * len(position)
    queue = deque([(0, 0)])  # (cost so far + position, place), both ascending
    for j in range(1, len(position)):
        end = position[j]
        while position[queue[0][1]] < end - length:
            queue.popleft()
        least, i = queue[0]
        least += length - end
        for k in starts[first[j] : first[j + 1]]:
            if best[k] < least:
                least, i = best[k], k
        best[j] = least = least + cost[j]
        start_of[j] = i
        least += end
        while queue and queue[-1][0] >= least:
            queue.pop()
        queue.append((least, j))
    cuts, j = [], len(position) - 1
    while j:
        cuts.append(position[j])
        j = start_of[j]
    return cuts[::-1]


def _powers(size: int, length: int) -> list[int]:
    """The last sequence of a stream, in powers of two where padding it costs more than the cuts."""
    parts = [1 << k for k in reversed(range(size.bit_length())) if size >> k & 1]
    return parts if (len(parts) - 1) * CUT_INSIDE < length - size else [size]


def pack(documents: DataFrame, definition: str, length: int = LENGTH) -> DataFrame:
    """The pieces of `documents` (doc_id, text) in sequences of at most `length` tokens.

    `definition` is the content of a `tokenizers` file.  A document is its token ids
    and END_ID.  Rows: doc_id, start (ids of the document before the piece), length,
    ids (the piece's own, as little-endian unsigned 32-bit numbers), doc_tokens, sequence_id and offset (the piece's place there).  Every id lies
    in one piece; documents keep their order within a partition.  NULL and empty
    texts are a single END_ID, repeated rows are packed as often as they occur, a NULL doc_id stays, other columns are ignored and an empty table gives
    no rows.  A text of any length is cut into as many pieces as it needs."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)  # the fixed vocabulary

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokens = Tokens(shared.value)
        ends = tokens.sentence_ends()
        sequence = TaskContext.get().partitionId() << 33
        # Per document of the buffer: its id, its number of ids, and where in the buffer it starts.
        doc_ids: list[int | None] = []
        sizes: list[int] = []
        held: list[np.ndarray] = []
        begin, filled = 0, 0

        def closed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal doc_ids, sizes, held, begin, filled, sequence
            ids = np.concatenate(held)
            starts = begin + np.cumsum([0, *sizes])
            cuts = [0, *best_cuts(*_places(ids, ends, starts[1:], length), length)]
            if last:
                cuts[-1:] = (cuts[-2] + np.cumsum(_powers(cuts[-1] - cuts[-2], length))).tolist()
            else:
                cuts = cuts[: max(1, len(cuts) - HELD_BACK)]
            cut = cuts[-1]
            edges = np.unique(np.concatenate([cuts, starts[(starts > 0) & (starts < cut)]]))
            at, size = edges[:-1], np.diff(edges)
            doc = np.searchsorted(starts, at, side="right") - 1
            place = np.searchsorted(cuts, at, side="right") - 1
            own = pa.Array.from_buffers(
                pa.binary(), len(at), [None, pa.py_buffer((edges * 4).astype("<i4").tobytes()), pa.py_buffer(ids.astype("<u4").tobytes())]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([doc_ids[d] for d in doc], pa.int64()),
                    pa.array(at - starts[doc]),
                    pa.array(size),
                    own,
                    pa.array(np.array(sizes, np.int64)[doc]),
                    pa.array(sequence + place),
                    pa.array(at - np.array(cuts)[place]),
                ],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            sequence += len(cuts) - 1
            rest = int(np.searchsorted(starts, cut, side="right")) - 1
            doc_ids, sizes, begin = doc_ids[rest:], sizes[rest:], int(starts[rest] - cut)
            held, filled = [ids[cut:]], len(ids) - cut

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = np.append(tokens.encode(text.as_py() or ""), np.uint32(END_ID))
                doc_ids.append(doc_id.as_py())
                sizes.append(len(ids))
                for part in np.split(ids, range(BUFFER, len(ids), BUFFER)):
                    held.append(part)
                    filled += len(part)
                    if filled >= BUFFER:
                        yield from closed(last=False)
        if filled:
            yield from closed(last=True)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        packed, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The `documents` table in sequences, by the tokenizer in the folder TOKENIZER_DIR, with a checksum of each piece's ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        pieces = pack(spark.read.parquet(f"{folder}/documents.parquet"), file.read())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
