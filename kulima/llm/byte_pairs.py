"""Byte-level BPE encoding and decoding of documents by a given rank file.

Texts are split into pre-tokens once.  A stretch of documents (a chunk) keeps
its positions as numbers into its own list of distinct pre-tokens; only these lists are
shuffled, by a hash of the word, so that each distinct word is encoded in one
place, once.  The ids come back to their chunk, which puts them in the order of the
positions.  Decoding looks every id up in the table of token bytes."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Contractions, words, numbers and signs with the space before them, and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CHUNK_CHARS = 4_000_000  # a chunk is closed after so many characters
WORD_GROUPS = 256  # least number of groups of words that are encoded apart from each other
KNOWN_WORDS = 1_000_000  # words that an encoding task remembers at a time


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(x: np.ndarray) -> bytes:
    """Numbers as compressed planes of equal bytes."""
    import zstandard

    planes = x.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    import zstandard

    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _split(batches: Iterator[pa.RecordBatch], lists: bool, groups: int) -> Iterator[pa.RecordBatch]:
    """Chunks of (doc_id, text) rows, either as lists of distinct words or as the words' numbers by position."""
    import regex

    # In ASCII texts letters and digits are plain ranges, which the standard library splits faster.
    words_of_ascii = re.compile(SPLIT.replace(r"[^\s\p{L}\p{N}]", r"[^\sA-Za-z0-9]").replace(r"\p{L}", "[A-Za-z]").replace(r"\p{N}", "[0-9]"), re.A).findall
    # The White_Space property, which `\s` means here, leaves out four control characters.
    words_of = regex.compile(SPLIT.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
    number: dict[str, int] = {}
    ids: list[int | None] = []
    places: list[np.ndarray] = []
    chars, mark = 0, 0

    def closed() -> pa.RecordBatch:
        words = [w.encode() for w in number]
        group = np.fromiter((zlib.crc32(w) % groups for w in words), np.int64, len(words))
        order = np.argsort(group, kind="stable")
        if not lists:
            rank = np.empty(len(words), np.int64)
            rank[order] = np.arange(len(words))
            return pa.RecordBatch.from_arrays(
                [pa.array([mark] * len(ids), pa.int64()), pa.array(ids, pa.int64()), pa.array([_pack(rank[p]) for p in places], pa.binary())],
                ["chunk", "doc_id", "places"],
            )
        import zstandard

        found, start = np.unique(group[order], return_index=True)
        rows = [[words[i] for i in part] for part in np.split(order, start[1:])] if len(words) else []
        return pa.RecordBatch.from_arrays(
            [
                pa.array([mark] * len(rows), pa.int64()),
                pa.array(found[: len(rows)], pa.int32()),
                pa.array([_pack(np.array([len(w) for w in r])) for r in rows], pa.binary()),
                pa.array([zstandard.compress(b"".join(r), 1) for r in rows], pa.binary()),
            ],
            ["chunk", "group", "lengths", "words"],
        )

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            text = text.as_py() or ""
            doc_id = doc_id.as_py()
            places.append(np.array([number.setdefault(w, len(number)) for w in (words_of_ascii if text.isascii() else words_of)(text)], np.uint32))
            ids.append(doc_id)
            chars += len(text)
            # Both readings of the documents must name a chunk alike: by what it holds.
            mark = zlib.crc32(text.encode(), mark & 0xFFFFFFFF) | (zlib.crc32(str(doc_id).encode(), mark >> 32) & 0x7FFFFFFF) << 32
            if chars >= CHUNK_CHARS:
                yield closed()
                number, ids, places, chars, mark = {}, [], [], 0, 0
    if ids:
        yield closed()


def encode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """One row (doc_id, ids) per row of `documents` (doc_id, text): the token ids of the whole text.

    NULL and empty texts have no ids; special tokens are ordinary text.  Repeated rows are
    encoded alike and other columns are ignored.  The documents are read
    twice and must come in the same order both times, as from a table; otherwise the job fails."""
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    spark = documents.sparkSession
    groups = max(WORD_GROUPS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shared = spark.sparkContext.broadcast(ranks)  # the fixed vocabulary

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        import zstandard

        encoding = tiktoken.Encoding("given", pat_str=r"(?s).+", mergeable_ranks=shared.value, special_tokens={})
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            counts, ids = [], []
            for lengths, words in zip(batch.column("lengths"), batch.column("words")):
                text = zstandard.decompress(words.as_py())
                ends = np.cumsum(_unpack(lengths.as_py())).tolist()
                if len(known) > KNOWN_WORDS:
                    known.clear()
                found = []
                for start, end in zip([0, *ends], ends):
                    word = text[start:end]
                    if (tokens := known.get(word)) is None:
                        tokens = known[word] = encoding.encode_ordinary(word.decode())
                    found.append(tokens)
                counts.append(_pack(np.array([len(x) for x in found])))
                ids.append(_pack(np.array([i for x in found for i in x])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("chunk"), batch.column("group"), pa.array(counts, pa.binary()), pa.array(ids, pa.binary())],
                ["chunk", "group", "counts", "ids"],
            )

    def ordered(places: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        if len(places) and not len(words) and any(len(_unpack(p)) for p in places["places"]):
            raise ValueError("the documents changed between two readings of them")
        words = words.drop_duplicates("group").sort_values("group")
        empty = np.zeros(0, np.int64)
        counts = np.concatenate([empty, *map(_unpack, words["counts"])])
        ids = np.concatenate([empty, *map(_unpack, words["ids"])]).astype(np.int32)
        first = np.cumsum(counts) - counts
        out = []
        for place in map(_unpack, places["places"]):
            n = counts[place]
            at = np.repeat(first[place] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            out.append(ids[at])
        return pd.DataFrame({"doc_id": places["doc_id"], "ids": out})

    words = docs.mapInArrow(lambda b: _split(b, True, groups), "chunk long, group int, lengths binary, words binary")
    known = words.repartition("group").mapInArrow(encoded, "chunk long, group int, counts binary, ids binary")
    places = docs.mapInArrow(lambda b: _split(b, False, groups), "chunk long, doc_id long, places binary")
    return places.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInPandas(ordered, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The rows of `encoded` (doc_id, ids) with the bytes of their tokens in `decoded`; NULL ids give none."""
    by_rank: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        by_rank[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(by_rank)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(shared.value, pa.binary())
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                lists = batch.column("ids")
                taken = tokens.take(lists.flatten())
                if taken.null_count:
                    raise ValueError("a token id is not in the vocabulary")
                # The bytes of all tokens lie in one row: a document is a stretch of it.
                start = np.frombuffer(taken.buffers()[1], np.int32)[taken.offset :] if len(taken) else np.zeros(1, np.int32)
                ends = np.cumsum([0, *(n or 0 for n in lists.value_lengths().to_pylist())])
                text = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(start[ends].tobytes()), taken.buffers()[2]])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, text], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, decoded binary")


def token_digests(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them."""
    return decode(encode(documents, ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokens_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of the `documents` table by the vocabulary in the folder TOKENIZER_DIR."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
