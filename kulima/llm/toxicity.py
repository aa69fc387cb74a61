"""Toxicity of documents: a factorization machine over hashed terms.

Besides one weight per term the model has a short vector per term, whose
products weigh pairs of terms: an insult next to the mention of a group counts
more than both alone.  Terms are whole words in lower case and their first letters, which
inflected forms share.  Long words, and scripts written without blanks, also give every
group of neighbouring letters, so that a word inside a longer run counts too."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TERMS = 2**18  # hashed terms
FACTORS = 4
STEM = 5  # first letters of a word that are a term of their own
LONG = 12  # longer words also give every group of STEM letters
NOT_LETTERS = r"[^\p{L}\p{M}\p{N}]+"
UNSPACED = r"(?=([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{2}))"
SAMPLE = 20_000  # labelled documents that a model is fitted on, at most
MIN_DOCS, MIN_Z = 3, 5.0
HELD_OUT = 5  # one in so many labelled documents is never learned from


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT == 0


def _with_terms(documents: DataFrame) -> DataFrame:
    """`documents` with `terms` in place of `text`; a text without words has the term of an empty word."""
    lower = documents.withColumn("text", F.lower(F.coalesce("text", F.lit(""))))
    split = lower.withColumn("words", F.array_distinct(F.split("text", NOT_LETTERS)))
    long = F.array_join(F.filter("words", lambda w: F.char_length(w) > LONG), " ")
    none = F.array().cast("array<string>")
    # Characters of these scripts take several bytes each.
    pairs = F.when(F.octet_length("text") > F.char_length("text"), F.regexp_extract_all("text", F.lit(UNSPACED), F.lit(1)))
    parts = F.concat(
        "words",
        F.transform("words", lambda w: F.substring(w, 1, STEM)),
        F.regexp_extract_all(long, F.lit(f"(?=([^ ]{{{STEM}}}))"), F.lit(1)),
        F.coalesce(pairs, none),
    )
    hashed = F.transform(parts, lambda term: F.pmod(F.xxhash64(term), F.lit(TERMS)).cast("int"))
    return split.withColumn("terms", F.array_distinct(hashed)).drop("text", "words")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_odds(toxic: float, documents: int) -> float:
    """Smoothed log-odds of a toxic document; below zero where nothing is known."""
    return float(np.log((toxic + 0.5) / (documents - toxic + 1.5)))


class FactorizationMachine:
    """Logistic factorization machine, fitted by AdaGrad with soft thresholds."""

    def __init__(self) -> None:
        self.bias = _log_odds(0, 0)
        self.weight = np.zeros(TERMS, np.float32)
        self.factor = np.random.default_rng(3).normal(0, 0.01, (TERMS, FACTORS)).astype(np.float32)

    def score(self, terms: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Scores of documents whose terms begin at `start` in the flat array; none may be empty."""
        return _sigmoid(self._raw(terms, start)[0])

    def _raw(self, terms: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        v = self.factor[terms]
        total = np.add.reduceat(v, start)
        pairs = (total**2 - np.add.reduceat(v**2, start)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.weight[terms], start) + pairs, total

    def fit(self, docs: list[np.ndarray], label: np.ndarray, rounds: int = 20, rate: float = 0.3, l1: float = 1e-4) -> None:
        """Learn from the distinct terms and the 0/1 label of each document.

        Only terms that go with a label (a z-score of MIN_Z in MIN_DOCS documents) get weights."""
        toxic = label.mean()
        self.bias = _log_odds(label.sum(), len(label))
        seen = np.bincount(np.concatenate(docs), minlength=TERMS)
        seen_toxic = np.bincount(np.concatenate(docs), np.repeat(label, [len(d) for d in docs]), TERMS)
        z = (seen_toxic - seen * toxic) / np.sqrt(np.maximum(seen * toxic * (1 - toxic), 1e-9))
        known = (seen >= MIN_DOCS) & (np.abs(z) >= MIN_Z)
        self.factor[~known] = 0
        docs = [d[known[d]] for d in docs]
        filled = np.flatnonzero([len(d) > 0 for d in docs])
        empty_label = label[[len(d) == 0 for d in docs]]
        rng, size = np.random.default_rng(5), max(16, min(256, len(docs) // 64))
        past_w, past_v, past_b = np.full(TERMS, 1e-4), np.full((TERMS, FACTORS), 1e-4), 1e-4
        for _ in range(rounds):
            order = rng.permutation(filled)
            for part in (order[i : i + size] for i in range(0, len(order), size)):
                n = np.array([len(docs[i]) for i in part])
                terms, start = np.concatenate([docs[i] for i in part]), np.concatenate([[0], np.cumsum(n)[:-1]])
                raw, total = self._raw(terms, start)
                error = (_sigmoid(raw) - label[part]) / len(part)
                own, at = np.unique(terms, return_inverse=True)
                each = np.repeat(error, n)
                grad_w = np.bincount(at, each)
                pull = each[:, None] * (np.repeat(total, n, axis=0) - self.factor[terms])
                grad_v = np.stack([np.bincount(at, pull[:, f]) for f in range(FACTORS)], axis=1)
                past_w[own] += grad_w**2
                past_v[own] += grad_v**2
                step = rate / np.sqrt(past_w[own])
                w = self.weight[own] - step * grad_w
                self.weight[own] = np.sign(w) * np.maximum(np.abs(w) - step * l1, 0)
                self.factor[own] -= 0.1 * rate / np.sqrt(past_v[own]) * grad_v
                # Documents without a known term share the bias alone.
                share = len(empty_label) / len(docs)
                lean = (1 - share) * error.sum() + (share * (_sigmoid(self.bias) - empty_label.mean()) if share else 0)
                past_b += lean**2
                self.bias -= rate / np.sqrt(past_b) * lean


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """A model of `labels.toxic` (doc_id, toxic), learned from at most SAMPLE
    labelled documents that are not held out, drawn by a hash of doc_id.
    Without any such document the model scores every text 0.25; with labels of
    one kind only, every text gets their smoothed share."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    known = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    rows = (
        documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")  # at most SAMPLE rows
        .dropDuplicates(["doc_id"])
    )
    rows = _with_terms(rows).select("doc_id", "terms", "toxic").toArrow().sort_by("doc_id")
    model = FactorizationMachine()
    if rows.num_rows:
        terms = rows.column("terms").combine_chunks()
        # Slices of one array: lists of Python numbers would take many times its memory.
        docs = np.split(terms.flatten().to_numpy(), np.cumsum(np.asarray(terms.value_lengths()))[:-1])
        model.fit(docs, rows.column("toxic").to_numpy().astype(float))
    return model


def score_toxicity(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """One row (doc_id, score, predicted) per row of `documents` (doc_id, text).

    The score lies between 0 and 1; NULL, empty and blank texts get that of an
    unknown word.  Repeated rows get equal scores, other columns are ignored, and an empty table gives no rows."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # TERMS weights and vectors

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 2000) for i in range(0, whole.num_rows, 2000)):
                lists = batch.column("terms")
                start = np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths()))[:-1]]).astype(np.int64)
                score = shared.value.score(lists.flatten().to_numpy(zero_copy_only=False), start).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                    ["doc_id", "score", "predicted"],
                )

    terms = _with_terms(documents.select("doc_id", "text"))
    return terms.mapInArrow(scored, "doc_id long, score double, predicted int")


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of the `documents` table, learned from its `labels`."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_toxicity(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    scores = score_toxicity(documents, model)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
