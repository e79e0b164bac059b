"""Language identification by nearest centroid of TF-IDF n-gram vectors.

Each language has several centroids, found by clustering its sample
documents by cosine, since one language holds different kinds of text.  A
text takes the language of its nearest centroid; a text that is near none
is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presskeep.llm.common import bounded_sample, id_fold, lower_ascii, read_table, slices, text_bytes
from presskeep.operators.common import stage

BUCKETS = 1 << 12
# Sample documents of each language that the centroids are fitted on, at most.
SAMPLE_PER_LANGUAGE = 500
CENTROIDS = 4
FOLDS = 5
UNDETERMINED = "und"
# A text whose cosine with every centroid is lower is unlike all known languages.
REJECT_BELOW = 0.2


def ngram_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Documents by buckets: how often each hashed n-gram of 2 and 3 bytes occurs in each."""
    table = lower_ascii()
    table[:65] = table[91:97] = table[123:128] = 32
    text = table[data].astype(np.uint32)
    counts = np.zeros((len(bounds) - 1, BUCKETS), np.float32)
    pairs = (text[:-1] << 8) | text[1:]
    triples = (pairs[:-1] << 8) | text[2:] | np.uint32(1 << 24)
    blank = text == 32
    for n, grams in ((2, pairs), (3, triples)):
        hashed = (grams * np.uint32(2654435761)) >> np.uint32(20)
        # Runs of digits, marks and spaces say nothing of the language.
        hashed[blank[:len(grams)] & blank[1:len(grams) + 1]] = BUCKETS
        for i in range(len(bounds) - 1):
            own = hashed[bounds[i]:max(bounds[i], bounds[i + 1] - n + 1)]
            counts[i] += np.bincount(own, minlength=BUCKETS + 1)[:BUCKETS]
    return counts


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, n: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Centroids of at most ``n`` clusters of unit vectors, by cosine."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), min(n, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.stack([unit_rows(vectors[nearest == k].mean(axis=0, keepdims=True))[0]
                            if (nearest == k).any() else centres[k] for k in range(len(centres))])
    return centres


def map_counts(documents: DataFrame, keep: list[str], text: str, use, out: str) -> DataFrame:
    """``keep`` columns with what ``use`` makes of each slice's n-gram counts, as columns ``out``."""
    names = [part.split()[0] for part in out.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in slices(batches, "_bytes"):
            # Few rows at a time: each takes a dense row of counts.
            for at in range(0, len(bounds) - 1, 512):
                part = bounds[at:at + 513]
                made = use(ngram_counts(data[part[0]:part[-1]], part - part[0]))
                own = batch.slice(at, len(part) - 1)
                yield pa.record_batch([own.column(name) for name in keep] + made, names=[*keep, *names])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*keep).schema)
    return documents.select(*keep, text_bytes(text).alias("_bytes")).mapInArrow(run, f"{kinds}, {out}")


def fit(sample: DataFrame, text: str = "text", language: str = "lang") -> dict:
    """Inverse document frequencies and centroids from a bounded sample of labelled texts.

    Each language's texts are clustered by a task of their own; only sums
    and centroids come back.
    """
    def pack(counts: np.ndarray) -> list[pa.Array]:
        return [pa.array([row.tobytes() for row in counts.astype(np.float32)], pa.binary())]

    def unpack(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return np.frombuffer(b"".join(rows["counts"].to_pylist()), np.float32).reshape(-1, BUCKETS)

    rows = stage(map_counts(sample.select(F.col(language).alias("language"), F.col(text).alias("text")), ["language"], "text",
                            pack, "counts binary").filter("language is not null"), "language-sample")

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            total += (unpack(batch) > 0).sum(axis=0)
            n += len(batch)
        yield pa.record_batch([pa.array(np.arange(BUCKETS + 1)), pa.array(np.r_[total, n])], names=["bucket", "n"])

    found = rows.mapInArrow(held, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros(BUCKETS + 1, np.int64)
    sums[found["bucket"].to_numpy()] = found["n"].to_numpy()
    idf = (np.log((1 + sums[-1]) / (1 + sums[:-1])) + 1).astype(np.float32)

    def centroids(key: tuple, own: pa.Table) -> pa.Table:
        counts = unpack(own)
        counts = counts[counts.sum(axis=1) > 0]
        counts = counts[np.argsort(counts @ np.arange(BUCKETS), kind="stable")]
        made = cluster(unit_rows(np.log1p(counts) * idf), CENTROIDS) if len(counts) else counts
        return pa.table({"language": pa.repeat(key[0], len(made)), "centroid": pack(made)[0]})

    centres = rows.groupBy("language").applyInArrow(centroids, "language string, centroid binary").collect()
    centres.sort(key=lambda row: (row.language, row.centroid))
    return {"languages": [row.language for row in centres], "idf": idf,
            "centres": np.frombuffer(b"".join(row.centroid for row in centres), np.float32).reshape(-1, BUCKETS)}


def identify_language(documents: DataFrame, model: dict, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of every row with lang_pred, score and rejected.

    ``score`` is the cosine with the nearest centroid.  A null text, or one
    without any letter, is ``und`` with score 0.  ``rejected`` marks texts
    unlike every known language; their nearest one is still named.
    """
    languages, idf, centres = model["languages"], model["idf"], model["centres"]

    def nearest(counts: np.ndarray) -> list[pa.Array]:
        if not languages:
            return [pa.array([UNDETERMINED] * len(counts)), pa.array(np.zeros(len(counts)))]
        cosine = unit_rows(np.log1p(counts) * idf) @ centres.T
        best = cosine.argmax(axis=1)
        return [pa.array([languages[k] for k in best]), pa.array(np.clip(cosine.max(axis=1), 0, 1).astype(np.float64))]

    rows = documents.withColumn("_letters", F.coalesce(F.col(text).cast("string").rlike(r"\p{L}"), F.lit(False)))
    found = map_counts(rows, [*keep, "_letters"], text, nearest, "lang_pred string, score double")
    score = F.when(F.col("_letters"), F.col("score")).otherwise(0.0)
    return found.select(*keep, F.when(F.col("_letters"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                        score.alias("score"), (score < REJECT_BELOW).alias("rejected"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out fold.

    Returns doc_id, held_out, lang_pred, score from 0 to 1 and rejected.
    """
    documents = read_table(spark, tables_dir, "documents")
    labelled = documents.select("doc_id", "lang").filter("doc_id is not null and lang is not null")
    chosen = bounded_sample(labelled.filter(id_fold("doc_id", FOLDS) != 0).distinct(),
                            "doc_id", "lang", SAMPLE_PER_LANGUAGE)
    model = fit(documents.select("doc_id", "text", "lang").join(F.broadcast(chosen), ["doc_id", "lang"]))
    return (identify_language(documents, model, ["doc_id"])
            .select("doc_id", (id_fold("doc_id", FOLDS) == 0).alias("held_out"), "lang_pred", "score", "rejected"))
