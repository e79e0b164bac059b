"""Toxicity: averaged subword embeddings under a linear softmax, fitted with numpy.

A text is the average of the embeddings of its character n-grams, which
do not cross words, so a misspelt insult shares most of its vectors with
the known one.  The embeddings and the softmax are trained together on a
bounded sample of labelled documents.  Once trained, a text's score needs
only the scalar each n-gram adds, so whole texts of any length are scored
in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presskeep.llm.common import bounded_sample, id_fold, read_table, slices, text_bytes
from presskeep.operators.common import stage

BUCKETS = 1 << 18
# Labelled documents of each class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 2000
DIMENSIONS = 4
EPOCHS = 60
# Entries summed at once in training, about.
PART_ENTRIES = 1 << 19
RATE = 0.03
DECAY = 1e-3
# A subword counts in full if its shares of documents in the classes differ by so many standard errors.
APART = 6.0
# Log-odds of a text that tells nothing, and of every text if nothing could be learned: it is taken for clean.
UNTAUGHT = -1.0
FOLDS = 5


def subwords(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(buckets, documents' first places among them) of the n-grams of 3, 4, 5 and 6 bytes in turn.

    An n-gram lies within one word and its borders.  Letters are
    lower-cased; white space and ASCII punctuation end a word.
    """
    table = np.arange(256, dtype=np.uint64)
    table[65:91] += 32
    table[:48] = table[58:65] = table[91:97] = table[123:128] = 0
    # Each document gets a border byte on either side.
    text = np.zeros(len(data) + 2 * len(bounds) + 6, np.uint64)
    text[np.arange(len(data)) + np.repeat(np.arange(len(bounds) - 1) * 2 + 1, np.diff(bounds))] = table[data]
    starts = bounds + 2 * np.arange(len(bounds))
    border = text == 0
    whole = ~border[1:-5]
    gram = (text[:-6] << np.uint64(8)) | text[1:-5]
    for n in range(3, 7):
        last = len(text) - 7 + n
        gram = (gram << np.uint64(8)) | text[n - 1:last]
        if n > 3:
            whole &= ~border[n - 2:last - 1]
        kept = np.flatnonzero(whole)
        hashed = (gram[kept] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        yield (hashed >> np.uint64(46)).astype(np.int32), np.searchsorted(kept, starts)


def subword_shares(documents: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """``keep`` columns with each document's distinct subword buckets and their shares of all its subwords."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in slices(batches, "_bytes"):
            found = list(subwords(data, bounds))
            ids, shares = [], []
            for i in range(len(bounds) - 1):
                own, n = np.unique(np.concatenate([b[at[i]:at[i + 1]] for b, at in found]), return_counts=True)
                ids.append(own)
                shares.append((n / max(1, n.sum())).astype(np.float32))
            yield pa.record_batch([batch.column(name) for name in keep]
                                  + [pa.array(ids, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
                                  names=[*keep, "buckets", "shares"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*keep).schema)
    return (documents.select(*keep, text_bytes(text).alias("_bytes"))
            .mapInArrow(count, f"{kinds}, buckets array<int>, shares array<float>"))


def subword_trust(met: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """From 0 to 1, how surely each bucket's shares of documents differ between the classes.

    ``met`` counts the documents of each class (rows) that have a bucket.  A
    difference of one standard error is what chance gives; from there trust
    grows gradually, so with few labels the best subwords still teach.
    """
    n, total = classes.sum(), met.sum(axis=0)
    apart = met[1] / classes[1] - met[0] / classes[0]
    chance = np.sqrt((total + 1) / n * (1 - total / (n + 1)) * (1 / classes[0] + 1 / classes[1]))
    return np.clip((np.abs(apart) / chance - 1) / (APART - 1), 0, 1) ** 3


def train(columns: np.ndarray, weights: np.ndarray, sizes: np.ndarray, labels: np.ndarray, trust: np.ndarray,
          seed: int = 7) -> tuple[np.ndarray, float]:
    """Fit embeddings and softmax; return what each bucket adds to the log-odds, and the offset.

    ``columns`` and ``weights`` are the buckets of all documents and their
    shares, ``sizes`` the number of each document's.  Adam over the whole
    sample, with the classes weighing the same whatever their numbers, so
    that a score of one half separates them.  The offset is given, not
    learned: a text that tells nothing is taken for clean.  A bucket weighs
    as much as its ``trust``.
    """
    values = np.zeros(BUCKETS)
    n, classes = len(sizes), np.bincount(labels, minlength=2)
    if not len(columns):
        return values, UNTAUGHT
    # Entries number many millions: their arrays take four bytes each, and sums go over parts of them.
    order = np.argsort(columns, kind="stable").astype(np.int32)
    documents = np.repeat(np.arange(n, dtype=np.int32), sizes)[order]
    weights = weights[order]
    used, met = np.unique(columns, return_counts=True)
    del order, columns
    firsts = np.r_[0, np.cumsum(met)]
    scale = trust[used] / np.sqrt(np.add.reduceat(np.square(weights), firsts[:-1], dtype=np.float64) / met)
    weights *= np.repeat((scale / 10).astype(np.float32), met)
    edges = np.unique(np.r_[np.searchsorted(firsts, np.arange(0, len(weights), PART_ENTRIES)), len(used)])
    parts = list(zip(edges[:-1], edges[1:]))
    rng = np.random.default_rng(seed)
    embed, soft = rng.normal(0, 0.01, (len(used), DIMENSIONS)), rng.normal(0, 0.5, (DIMENSIONS, 2))
    target = np.eye(2)[labels]
    balance = (n / (2 * classes))[labels][:, None] / n
    params = [embed, soft]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, EPOCHS + 1):
        hidden = np.zeros((n, DIMENSIONS))
        for low, high in parts:
            entries = slice(firsts[low], firsts[high])
            for d in range(DIMENSIONS):
                hidden[:, d] += np.bincount(documents[entries], weights[entries] * np.repeat(embed[low:high, d], met[low:high]), n)
        logits = hidden @ soft + [0.0, UNTAUGHT]
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        error = (chance - target) * balance
        back = error @ soft.T
        slope = DECAY * embed
        for low, high in parts:
            entries = slice(firsts[low], firsts[high])
            for d in range(DIMENSIONS):
                slope[low:high, d] += np.add.reduceat(weights[entries] * back[documents[entries], d], firsts[low:high] - firsts[low])
        grads = [slope, hidden.T @ error + DECAY * soft]
        for p, g, a, b in zip(params, grads, first, second):
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            p -= RATE * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.99 ** step)) + 1e-8)
    values[used] = (embed * scale[:, None] / 10) @ (soft[:, 1] - soft[:, 0])
    return values, UNTAUGHT


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic") -> tuple[np.ndarray, float]:
    """Train on a bounded sample of rows of text and label (0 or 1).

    Subwords that are about as common in either class teach only noise;
    they keep a zero vector and stay on the executors, so the model's input
    is small.  With one class or no rows at all there is nothing to tell
    texts apart by, and every text counts as clean.
    """
    rows = labelled.withColumn("_label", F.col(label).cast("int"))
    rows = stage(subword_shares(rows, text, ["_label"]), "toxicity-sample")
    classes = np.zeros(2, np.int64)
    for row in rows.groupBy("_label").agg(F.count(F.lit(1)).alias("n")).collect():
        classes[row["_label"]] = row["n"]
    if not classes.all():
        return np.zeros(BUCKETS), UNTAUGHT
    # At most one row for each bucket and class.
    counted = (rows.select("_label", F.explode("buckets").alias("bucket")).groupBy("_label", "bucket")
               .agg(F.count(F.lit(1)).alias("n")).toArrow())
    met = np.zeros((2, BUCKETS), np.int64)
    met[counted["_label"].to_numpy(), counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    trust = subword_trust(met, classes)
    telling = trust > 0

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, shares = [], []
            for own, part in zip(batch.column("buckets"), batch.column("shares")):
                own, part = own.values.to_numpy(), part.values.to_numpy()
                kept = telling[own]
                ids.append(own[kept])
                shares.append(part[kept])
            yield pa.record_batch([batch.column("_label"), pa.array(ids, pa.list_(pa.int32())),
                                   pa.array(shares, pa.list_(pa.float32()))], names=["_label", "buckets", "shares"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, weights, sizes, labels = [], [], [], []
        for batch in batches:
            columns.append(batch.column("buckets").flatten().to_numpy())
            weights.append(batch.column("shares").flatten().to_numpy())
            sizes.append(pc.list_value_length(batch.column("buckets")).to_numpy())
            labels.append(batch.column("_label").to_numpy())
        values, offset = train(*map(np.concatenate, (columns, weights, sizes, labels)), trust)
        yield pa.record_batch([pa.array([values.astype(np.float32).tobytes()], pa.binary()), pa.array([offset])],
                              names=["values", "offset"])

    # The sample is bounded, so one task may learn from all of it; only the subwords' values come back.
    learned = (rows.mapInArrow(choose, rows.schema).repartition(1).sortWithinPartitions("_label", "buckets", "shares")
               .mapInArrow(learn, "values binary, offset double").first())
    return np.frombuffer(learned["values"], np.float32), learned["offset"]


def score_toxicity(documents: DataFrame, model: tuple[np.ndarray, float], keep: list[str],
                   text: str = "text") -> DataFrame:
    """``keep`` columns of every row with ``score``, the chance from 0 to 1 that the whole text is toxic.

    A null or empty text, or one without any subword, gets the score of a
    text that tells nothing.  Repeated rows are scored each.
    """
    values, offset = model
    values = values.astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in slices(batches, "_bytes"):
            total, n = np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1)
            for buckets, starts in subwords(data, bounds):
                sums = np.r_[0.0, np.cumsum(values[buckets], dtype=np.float64)]
                total += np.diff(sums[starts])
                n += np.diff(starts)
            odds = np.clip(offset + total / np.maximum(n, 1), -30, 30)
            yield pa.record_batch([batch.column(name) for name in keep] + [pa.array(1 / (1 + np.exp(-odds)))],
                                  names=[*keep, "score"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*keep).schema)
    return documents.select(*keep, text_bytes(text).alias("_bytes")).mapInArrow(score, f"{kinds}, score double")


def fit_on_tables(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Train on a bounded sample of labelled documents outside the held-out fold.

    Null ids or labels teach nothing; of repeated labels of one document
    the highest counts.
    """
    known = (labels.filter(F.col("toxic").isin(0, 1) & (id_fold("doc_id", FOLDS) != 0))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    chosen = bounded_sample(known.filter("doc_id is not null"), "doc_id", "toxic", SAMPLE_PER_CLASS)
    return fit(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model of the labelled ones.

    Returns doc_id, held_out (the document's fold taught nothing), score
    from 0 to 1 and predicted (1 from one half upwards).
    """
    documents = read_table(spark, tables_dir, "documents")
    model = fit_on_tables(documents, read_table(spark, tables_dir, "labels"))
    return (score_toxicity(documents, model, ["doc_id"])
            .select("doc_id", (id_fold("doc_id", FOLDS) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
