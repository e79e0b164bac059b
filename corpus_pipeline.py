"""From raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage takes (spark, documents, tables folder) and returns documents
with the same columns; the last returns token ids.  ``run`` writes every
stage's result to the shared work folder and hands it to the next, so a
lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presskeep.llm import bpe, mixing, near_duplicates, substring_dedup, toxicity
from presskeep.llm.common import read_table
from presskeep.operators.common import stage


# Documents that share this many hundredths of their shingles count as near duplicates.
SIMILAR_PERCENT = 80


def whole_rows(documents: DataFrame, *columns: str) -> DataFrame:
    """The named columns with each row packed beside them, so that no column names can clash."""
    return documents.select(*columns, F.struct(*[F.col(c) for c in documents.columns]).alias("_row"))


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a model of the labelled ones among them."""
    model = toxicity.fit_on_tables(documents, read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(whole_rows(documents, "text"), model, ["_row"]).filter("score < 0.5").select("_row.*")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that of smallest id."""
    return near_duplicates.drop_near_duplicates(documents, SIMILAR_PERCENT)


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 100 bytes or more that stand earlier in the corpus.

    A character cut by a removal becomes a replacement character.  A text
    of which nothing is left stays as an empty one.
    """
    cleaned = substring_dedup.remove_repeats(whole_rows(documents, "doc_id", "text"), ["_row"])
    left = F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    text = F.when(F.col("n_removed") == 0, F.col("_row.text")).otherwise(left)
    columns = {c: F.col("_row")[c] for c in documents.columns} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed") == 0, columns["n_chars"]).otherwise(F.char_length(left)).cast("long")
    return cleaned.select(*[columns[c].alias(c) for c in documents.columns])


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice.

    The mix cuts at most one document per source; it stays if half of it
    or more is taken.  Rows that share an id, or have none, are repeated alike.
    """
    pieces, sized = mixing.mix_sources(documents)
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    times = (sized.filter("size > 0").join(taken, "row").groupBy(F.col("id").alias("_id"))
             .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("_times")).filter("_times > 0"))
    rows = whole_rows(documents, "doc_id")
    return (rows.join(times, rows["doc_id"].eqNullSafe(times["_id"]))
            .select("_row", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("_row.*"))


def encode(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the length of the text that they decode to."""
    encoded = bpe.encode_texts(documents, bpe.read_vocabulary(), ["doc_id", "source"])
    return encoded.select("doc_id", "source", "ids", F.char_length("decoded").alias("n_chars"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    documents = read_table(spark, tables_dir, "documents")
    for name, function in STAGES:
        documents = stage(function(spark, documents, tables_dir), "corpus-" + name.replace(" ", "-"))
    return documents
