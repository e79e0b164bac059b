"""Byte-pair encoding and decoding of whole texts, long ones by tree concatenation.

A long text is halved until its parts are short, the halves are encoded in
parallel, and each join is mended: a window of tokens around it is encoded
again and grows until its first tokens are those of the left half and its
last tokens those of the right half.  From there on both sides stand as
they are, so the result is exactly that of encoding the text at once.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presskeep.llm.common import read_table

# Texts up to this many characters are encoded at once.
LEAF_CHARS = 1 << 16
# Tokens on either side of a join that are encoded again first; the window then doubles.
FIRST_WINDOW = 16
# Tokens at each end of the window that must come out as before.
AGREEING = 4

# How byte-level vocabularies split text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1 as is, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encoder and decoder for a byte-level BPE vocabulary in the tokenizers library's JSON format."""

    def __init__(self, vocabulary: str, leaf_chars: int = LEAF_CHARS):
        described = json.loads(vocabulary)
        model, split = described["model"], described["pre_tokenizer"]
        if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or described["normalizer"]:
            raise ValueError("only plain byte-level BPE vocabularies are known")
        letters = byte_letters()
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        merged = ("".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"])
        order = [model["vocab"][m] for m in merged]
        if order != sorted(order):
            raise ValueError("merges must be in the order of their ids")
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.leaf_chars = leaf_chars

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.encoding.encode(text, allowed_special="all")
        with ThreadPoolExecutor(2) as pool:
            leaves = [text[at:at + self.leaf_chars] for at in range(0, len(text), self.leaf_chars)]
            parts = list(pool.map(lambda leaf: self.encoding.encode(leaf, allowed_special="all"), leaves))
            while len(parts) > 1:
                pairs = list(zip(parts[::2], parts[1::2]))
                parts = list(pool.map(lambda pair: self.join(*pair), pairs)) + parts[2 * len(pairs):]
        return parts[0]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two texts in one, from their own encodings."""
        size = FIRST_WINDOW
        before, after = size, size
        while True:
            start, end = self.whole(left, len(left) - before, -1), self.whole(right, after, 1)
            window = self.encoding.decode_bytes(left[start:] + right[:end]).decode()
            made = self.encoding.encode(window, allowed_special="all")
            left_agrees = start == 0 or made[:AGREEING] == left[start:start + AGREEING]
            right_agrees = end == len(right) or made[-AGREEING:] == right[end - AGREEING:end]
            if left_agrees and right_agrees:
                return left[:start] + made + right[end:]
            before, after = before * (1 if left_agrees else 2), after * (1 if right_agrees else 2)

    def whole(self, ids: list[int], at: int, step: int) -> int:
        """The place nearest to ``at`` in direction ``step`` where no character is cut."""
        at = min(max(at, 0), len(ids))
        while 0 < at < len(ids) and self.encoding.decode_single_token_bytes(ids[at])[0] & 0xC0 == 0x80:
            at += step
        return at

    def decode(self, ids: list[int]) -> str:
        return self.encoding.decode_bytes(ids).decode("utf-8", "replace")


def encode_texts(documents: DataFrame, vocabulary: str, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of every row with the whole text's ``ids`` and their ``decoded`` text.

    ``vocabulary`` is the JSON text of a byte-level BPE vocabulary; it
    travels with the job.  A special token's string in a text becomes that
    token.  Null texts are empty and have no ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [codec.encode(t) for t in part.column("_text").to_pylist()]
                yield pa.record_batch([part.column(name) for name in keep]
                                      + [pa.array(ids, pa.list_(pa.int32())), pa.array([codec.decode(i) for i in ids])],
                                      names=[*keep, "ids", "decoded"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*keep).schema)
    rows = documents.select(*keep, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    return rows.mapInArrow(run, f"{kinds}, ids array<int>, decoded string")


def digest_tokens(encoded: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns with n_tokens and the SHA-256 of the ids (as little-endian 32-bit integers) and decoded text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, bounds = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            digests = [hashlib.sha256(values[a:b].tobytes()).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch([batch.column(name) for name in keep]
                                  + [pa.array(np.diff(bounds).astype(np.int64)), pa.array(digests),
                                     batch.column("decoded_sha256")],
                                  names=[*keep, "n_tokens", "ids_sha256", "decoded_sha256"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.select(*keep).schema)
    return (encoded.select(*keep, "ids", F.sha2("decoded", 256).alias("decoded_sha256"))
            .mapInArrow(run, f"{kinds}, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; by default the byte-level one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; returns token counts and digests of the ids and the decoded text."""
    return digest_tokens(encode_texts(read_table(spark, tables_dir, "documents"), read_vocabulary(), ["doc_id"]), ["doc_id"])
