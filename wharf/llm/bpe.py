"""Byte-level BPE with a segment tree over the ranks of adjacent pairs.

A piece of text starts as its bytes. The leaves of a segment tree hold the merge
rank of each adjacent pair; the root then names the leftmost pair of lowest
rank. Merging it changes three leaves, each in logarithmic time, so a long piece
without any space takes n log n steps rather than n squared.

Defined results: a NULL text counts as empty and gives no ids; repeated rows are
encoded one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.sources.tables import read_table

#: The public byte-level split: contractions, letters, digits, other signs, spaces.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces up to this length are kept with their ids while a worker lives, so many at most.
CACHED_CHARS, CACHED_PIECES = 40, 400_000
NONE = 1 << 60
#: Children of a node of the segment tree.
FANOUT = 32


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones themselves, others from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for a byte-level BPE vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocab.items() if all(c in letters for c in token)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.first = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        #: (left id, right id) -> (rank, merged id)
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left], vocab[right]] = rank, vocab[left + right]
        self.split = regex.compile(SPLIT).findall
        marks = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.cut = regex.compile(f"({marks})").split if marks else lambda text: [text]
        self.known: dict[str, tuple[str, int, bytes]] = {}

    def merge(self, data: bytes) -> list[int]:
        """Ids of one piece: merges the leftmost pair of lowest rank until none is left."""
        ids: list[int] = [self.first[b] for b in data]
        n, merges = len(ids), self.merges
        if n < 2:
            return ids
        # A leaf holds rank * n + position, so the smaller value is the lower rank, then the pair further left.
        tree = [[found[0] * n + i if (found := merges.get((ids[i], ids[i + 1]))) else NONE for i in range(n - 1)]]
        while len(tree[-1]) > 1:
            tree.append([min(tree[-1][k:k + FANOUT]) for k in range(0, len(tree[-1]), FANOUT)])
        leaves, root = tree[0], tree[-1]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while root[0] != NONE:
            i = root[0] % n
            j = after[i]
            ids[i] = left = merges[ids[i], ids[j]][1]
            ids[j] = -1
            after[i] = k = after[j]
            if j < n - 1:
                leaves[j] = NONE
            leaves[i] = NONE
            if k < n:
                before[k] = i
                if found := merges.get((left, ids[k])):
                    leaves[i] = found[0] * n + i
            if (h := before[i]) >= 0:
                found = merges.get((ids[h], left))
                leaves[h] = found[0] * n + h if found else NONE
            if len(tree) == 2:
                root[0] = min(leaves)
                continue
            changed = {h, i, j} - {-1, n - 1}
            for low, high in zip(tree, tree[1:]):
                changed = {x // FANOUT for x in changed}
                for x in changed:
                    high[x] = min(low[x * FANOUT:(x + 1) * FANOUT])
        return [x for x in ids if x >= 0]

    def piece(self, text: str) -> tuple[str, int, bytes]:
        """Decimal ids joined by commas, their number, and the bytes they decode to."""
        if found := self.known.get(text):
            return found
        ids = self.merge(text.encode())
        out = ",".join(map(str, ids)), len(ids), b"".join([self.bytes_of[i] for i in ids])
        if len(text) <= CACHED_CHARS:
            if len(self.known) >= CACHED_PIECES:
                self.known.clear()
            self.known[text] = out
        return out

    def pieces(self, text: str) -> Iterator[tuple[str, int, bytes]]:
        for part in self.cut(text):
            if part in self.special:
                yield str(self.special[part]), 1, self.bytes_of[self.special[part]]
            else:
                yield from map(self.piece, self.split(part))

    def encode(self, text: str) -> list[int]:
        return [int(i) for ids, _, _ in self.pieces(text) for i in ids.split(",")]

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.bytes_of[i] for i in ids]).decode("utf-8", "replace")


@functools.cache
def load(path: str) -> ByteBpe:
    """One encoder per worker and vocabulary file."""
    return ByteBpe(path)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: number of ids, and the SHA-256 of its ids and of the text that they decode to.

    ``vocabulary`` is a path that every worker can open.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = list(bpe.pieces(text.as_py() or ""))
                decoded = b"".join([x[2] for x in found]).decode("utf-8", "replace")
                rows.append((sum([x[1] for x in found]), hashlib.sha256(",".join([x[0] for x in found]).encode()).hexdigest(),
                             hashlib.sha256(decoded.encode()).hexdigest()))
            n, ids, texts = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def run_encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes and decodes every document with the vocabulary in the folder that TOKENIZER_DIR names."""
    return encode_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
