"""Packing of tokenised documents into training sequences with a controlled mixture of sources.

Every source is a queue of documents. Deficit round-robin serves the queues: per
sequence a source earns its share of the tokens, and spends what it has earned
once that is a worthwhile piece; what it has not spent is carried to the next
sequence. The queues are divided over partitions in proportion, so each
partition starts with the deficits that the one before it leaves, and partitions
are packed independently.

The plan is made from token counts alone. Token ids are written once and meet
their pieces in one join.

Defined results: a NULL text counts as empty and is packed as its end token; NULL
sources form a queue of their own; repeated rows are packed one by one;
an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.llm.bpe import SPLIT, byte_letters
from wharf.sources.tables import read_table
from wharf.sources.workspace import new_area, write_and_read

LENGTH = 2048
#: Least piece that a source gets at a time, unless a document, sequence or queue ends there.
PIECE = 256
#: Mean tokens of a partition: sequences at its end are the only ones that need padding.
PARTITION_TOKENS = 4_000_000
#: Documents of a source are ordered by these buckets, then by doc_id, so that no source is sorted in one task.
BUCKETS = 1024


@functools.cache
def load(path: str) -> tiktoken.Encoding:
    """A byte-level BPE vocabulary in the JSON format of the tokenizers library; ids there follow the order of merges."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    letters = byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def id_type(vocabulary: str) -> str:
    """The narrowest little-endian type that holds every id."""
    return "<u2" if load(vocabulary).n_vocab <= 1 << 16 else "<u4"


def tokenise(docs: DataFrame, vocabulary: str, end: int = 1) -> DataFrame:
    """Token ids of each document with an end id, as unsigned integers of 2 bytes if the vocabulary allows; ``row`` names the row."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load(vocabulary)
        kind = id_type(vocabulary)
        for batch in batches:
            ids = [np.append(coder.encode_to_numpy(t.as_py() or "", allowed_special="all"), end).astype(kind) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], batch["source"], pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                names=["row", "doc_id", "source", "n", "ids"])

    return (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text"))
            .mapInArrow(encode, "row long, doc_id long, source string, n long, ids binary"))


def deal_out(lengths: DataFrame) -> DataFrame:
    """Adds ``part``: each partition gets the same share of every source's queue, to within a document."""
    total = lengths.agg(F.sum("n")).first()[0] or 0
    parts = max(1, round(total / PARTITION_TOKENS))
    named = lengths.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(BUCKETS)))
    sums = named.groupBy("source", "bucket").agg(F.sum("n").alias("in_bucket"))
    before = F.sum("in_bucket").over(Window.partitionBy("source").orderBy("bucket")) - F.col("in_bucket")
    sums = sums.select(F.col("source").alias("of_source"), F.col("bucket").alias("of_bucket"), before.alias("before"),
                       F.sum("in_bucket").over(Window.partitionBy("source")).alias("in_source"))
    within = F.sum("n").over(Window.partitionBy("source", "bucket").orderBy("row")) - F.col("n")
    placed = named.withColumn("within", within).join(sums, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bucket") == F.col("of_bucket")))
    at = F.col("before") + F.col("within")
    return placed.select("row", "source", "n", at.alias("at"), F.floor(at * parts / F.col("in_source")).alias("part"))


def round_robin(queues: dict[str | None, list[tuple[int, int]]], weights: dict[str | None, float] | None = None) -> Iterator[tuple[int, int, int]]:
    """Pieces (row, start, length) in the order in which the queues of (row, tokens) are served.

    Each round a source earns its share of LENGTH tokens: its weight, or without weights its share of what lies in the
    queues. It is served in the round in which it has earned PIECE tokens or its last ones, and keeps the rest.
    """
    left = {s: sum(n for _, n in q) for s, q in queues.items()}
    share = {s: max(1e-9, (weights or {}).get(s, 0.0) if weights else left[s]) for s in queues}
    total = sum(share.values())
    earns = {s: LENGTH * w / total for s, w in share.items()}
    spent, heads, at = dict.fromkeys(queues, 0), dict.fromkeys(queues, 0), dict.fromkeys(queues, 0)
    due = lambda s: -(-(spent[s] + min(PIECE, left[s])) // earns[s])
    turns = [(due(s), i, s) for i, s in enumerate(queues) if left[s]]
    heapq.heapify(turns)
    while turns:
        turn, i, s = heapq.heappop(turns)
        credit = max(min(PIECE, left[s]), min(left[s], int(turn * earns[s]) - spent[s]))
        spent[s] += credit
        left[s] -= credit
        while credit:
            row, n = queues[s][heads[s]]
            take = min(credit, n - at[s])
            yield row, at[s], take
            credit -= take
            at[s] += take
            if at[s] == n:
                heads[s], at[s] = heads[s] + 1, 0
        if left[s]:
            heapq.heappush(turns, (due(s), i, s))


def plan(lengths: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """Pieces of all documents: row, start, length, sequence_id and offset in that sequence."""

    def pack(key: tuple, docs: pd.DataFrame) -> pd.DataFrame:
        queues: dict[str | None, list[tuple[int, int]]] = {}
        docs = docs.sort_values("at")
        for row, source, n in zip(docs["row"].tolist(), docs["source"].tolist(), docs["n"].tolist()):
            queues.setdefault(source, []).append((row, n))
        out, filled = [], 0
        for row, start, n in round_robin(dict(sorted(queues.items(), key=lambda x: (x[0] is None, x[0] or ""))), weights):
            while n:
                take = min(n, LENGTH - filled % LENGTH)
                if out and out[-1][0] == row and out[-1][1] + out[-1][2] == start and filled % LENGTH:
                    out[-1][2] += take
                else:
                    out.append([row, start, take, (int(key[0]) << 32) + filled // LENGTH, filled % LENGTH])
                start, n, filled = start + take, n - take, filled + take
        return pd.DataFrame(out, columns=["row", "start", "length", "sequence_id", "offset"])

    return deal_out(lengths).groupBy("part").applyInPandas(pack, "row long, start long, length long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, weights: dict[str | None, float] | None = None) -> DataFrame:
    """One row per piece, with the CRC-32 of its ids."""
    tokens = write_and_read(tokenise(docs, vocabulary), new_area(docs.sparkSession, "tokens"))
    pieces = plan(tokens.select("row", "source", "n"), weights)
    by_row = pieces.groupBy("row").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces"))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = id_type(vocabulary)
        for batch in batches:
            found = []
            for stored, cuts in zip(batch["ids"], batch["pieces"].to_pylist()):
                ids = np.frombuffer(stored.as_py(), kind).astype("<u4")
                found.append([{**c, "ids_crc32": zlib.crc32(ids[c["start"]:c["start"] + c["length"]].tobytes())} for c in cuts])
            piece = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "sequence_id", "offset", "ids_crc32")]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n"], batch["source"], pa.array(found, piece)], names=["doc_id", "n", "source", "pieces"])

    met = tokens.join(by_row, "row").select("doc_id", "n", "source", "ids", "pieces")
    piece = "start: long, length: long, sequence_id: long, offset: long, ids_crc32: long"
    return (met.mapInArrow(sums, f"doc_id long, n long, source string, pieces array<struct<{piece}>>")
            .select("doc_id", F.col("n").alias("doc_tokens"), "source", F.explode("pieces").alias("p"))
            .select("doc_id", "p.start", "p.length", "p.ids_crc32", "doc_tokens", "p.sequence_id", "p.offset", "source"))


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs all documents, each source in proportion, with the vocabulary in the folder that TOKENIZER_DIR names."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "source"])
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
