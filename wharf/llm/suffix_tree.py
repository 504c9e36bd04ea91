"""Log-probabilities of texts from a probabilistic suffix tree.

The model predicts each byte of a text's lower-cased words, joined by single spaces, from the bytes before it; contexts
run on over preceding words. A context is kept where its next bytes diverge from what the next shorter context predicts by
more than chance would explain; its distribution is smoothed with the shorter one's. A byte is scored by the
longest kept suffix of what precedes it.

Counts of a large corpus fit no single machine. Documents are dealt into blocks, and each names the words and the
byte windows that it has. These are counted, and the windows scored, once for the whole corpus; every block gets just
the answers to what it asked.

Defined results: documents whose CRC-32 of doc_id leaves 1 modulo 5 are held out of training; a NULL
doc_id counts as an empty text there; a NULL text counts as empty and is scored as its end; repeated rows are
counted and scored one by one; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.near_duplicates import LOWER
from wharf.sources.tables import read_table
from wharf.sources.workspace import new_area, write_and_read

#: Bytes of the longest context; with the next byte they make a 64-bit number.
DEPTH = 5
#: A context is kept if its log-likelihood gain is above this many nats for each different next byte.
GAIN = 2.0
#: Mean bytes of text in a block, and byte windows of it that are counted at a time.
BLOCK_BYTES, BATCH = 24_000_000, 1 << 20
END = b"\n"
ASKED = "block long, word binary, key long, n long"


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words, then the end."""
    return [*(text or "").encode("utf-8", "replace").translate(LOWER).split(), END]


def windows(words: list[bytes]) -> np.ndarray:
    """For each byte of the words, joined by spaces, and of the end: itself and the DEPTH bytes before it, as a number."""
    data = np.frombuffer(bytes(DEPTH - 1) + END + b" ".join(words[:-1]) + END, np.uint8).astype(np.int64)
    keys = np.zeros(len(data) - DEPTH, np.int64)
    for i in range(DEPTH + 1):
        keys = keys << 8 | data[i:i + len(keys)]
    return keys


def count_windows(found: list[np.ndarray], held_out: bool) -> pd.DataFrame:
    """The different windows, with their number if they are for training."""
    key, n = np.unique(np.concatenate(found), return_counts=True)
    return pd.DataFrame({"key": key, "n": n * (not held_out)})


def ask(docs: pd.DataFrame) -> pd.DataFrame:
    """The different words and byte windows of a block, with their numbers in its training documents."""
    words: Counter[bytes] = Counter()
    counted = []
    for held_out, texts in docs.groupby("held_out")["text"]:
        waiting, size = [], 0
        for text in texts:
            tokens = words_of(text)
            words.update(dict.fromkeys(tokens, 0) if held_out else tokens)
            waiting.append(windows(tokens))
            size += len(waiting[-1])
            if size > BATCH:
                counted.append(count_windows(waiting, held_out))
                waiting, size = [], 0
        if waiting:
            counted.append(count_windows(waiting, held_out))
    keys = pd.concat(counted).groupby("key", as_index=False)["n"].sum()
    asked = pd.concat([pd.DataFrame({"word": list(words), "n": list(words.values())}), keys]).astype({"key": "Int64"})
    return asked.assign(block=docs["block"].iloc[0])[["block", "word", "key", "n"]]


def short_contexts(pairs: np.ndarray) -> np.ndarray:
    """Probabilities of the next byte after each byte, from a table of their counts."""
    single = pairs.sum(axis=0)
    start = (single + 0.5) / (single.sum() + 128)
    kinds = (pairs > 0).sum(axis=1, keepdims=True) + 1
    return (pairs + kinds * start) / (pairs.sum(axis=1, keepdims=True) + kinds)


def grow(counts: pd.DataFrame, after_one: np.ndarray) -> pd.DataFrame:
    """Log-probability of each key whose context ends in the same two bytes, by the longest context that is kept."""
    key, n = counts["key"].to_numpy(), counts["n"].to_numpy()
    p = after_one[key >> 8 & 255, key & 255]
    for depth in range(2, DEPTH + 1):
        part = key & (1 << 8 * (depth + 1)) - 1 if depth < DEPTH else key
        pair, first, inverse = np.unique(part, return_index=True, return_inverse=True)
        seen = np.bincount(inverse, n)
        shorter = p[first]
        _, context = np.unique(pair >> 8, return_inverse=True)
        total, kinds = np.bincount(context, seen), np.bincount(context, seen > 0)
        share = seen / np.maximum(total[context], 1)
        gain = np.bincount(context, seen * np.log(np.where(seen > 0, share, 1) / np.where(seen > 0, shorter, 1)))
        longer = (seen + kinds[context] * shorter) / np.maximum(total[context] + kinds[context], 1)
        p = np.where((gain > GAIN * kinds)[context], longer, shorter)[inverse]
    return pd.DataFrame({"key": key, "value": np.log10(p)})


def grow_tree(counts: DataFrame) -> DataFrame:
    """(key, value): log-probability of the last byte of each window (key, n) after the others."""
    # At most one row for each pair of bytes.
    pairs = np.zeros((256, 256))
    for row in counts.groupBy(F.col("key").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("n").alias("n")).collect():
        pairs[row["pair"] >> 8, row["pair"] & 255] = row["n"]
    after_one = short_contexts(pairs)
    ending = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    return counts.groupBy(ending.alias("ending")).applyInPandas(lambda c: grow(c, after_one), "key long, value float")


def score_documents(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score by single words, and the tree's score."""
    spark = docs.sparkSession
    text = F.col("text").cast("string")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    blocks = docs.select(F.pmod(F.xxhash64("doc_id", text), F.lit(1 + size // BLOCK_BYTES)).alias("block"),
                         F.col("doc_id").cast("long").alias("doc_id"), held.alias("held_out"), text.alias("text"))
    asked = write_and_read(blocks.groupBy("block").applyInPandas(ask, ASKED), new_area(spark, "asked"))
    asked_words = asked.filter("word IS NOT NULL").select("block", "word", "n")
    asked_keys = asked.filter("key IS NOT NULL").select("block", "key", "n")
    words = write_and_read(asked_words.groupBy("word").agg(F.sum("n").alias("n")), new_area(spark, "words"))
    keys = write_and_read(asked_keys.groupBy("key").agg(F.sum("n").alias("n")), new_area(spark, "windows"))
    tokens, kinds = words.agg(F.sum("n"), F.sum((F.col("n") > 0).cast("long"))).first()
    tokens, kinds = tokens or 0, kinds or 0
    answers = asked_words.select("block", "word").join(words, "word").unionByName(
        asked_keys.select("block", "key").join(grow_tree(keys), "key"), allowMissingColumns=True)

    def score(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        known = answers[answers["word"].notna()]
        place = dict(zip(known["word"], range(len(known)))).__getitem__
        n = known["n"].to_numpy(np.int64)
        single = np.log10((n + 0.5) / (tokens + 0.5 * (kinds + 1)))
        tree = answers.loc[answers["word"].isna(), ["key", "value"]].astype({"key": np.int64}).sort_values("key")
        key, value = tree["key"].to_numpy(), tree["value"].to_numpy(np.float64)
        out = []
        for doc_id, held_out, text in zip(docs["doc_id"], docs["held_out"], docs["text"]):
            words = words_of(text)
            at = np.fromiter(map(place, words), np.int64)
            out.append((doc_id, held_out, len(at), int((n[at] > 0).sum()), tokens, single[at].sum(), value[np.searchsorted(key, windows(words))].sum()))
        return pd.DataFrame(out, columns=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]).astype({"doc_id": "Int64"})

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def run_score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document."""
    return score_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
