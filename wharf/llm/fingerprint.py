"""Document fingerprints: a Merkle tree over paragraphs and sections.

A leaf is a paragraph (a line with its end; lines longer than a few sentences
are divided after sentence ends). A leaf whose own hash ends in zero bits closes
a section, so section borders depend on content and an insertion moves only the
section it falls into. A section hashes its leaves, the root hashes the sections.

Equal roots mean equal texts. Where roots differ, equal sections are skipped
whole, and the leaves of the others locate the edit. The written form is
``root|leaf.leaf;leaf.leaf``: a leaf is 8 hex digits of its hash and its length,
sections are kept apart by ``;``. Section hashes follow from their leaves.

Defined results: a NULL text counts as empty; rows with the same doc_id are
ordered by text; the only document of a table is followed by itself; an empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.sources.tables import read_table

#: A line, or at least 32 characters of one up to a sentence's end, or 2,000 characters without such an end.
PARAGRAPH = re.compile(r"[^\n]{32,2000}?[.!?][ ]+|[^\n]{2000}|[^\n]*\n|[^\n]+")
#: A section ends at a leaf whose hash is divisible by this: its mean number of leaves.
SECTION = 16


def fingerprint(text: str) -> str:
    """The written Merkle tree of a text."""
    sections: list[list[str]] = [[]]
    hashes: list[bytes] = []
    inner = hashlib.blake2b(digest_size=16)
    for leaf in PARAGRAPH.findall(text):
        data = leaf.encode("utf-8", "replace")
        h = hashlib.blake2b(data, digest_size=16).digest()
        inner.update(h)
        sections[-1].append(f"{h[:4].hex()}{len(leaf):x}")
        if h[-1] % SECTION == 0:
            hashes.append(inner.digest())
            inner = hashlib.blake2b(digest_size=16)
            sections.append([])
    if sections[-1]:
        hashes.append(inner.digest())
    else:
        sections.pop()
    root = hashlib.blake2b(b"".join(hashes), digest_size=16).hexdigest()
    return f"{root}|{';'.join(['.'.join(s) for s in sections])}"


def _sections(tree: str) -> Counter[str]:
    return Counter(tree.partition("|")[2].split(";"))


def _leaves(sections: Counter[str]) -> Counter[str]:
    return Counter([leaf for section in sections.elements() for leaf in section.split(".") if leaf])


def _chars(leaves: Counter[str]) -> int:
    return sum([int(leaf[8:], 16) * n for leaf, n in leaves.items()])


def likeness(a: str, b: str) -> float:
    """Twice the characters in shared leaves over the characters of both texts, from two fingerprints alone."""
    if a == b:
        return 1.0
    one, other = _sections(a), _sections(b)
    same = one & other
    left, right, shared = _leaves(one - same), _leaves(other - same), _chars(_leaves(same))
    total = 2 * shared + _chars(left) + _chars(right)
    return 2 * (shared + _chars(left & right)) / total if total else 0.0


def changed_parts(a: str, b: str) -> list[tuple[int, int]]:
    """Character ranges of the first text that lie in leaves the second lacks; equal sections are not opened."""
    theirs = _sections(b)
    known = _leaves(theirs)
    out, at = [], 0
    for section in a.partition("|")[2].split(";"):
        for leaf in filter(None, section.split(".")):
            end = at + int(leaf[8:], 16)
            if section not in theirs and leaf not in known:
                if out and out[-1][1] == at:
                    out[-1] = out[-1][0], end
                else:
                    out.append((at, end))
            at = end
    return out


def in_ranges(docs: DataFrame) -> DataFrame:
    """Deals documents out in ranges of descending doc_id, each with the documents that start the following one.

    ``own`` is false for the rows lent from the next range; the last range borrows
    from the first. Borders and the ids at them are lists as long as the number of partitions.
    """
    spark = docs.sparkSession
    n = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = rows.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)], 10_000)).first()[0]
    borders = F.array(*[F.lit(x) for x in sorted(set(found or []))]).cast("array<long>")
    part = F.size(F.filter(borders, lambda x: F.coalesce(F.col("doc_id") < x, F.lit(True))))
    heads = rows.groupBy(part.alias("part")).agg(F.max("doc_id").alias("head")).orderBy("part").collect()
    lent = [(r["head"], heads[i - 1]["part"]) for i, r in enumerate(heads)]
    lent = spark.createDataFrame(lent, "head long, lent int")
    to = F.array(F.struct(part.alias("part"), F.lit(True).alias("own")), F.struct(F.col("lent").alias("part"), F.lit(False).alias("own")))
    return (rows.join(F.broadcast(lent), F.col("doc_id").eqNullSafe(F.col("head")), "left")
            .select("doc_id", "text", F.explode(F.filter(to, lambda x: x["part"].isNotNull())).alias("to"))
            .select("doc_id", "text", "to.part", "to.own")
            .repartition(n, "part").sortWithinPartitions("part", F.desc("own"), F.desc_nulls_last("doc_id"), "text"))


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as many of the first characters of another, or all of them."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edit that takes in the next one, with their likeness."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None

        def row(doc: tuple, text: str, tree: str) -> tuple:
            changed = edited(doc[1], text)
            other = fingerprint(changed)
            return (doc[0], len(doc[1]), hashlib.sha256(changed.encode("utf-8", "replace")).hexdigest(), doc[2], other,
                    likeness(doc[2], other), likeness(doc[2], tree))

        for batch in batches:
            out = []
            for doc_id, text, part, own in zip(*[batch[c].to_pylist() for c in ("doc_id", "text", "part", "own")]):
                if last and last[3] != part:
                    raise RuntimeError("a range lacks the document that follows it")
                if last or own:
                    tree = fingerprint(text)
                if last:
                    out.append(row(last, text, tree))
                last = (doc_id, text, tree, part) if own else None
            yield pa.RecordBatch.from_pylist([dict(zip(RESULT.names, r)) for r in out], schema=RESULT)

    return in_ranges(docs).mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                               "edited_fingerprint string, near_edited double, near_next double")


RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def run_document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, each compared with the next by descending id."""
    return compare_with_next(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
