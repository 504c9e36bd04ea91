"""Quality rules whose cutoffs adapt to each language and source.

Every document gets a few ratios (symbols, repeated word windows, repeated
lines, capitals, exclamation marks). A KLL quantile sketch per (language, source) and ratio
describes what is usual there; sketches merge, so small groups fall back to the
merged sketch of their language, or of the whole corpus. What is usual is read
from the upper half of the sketch: from the median on, each quantile extends the usual
range unless it jumps far beyond the ones before it, as junk does. A document is
rejected when a ratio lies beyond that range. All work is done with DataFrame functions.

Defined results: a NULL text counts as no words and fails the base rule; NULL
languages and sources form groups of their own; repeated rows are judged one by
one; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.sources.tables import read_table
from wharf.sources.workspace import new_area, write_and_read

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"

#: How far a ratio may lie beyond the highest usual one: a small tolerance, and a factor.
REACH = {"symbol_share": (0.03, 1.5), "repeat_share": (0.05, 3.0), "dup_line_share": (0.05, 3.0), "capital_share": (0.01, 2.0), "shout_share": (0.02, 2.0)}
#: Quantiles looked at, from the median to the last percent.
RANKS = [0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.92, 0.94, 0.96, 0.98, 0.99]
#: Repeated words and lines that say nothing about a text, as any short one may have them.
CHANCE_WORDS, CHANCE_LINES = 20, 3
#: Groups with fewer documents use the merged sketch of their language, then of the corpus.
MIN_GROUP = 200


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Binds a computed array to a lambda variable, so that it's computed once however often it's used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(word_hashes: Column) -> Column:
    """Words inside 3-word windows that occur at least twice in the text, the first occurrence included."""

    def covered(places: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.transform(places, lambda i: F.array(i, i + 1, i + 2)))))

    def neighbours(keys: Column, part: Callable[[Column], Column]) -> Column:
        """Of sorted keys, those equal to the one before or after."""
        same = lambda x, i: F.coalesce(part(F.get(keys, i)) == part(x), F.lit(False))
        return F.filter(keys, lambda x, i: same(x, i + 1) | ((i > 0) & same(x, i - 1)))

    def places(w: Column, twice: Column) -> Column:
        """Positions of windows that occur twice: looked up if few differ, else from sorted pairs."""
        looked_up = F.filter(F.transform(w, lambda x, i: F.when(F.array_contains(twice, x), i)), lambda i: i.isNotNull())
        pairs = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        from_pairs = _let(pairs, lambda p: F.transform(neighbours(p, lambda x: x["h"]), lambda x: x["i"]))
        return F.when(F.size(twice) <= 24, looked_up).otherwise(from_pairs)

    def windows(h: Column) -> Column:
        key = lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))
        return F.transform(F.slice(h, F.lit(1), F.size(h) - 2), key)

    def sorted_keys(w: Column) -> Column:
        twice = _let(F.sort_array(w), lambda s: F.array_distinct(neighbours(s, lambda x: x)))
        return F.when(F.size(F.array_distinct(w)) < F.size(w), _let(twice, lambda t: covered(places(w, t)))).otherwise(0)

    counted = _let(word_hashes, lambda h: F.when(F.size(h) > 3, _let(windows(h), sorted_keys)).otherwise(0))
    return F.coalesce(counted, F.lit(0)).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds a struct column ``rules`` with the counts of each document; all input columns stay."""
    t = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(t, SPACE), lambda w: w != "")
    lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(WORD))
    counts = F.struct(
        _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                       _repeated_words(F.transform(w, lambda x: F.xxhash64(x))).alias("n_repeat_words"))).alias("w"),
        F.length(F.regexp_replace(t, SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("lines"),
        F.regexp_count(t, F.lit(r"\p{Lu}")).alias("capitals"),
        F.regexp_count(t, F.lit("!")).alias("shouts"),
    )
    c = docs.select(F.struct("*").alias("doc"), counts.alias("c"))
    share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))
    beyond = lambda part, chance: F.greatest(part - chance, F.lit(0))
    chars, w, ls = F.col("c.word_chars"), F.col("c.w"), F.col("c.lines")
    rules = F.struct(
        w["n_words"].alias("n_words"), chars.alias("word_chars"), F.col("c.n_symbols").alias("n_symbols"),
        ls["dup"].cast("long").alias("n_dup_lines"), w["n_repeat_words"].alias("n_repeat_words"),
        ((w["n_words"] < 50) | (100 * w["n_repeat_words"] > 50 * w["n_words"])).alias("base_failed"),
        share(F.col("c.n_symbols"), chars).alias("symbol_share"), share(beyond(w["n_repeat_words"], CHANCE_WORDS), w["n_words"]).alias("repeat_share"),
        share(beyond(ls["dup"], CHANCE_LINES), ls["all"]).alias("dup_line_share"), share(F.col("c.capitals"), chars).alias("capital_share"),
        share(F.col("c.shouts"), chars).alias("shout_share"),
    )
    return c.select("doc", rules.alias("rules"))


def cutoffs(measured: DataFrame) -> DataFrame:
    """One row per (lang, source): the highest value of each ratio that passes, from merged quantile sketches."""
    sketched = measured.filter(~F.col("rules.base_failed")).groupBy(F.col("doc.lang").alias("lang"), F.col("doc.source").alias("source")).agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(F.col(f"rules.{m}")).alias(m) for m in REACH])

    def merged(by: list[str], tag: str) -> DataFrame:
        return sketched.groupBy(*by).agg(F.sum("n").alias(f"n_{tag}"), *[F.kll_merge_agg_double(m).alias(f"{m}_{tag}") for m in REACH])

    by_lang = merged(["lang"], "lang").withColumnRenamed("lang", "of_lang")
    wide = sketched.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).crossJoin(merged([], "all"))

    def cutoff(m: str) -> Column:
        sketch = F.when(F.col("n") >= MIN_GROUP, F.col(m)).when(F.col("n_lang") >= MIN_GROUP, F.col(f"{m}_lang")).otherwise(F.col(f"{m}_all"))
        tolerance, factor = REACH[m]
        reach = lambda usual: tolerance + factor * usual
        values = F.kll_sketch_get_quantile_double(sketch, F.array(*map(F.lit, RANKS)))
        extend = lambda usual, value: F.when(value <= reach(usual), value).otherwise(usual)
        return _let(values, lambda v: F.aggregate(v, F.get(v, F.lit(0)), extend, reach)).alias(m)

    return wide.select("lang", "source", *[cutoff(m) for m in REACH])


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Adds ``kept``: the base rule holds and no ratio exceeds the cutoff of the document's group."""
    lim = limits.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), F.struct(*REACH).alias("limits"))
    joined = measured.join(lim, F.col("doc.lang").eqNullSafe(F.col("of_lang")) & F.col("doc.source").eqNullSafe(F.col("of_source")), "left")
    usual = F.lit(True)
    for m in REACH:
        usual = usual & F.coalesce(F.col(f"rules.{m}") <= F.col(f"limits.{m}"), F.lit(True))
    return joined.select("doc", "rules", (~F.col("rules.base_failed") & usual).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    measured = write_and_read(measure(docs), new_area(docs.sparkSession, "quality"))
    return judge(measured, cutoffs(measured)).filter("kept").select("doc.*")


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang", "source"])
    narrow = measure(docs).withColumn("doc", F.col("doc").dropFields("text"))
    measured = write_and_read(narrow, new_area(spark, "quality"))
    return judge(measured, cutoffs(measured)).select(
        "doc.doc_id", "rules.n_words", "rules.word_chars", "rules.n_symbols", "rules.n_dup_lines", "rules.n_repeat_words",
        "rules.base_failed", "kept")
