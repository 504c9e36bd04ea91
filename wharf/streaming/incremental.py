"""Incrementally maintained derived tables: aggregates and joins kept current under inserts, updates and deletes.

Each refresh reads the previous version of its state, computes what the new
input touches, and writes a new version; untouched groups and keys are carried
over unchanged. The result after every refresh equals a full recompute over
the inputs seen so far.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.hashing import packed_text, unpacked_text
from wharf.operators.changes import last_change
from wharf.plans.audience import SEGMENT_COLUMNS, build_segments, daily_counts, latest_profiles
from wharf.sources.storage import file_marks
from wharf.streaming.feed import days_of
from wharf.streaming.tables import BatchTable, GrowingTable, VersionedTable

CUSTOMER_DOMAIN_SCHEMA = ("customer_id bigint, domain string, present boolean, update_time timestamp_ntz, "
                          "change_id bigint")
DOMAIN_COUNT_SCHEMA = "domain string, customers bigint"


def email_domain(email: Column) -> Column:
    """The part after the last '@', trimmed and lower-cased; NULL without an '@'."""
    return F.when(email.contains("@"), F.lower(F.trim(F.substring_index(email, "@", -1))))


class DomainCounts:
    """Live customer counts per e-mail domain from a change feed (NULL domain is a group).

    Per batch: each customer's latest change applies if newer than the one
    applied before; a customer whose presence or domain changes retracts one
    from the old group and adds one to the new; groups reaching zero vanish.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.customers = VersionedTable(spark, f"{root}/customer_domains", CUSTOMER_DOMAIN_SCHEMA)
        self.counts = VersionedTable(spark, f"{root}/domain_counts", DOMAIN_COUNT_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        changes = batch.dropDuplicates(["change_id"])
        latest = last_change(changes, "customer_id", ["update_time", "change_id"], ["op", "email", "update_time", "change_id"])
        old = self.customers.read_before(batch_id).alias("o")
        new = latest.select("customer_id", email_domain(F.col("email")).alias("domain"),
                            (F.col("op") != "DELETE").alias("present"), "update_time", "change_id").alias("n")
        j = old.join(new, F.col("o.customer_id") == F.col("n.customer_id"), "full")
        newer = F.col("n.customer_id").isNotNull() & (
            F.col("o.customer_id").isNull()
            | (F.struct(F.col("n.update_time"), F.col("n.change_id")) > F.struct(F.col("o.update_time"), F.col("o.change_id"))))
        def side(c: str) -> Column:
            return F.when(newer, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}"))
        state = j.select(F.coalesce("o.customer_id", "n.customer_id").alias("customer_id"),
                         *[side(c).alias(c) for c in ("domain", "present", "update_time", "change_id")],
                         newer.alias("_newer"), F.col("o.domain").alias("_old_domain"),
                         F.coalesce(F.col("o.present"), F.lit(False)).alias("_old_present")).cache()
        touched = state.where("_newer")
        deltas = (touched.where("_old_present").select(F.col("_old_domain").alias("domain"), F.lit(-1).alias("d"))
                  .unionByName(touched.where("present").select("domain", F.lit(1).alias("d")))
                  .groupBy("domain").agg(F.sum("d").alias("d")))
        counts = self.counts.read_before(batch_id).alias("c")
        cj = counts.join(deltas.alias("x"), F.col("c.domain").eqNullSafe(F.col("x.domain")), "full")
        new_counts = cj.select(
            F.when(F.col("c.customers").isNotNull(), F.col("c.domain")).otherwise(F.col("x.domain")).alias("domain"),
            (F.coalesce("c.customers", F.lit(0)) + F.coalesce("x.d", F.lit(0))).cast("bigint").alias("customers"),
        ).where(F.col("customers") > 0)
        self.customers.write(state.select("customer_id", "domain", "present", "update_time", "change_id"), batch_id)
        self.counts.write(new_counts, batch_id)
        state.unpersist()

    def table(self) -> DataFrame:
        return self.counts.latest()


def domain_counts_full(changes: DataFrame) -> DataFrame:
    """The same counts recomputed from scratch, for checking the maintained table."""
    latest = last_change(changes.dropDuplicates(["change_id"]), "customer_id", ["update_time", "change_id"], ["op", "email"])
    return (latest.where(F.col("op") != "DELETE").groupBy(email_domain(F.col("email")).alias("domain"))
            .agg(F.count(F.lit(1)).alias("customers")))


JOIN_SCHEMA = "feed_date date, segment string, up_id string, personal_state string, age_range string"
PROFILE_SCHEMA = "up_id string, personal_state string, age_range string, last_updated timestamp_ntz"
SEGMENT_SCHEMA = "feed_date date, segment string, up_id string"


class AudienceProfileJoin:
    """Segment rows joined to each person's current profile, kept current as both inputs grow.

    A refresh rejoins only up_ids touched by new segment rows or by a newer
    profile; rows of removed segment keys or people are dropped. Without removals
    both tables take appended rows only: a person whose profile is replaced is noted, and
    readers leave out what was joined for that person before. Removals write the joined table anew.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.segments = GrowingTable(spark, f"{root}/segments", SEGMENT_SCHEMA)
        self.profiles = VersionedTable(spark, f"{root}/profiles", PROFILE_SCHEMA)
        self.joined = GrowingTable(spark, f"{root}/joined", JOIN_SCHEMA)
        self.replaced = BatchTable(spark, f"{root}/replaced_profiles", "up_id string")

    def _joined_before(self, version: int) -> DataFrame:
        """Joined rows whose profile was not replaced after they were written."""
        rows = self.joined.stamped_before(version)
        last = self.replaced.stamped_before(version).groupBy("up_id").agg(F.max("batch_id").alias("replaced_at"))
        return (rows.join(last, "up_id", "left").where(F.col("replaced_at").isNull() | (F.col("batch_id") >= F.col("replaced_at")))
                .select("feed_date", "segment", "up_id", "personal_state", "age_range"))

    def _append(self, version: int, new_segments: DataFrame | None, new_people: DataFrame | None) -> None:
        """A refresh that removes nothing. Segment rows are shuffled once, by person."""
        people = self.profiles.read_before(version).withColumn("newer", F.lit(False))
        if new_people is not None:
            incoming = latest_profiles(new_people.select("up_id", "personal_state", "age_range", "last_updated"))
            people = people.unionByName(incoming.withColumn("newer", F.lit(True)))
        # of equally old profiles the stored one stays
        people = (people.groupBy("up_id").agg(F.max_by(F.struct("personal_state", "age_range", "last_updated", "newer"),
                                                       F.struct("last_updated", ~F.col("newer"))).alias("r"), (F.count("*") > 1).alias("known"))
                  .select("up_id", "r.*", "known").cache())
        rows = self.segments.read_before(version).withColumn("stored", F.lit(True))
        if new_segments is not None:
            rows = rows.unionByName(new_segments.select(*SEGMENT_COLUMNS).withColumn("stored", F.lit(False)))
        rows = (rows.withColumn("up_id", packed_text("up_id")).repartition("up_id")
                .groupBy("up_id", "feed_date", "segment").agg(F.max("stored").alias("stored")))
        profiles = people.select(packed_text("up_id").alias("up_id"), "personal_state", "age_range", "newer")
        # lying by person, rows take little room on disk and in the next shuffle
        touched = (rows.join(profiles, "up_id", "left").where(~F.col("stored") | F.col("newer"))
                   .sortWithinPartitions("up_id", "feed_date", "segment").withColumn("up_id", unpacked_text("up_id")).cache())
        # a write drops cached rows that were read from the same table, so each such table is written last
        self.joined.append(touched.where(F.col("newer").isNotNull()).select("feed_date", "segment", "up_id", "personal_state", "age_range"), version)
        self.segments.append(touched.where(~F.col("stored")).select(*SEGMENT_COLUMNS), version)
        touched.unpersist()
        if new_people is not None:
            self.replaced.write(people.where("newer AND known").select("up_id"), version)
            self.profiles.write(people.select("up_id", "personal_state", "age_range", "last_updated"), version)
        people.unpersist()

    def refresh(self, version: int, new_segments: DataFrame | None = None, new_people: DataFrame | None = None,
                removed_segments: DataFrame | None = None, removed_people: DataFrame | None = None) -> None:
        if removed_segments is None and removed_people is None:
            return self._append(version, new_segments, new_people)
        spark = self.segments.spark
        segs = self.segments.read_before(version)
        profs = self.profiles.read_before(version)
        joined = self._joined_before(version)
        empty_seg = spark.createDataFrame([], SEGMENT_SCHEMA)
        added = (new_segments if new_segments is not None else empty_seg).select(*SEGMENT_COLUMNS).distinct()
        removed = (removed_segments if removed_segments is not None else empty_seg).select(*SEGMENT_COLUMNS)
        grows = removed_segments is None
        segs_new = segs if grows else segs.join(removed, SEGMENT_COLUMNS, "left_anti")
        # a row that is removed and added in one refresh stays
        added = added.join(segs_new, SEGMENT_COLUMNS, "left_anti")
        segs_new = segs_new.unionByName(added)
        if removed_people is not None:
            gone = removed_people.select("up_id").distinct()
            profs, joined = (df.join(gone, "up_id", "left_anti") for df in (profs, joined))
        if new_people is not None:
            incoming = latest_profiles(new_people.select("up_id", "personal_state", "age_range", "last_updated"))
            cand = profs.unionByName(incoming)
            profs_new = latest_profiles(cand)
            changed = (incoming.alias("i").join(profs.alias("p"), "up_id", "left")
                       .where(F.col("p.last_updated").isNull() | (F.col("i.last_updated") > F.col("p.last_updated")))
                       .select("up_id").distinct())
        else:
            profs_new = profs
            changed = spark.createDataFrame([], "up_id string")
        # each is used by more than one of the three writes below
        added, changed, profs_new = added.cache(), changed.cache(), profs_new.cache()
        keep = joined.join(removed, SEGMENT_COLUMNS, "left_anti").join(changed, "up_id", "left_anti")
        rejoin = segs_new.join(changed, "up_id", "left_semi")
        fresh = added.join(changed, "up_id", "left_anti")
        redo = rejoin.unionByName(fresh).join(profs_new.drop("last_updated"), "up_id").select(
            "feed_date", "segment", "up_id", "personal_state", "age_range")
        if grows:
            self.segments.append(added, version)
        else:
            self.segments.write_base(segs_new, version)
        if new_people is not None or removed_people is not None:
            self.profiles.write(profs_new, version)
        self.joined.write_base(keep.unionByName(redo), version)
        for df in (added, changed, profs_new):
            df.unpersist()

    def table(self) -> DataFrame:
        return self._joined_before(1 << 62)


COUNT_SCHEMA = "segment string, feed_date date, people bigint"


class SegmentCountChain:
    """raw topics -> segment table -> daily counts, refreshed downstream only when upstream changed.

    New feed rows add segment rows (the table only grows, so only the new
    distinct rows are written and counts grow by them); they are compared with stored rows of their own days only. A changed identity map has no incremental rule and
    triggers a full refresh of both derived tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.segments = GrowingTable(spark, f"{root}/segments", SEGMENT_SCHEMA)
        self.counts = VersionedTable(spark, f"{root}/daily_counts", COUNT_SCHEMA)
        self.map_marks = VersionedTable(spark, f"{root}/id_map_mark", "mark string")
        self.refreshes: list[str] = []

    @staticmethod
    def _mark(id_map: DataFrame) -> str:
        """Identity of the map's content: names, sizes and times of the files it is read from, else a content hash."""
        files = id_map.inputFiles()
        if files:
            return "files:" + hashlib.sha256(file_marks(id_map.sparkSession, *files).encode()).hexdigest()
        fp = F.sum(F.xxhash64("sha256_lc_hem", F.array_join(F.coalesce("up_ids", F.array()), "\u0001")).cast("decimal(38,0)"))
        return "rows:" + str(id_map.agg(F.concat_ws(":", F.count(F.lit(1)).cast("string"), fp.cast("string"))).first()[0])

    def refresh(self, version: int, raw_topics: DataFrame, new_raw: DataFrame | None, id_map: DataFrame) -> str:
        """Returns 'none', 'incremental' or 'full' for what was done."""
        mark = self._mark(id_map)
        prev_marks = self.map_marks.read_before(version).collect()
        map_changed = bool(prev_marks) and prev_marks[0]["mark"] != mark
        first_run = not self.counts.versions()
        if map_changed or first_run:
            segs = build_segments(raw_topics, id_map)
            self.segments.write_base(segs, version)
            self.counts.write(daily_counts(self.segments.read_before(version + 1)), version)
            kind = "full"
        elif new_raw is None or new_raw.isEmpty():
            kind = "none"
        else:
            old = self.segments.read_before(version).where(days_of(new_raw))
            added = build_segments(new_raw, id_map).join(old, SEGMENT_COLUMNS, "left_anti").cache()
            self.segments.append(added, version)
            inc = daily_counts(added)
            c = self.counts.read_before(version).alias("c")
            merged = c.join(inc.alias("x"), ["segment", "feed_date"], "full").select(
                "segment", "feed_date", (F.coalesce("c.people", F.lit(0)) + F.coalesce("x.people", F.lit(0))).alias("people"))
            self.counts.write(merged, version)
            added.unpersist()
            kind = "incremental"
        if kind != "none" or not prev_marks:
            self.map_marks.write(self.spark.createDataFrame([(mark,)], "mark string"), version)
        self.refreshes.append(kind)
        return kind

    def table(self) -> DataFrame:
        return self.counts.latest()
