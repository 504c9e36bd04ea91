"""Audience data work: the daily segment table and the questions asked of it.

The segment table holds one row per (feed_date, segment, up_id): a person is in
a segment on a day when a line of that day's topic file carries a hashed e-mail
that the identity map links to the person. It is written partitioned by
``feed_date`` so date-range questions read only the days they need.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.functions.dates import browser_timestamp, file_date
from wharf.functions.hashing import packed_text, unpacked_text
from wharf.functions.text import email_tokens, list_tokens, normalized_email
from wharf.operators.clusters import smallest_reachable
from wharf.operators.relational import latest_row, literal_table, or_join
from wharf.sources.storage import child_files, drop_partitions, partition_values
from wharf.sources.tables import read_table
from wharf.sources.workspace import new_area, write_and_read

SEGMENT_COLUMNS = ["feed_date", "segment", "up_id"]


# ---------------------------------------------------------------- segment table

def feed_lines(feed: DataFrame) -> DataFrame:
    """Per hash, the distinct (feed_date, segment) of its usable feed lines.

    Sets are gathered before the shuffle, so repeated lines, re-delivered files and
    a hash that fills a third of the feed collapse to at most one entry per day and
    topic first. A join on the hash needs no other shuffle.
    """
    return (feed.where(F.col("topic").isNotNull() & F.col("sha256_lc_hem").isNotNull())
            .select("sha256_lc_hem", file_date("file_name").alias("feed_date"), F.col("topic").alias("segment"))
            .groupBy("sha256_lc_hem").agg(F.collect_set(F.struct("feed_date", "segment")).alias("lines")))


def hash_persons(id_map: DataFrame) -> DataFrame:
    """Distinct (hash, up_id) pairs of the identity map; empty or NULL arrays give none."""
    return (id_map.where(F.col("sha256_lc_hem").isNotNull())
            .select("sha256_lc_hem", F.explode("up_ids").alias("up_id"))
            .where(F.col("up_id").isNotNull())
            .distinct())


def build_segments(feed: DataFrame, id_map: DataFrame, distinct: bool = True) -> DataFrame:
    """The segment table: distinct (feed_date, segment, up_id). Hashes match exactly.

    Hashes and ids are packed where they are shuffled. Without ``distinct`` a row comes once for
    each hash that links it, for :func:`write_segments`, which drops repeats.
    """
    lines = feed_lines(feed.withColumn("sha256_lc_hem", packed_text("sha256_lc_hem")))
    persons = hash_persons(id_map.withColumn("sha256_lc_hem", packed_text("sha256_lc_hem")))
    found = lines.join(persons, "sha256_lc_hem").select("up_id", F.inline("lines")).select(*SEGMENT_COLUMNS)
    if not distinct:
        return found
    return found.withColumn("up_id", packed_text("up_id")).distinct().withColumn("up_id", unpacked_text("up_id"))


def ranged_segments(segments: DataFrame) -> DataFrame:
    """Each row once, in ranges over all three columns, sorted within them.

    Ranges are evenly sized, and a day that holds a third of the rows is spread
    over many. Equal rows meet in one range, so dropping repeats takes no other
    shuffle. Nearly all rows differ, so a hash table of them would outgrow a task's
    memory: repeats are dropped from sorted rows instead, and each range is sorted once.
    No partition count is fixed, so adaptive execution merges small ranges up to
    its advisory size and file count follows the data, not the cluster.
    """
    order = ["feed_date", "segment", "packed"]
    return (segments.select("feed_date", "segment", packed_text("up_id").alias("packed")).repartitionByRange(*order)
            .groupBy(*order).agg(F.first(unpacked_text("packed")).alias("up_id"))  # for a text result Spark groups sorted rows
            .sortWithinPartitions(*order).select(*SEGMENT_COLUMNS))


def write_segments(segments: DataFrame, path: str, mode: str = "overwrite", **options: str) -> None:
    """Write the table partitioned by day; repeated rows are written once."""
    ranged_segments(segments).write.mode(mode).options(compression="zstd", **options).partitionBy("feed_date").parquet(path)


def daily_counts(segments: DataFrame) -> DataFrame:
    """People per (segment, feed_date); rows are already distinct, so a count is exact."""
    return segments.groupBy("segment", "feed_date").agg(F.count(F.lit(1)).alias("people"))


def store_segments(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Build the segment table from a folder of inputs, replace the one at ``path`` and read it back."""
    feed = read_table(spark, tables_dir, "intent_feed", ["file_name", "sha256_lc_hem", "topic"])
    write_segments(build_segments(feed, read_table(spark, tables_dir, "id_map"), distinct=False), path)
    return spark.read.parquet(path).select(*SEGMENT_COLUMNS)


def segment_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A newly written segment table for a folder of inputs; date filters prune its partitions.

    What a question costs doesn't depend on earlier ones. To ask several of one table, pass it to
    the functions that take ``segments``.
    """
    return store_segments(spark, tables_dir, new_area(spark, "segments"))


def run_segment_table_build(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Full rebuild: replace the segment table, then report rows per segment and day.

    Returns the rebuilt table; the report is written beside it as ``<path>_counts``.
    """
    path = out_path or new_area(spark, "segments")
    table = store_segments(spark, tables_dir, path)
    daily_counts(table).write.mode("overwrite").parquet(path + "_counts")
    return table


def run_segment_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_counts(segment_table(spark, tables_dir))


def reach_estimate(segments: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct people per segment with an HLL sketch of 2^lg_k buckets.

    At lg_k = 14 the relative standard error is under 1%, memory is a fixed
    16 KB per segment, and sketches merge map-side. Small counts stay in the
    sketch's exact list and set modes.
    """
    return segments.groupBy("segment").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("up_id", lg_k)).cast("double").alias("approx_people"))


def run_segment_reach_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reach_estimate(segment_table(spark, tables_dir))


def topic_profile(segments: DataFrame) -> DataFrame:
    """Per person: sorted distinct segments and first and last day.

    Rows are shuffled as they are, with packed ids. A segment table has few rows per person in any one file,
    so gathering them before the shuffle would sort and spill every row and save little.
    """
    return (segments.select(packed_text("up_id").alias("packed"), "segment", "feed_date").repartition("packed").groupBy("packed")
            .agg(F.sort_array(F.collect_set("segment")).alias("segments"),
                 F.min("feed_date").alias("first_date"), F.max("feed_date").alias("last_date"))
            .select(unpacked_text("packed").alias("up_id"), "segments", F.size("segments").cast("int").alias("segment_count"),
                    "first_date", "last_date"))


def run_person_topic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_profile(segment_table(spark, tables_dir))


# ---------------------------------------------------------------- profiles

PROFILE_COLUMNS = ["up_id", "first_name", "last_name", "personal_emails", "sha256_personal_email",
                   "mobile_phone", "personal_state", "last_updated"]


def latest_profiles(people: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each person's row with the greatest last_updated (equal rows there are copies)."""
    return latest_row(people, "up_id", ["last_updated"], columns)


def run_people_latest_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    people = read_table(spark, tables_dir, "people", PROFILE_COLUMNS)
    latest = latest_profiles(people)
    versions = people.groupBy("up_id").agg(F.count_distinct("last_updated").alias("versions"))
    return latest.join(versions, "up_id").select(*PROFILE_COLUMNS, "versions")


# ---------------------------------------------------------------- audiences

DEFAULT_SEGMENTS = ("Insurance / Auto Shoppers", "Travel / Planners", "Pets / Renewals")


def audience_size(segments: DataFrame, people: DataFrame, segment_list: Sequence[str],
                  start: dt.date, end: dt.date, states: Sequence[str], age_range: str) -> DataFrame:
    """Rows and distinct people per listed segment, over a date range, for people passing the filters.

    Filters on feed_date reach the scan of a table partitioned by day. Every
    listed segment gets a row, zero when nothing matches.
    """
    spark = segments.sparkSession
    hits = segments.where(F.col("feed_date").between(F.lit(start), F.lit(end))
                          & F.col("segment").isin(*segment_list))
    passing = (latest_profiles(people, ["personal_state", "age_range"])
               .where(F.col("personal_state").isin(*states) & (F.col("age_range") == age_range))
               .select("up_id"))
    counted = (hits.join(passing, "up_id", "left_semi")
               .groupBy("segment")
               .agg(F.count(F.lit(1)).alias("matched_rows"), F.count_distinct("up_id").alias("distinct_people")))
    wanted = literal_table(spark, [(s,) for s in segment_list], "segment string")
    return (F.broadcast(wanted).join(counted, "segment", "left")
            .select("segment", F.coalesce("matched_rows", F.lit(0)).alias("matched_rows"),
                    F.coalesce("distinct_people", F.lit(0)).alias("distinct_people")))


def run_audience_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    people = read_table(spark, tables_dir, "people", ["up_id", "last_updated", "personal_state", "age_range"])
    return audience_size(segment_table(spark, tables_dir), people, DEFAULT_SEGMENTS,
                         dt.date(2024, 3, 8), dt.date(2024, 3, 14), ("CA", "TX"), "25-34")


def overlap_size(segments: DataFrame, people: DataFrame, wanted: Sequence[str], after: dt.date) -> DataFrame:
    """People per day whose segments of that day share at least one with ``wanted``.

    A shared segment is a row of the segment table, so nobody's list needs to be gathered.
    """
    hits = segments.where((F.col("feed_date") > F.lit(after)) & F.col("segment").isin(*wanted)).select("feed_date", "up_id").distinct()
    return hits.join(people.select("up_id"), "up_id", "left_semi").groupBy("feed_date").agg(F.count("*").alias("matched_people"))


def run_audience_overlap_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlap_size(segment_table(spark, tables_dir), read_table(spark, tables_dir, "people", ["up_id"]), DEFAULT_SEGMENTS, dt.date(2024, 3, 8))


OVERLAP_SIZE_SQL = """
SELECT CAST(strptime(substr(f.file_name, 10, 8), '%Y%m%d') AS DATE) AS feed_date, COUNT(DISTINCT m.up_id) AS matched_people
FROM intent_feed f JOIN (SELECT sha256_lc_hem, unnest(up_ids) AS up_id FROM id_map) m USING (sha256_lc_hem)
WHERE f.topic IN ('Insurance / Auto Shoppers', 'Travel / Planners', 'Pets / Renewals')
  AND substr(f.file_name, 10, 8) > '20240308' AND m.up_id IN (SELECT up_id FROM people)
GROUP BY 1
"""


def uploaded_audience(ids: DataFrame, people: DataFrame) -> DataFrame:
    """The latest profile of every person on a list of ``up_id``; repeated and unknown ids add nothing."""
    return latest_profiles(people.join(ids, "up_id", "left_semi")).select(*people.columns)


def run_audience_upload_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full profiles of everyone that the identity map names."""
    ids = read_table(spark, tables_dir, "id_map", ["up_ids"]).select(F.explode("up_ids").alias("up_id"))
    return uploaded_audience(ids, read_table(spark, tables_dir, "people"))


UPLOADED_AUDIENCE_SQL = """
SELECT DISTINCT * FROM people
WHERE up_id IN (SELECT unnest(up_ids) FROM id_map)
QUALIFY row_number() OVER (PARTITION BY up_id ORDER BY last_updated DESC NULLS LAST) = 1
"""


def audience_page(segments: DataFrame, people: DataFrame, segment: str, start: dt.date, end: dt.date,
                  page: int, page_size: int) -> DataFrame:
    """One page of an audience's latest profiles, ordered by up_id, with 1-based positions.

    ``orderBy().offset().limit()`` is planned as a bounded top-k per partition,
    so only ``page * page_size`` rows per partition are kept, never the whole
    audience in one task. The page is chosen by ids alone; profiles are then read for
    its people only, so those of others aren't shuffled.
    """
    audience = (segments.where((F.col("segment") == segment) & F.col("feed_date").between(F.lit(start), F.lit(end)))
                .select("up_id").distinct())
    cols = ["first_name", "last_name", "personal_emails", "personal_state", "age_range"]
    skip = (page - 1) * page_size
    ids = audience.join(people.select("up_id"), "up_id", "left_semi").orderBy("up_id").offset(skip).limit(page_size)
    pos = F.row_number().over(Window.orderBy("up_id")) + F.lit(skip)
    placed = ids.select("up_id", pos.cast("bigint").alias("page_position"))
    profiles = latest_row(people.join(F.broadcast(placed), "up_id"), ["up_id", "page_position"], ["last_updated"], cols)
    return profiles.select("up_id", *cols, "page_position").orderBy("page_position")


def run_audience_export_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    people = read_table(spark, tables_dir, "people")
    return audience_page(segment_table(spark, tables_dir), people, "Insurance / Auto Shoppers",
                         dt.date(2024, 3, 8), dt.date(2024, 3, 14), page=3, page_size=500)


# ---------------------------------------------------------------- identity joins

def email_matches(uploaded: DataFrame, people: DataFrame) -> DataFrame:
    """People whose personal or additional addresses equal an uploaded address, as whole tokens."""
    emails = uploaded.select(normalized_email(F.col("email")).alias("email")).where(F.col("email").isNotNull()).distinct()
    latest = latest_profiles(people, ["personal_emails", "additional_personal_emails"])
    personal = latest.select("up_id", F.explode(email_tokens(F.col("personal_emails"))).alias("email"),
                             F.lit(1).alias("is_personal"))
    additional = latest.select("up_id", F.explode(email_tokens(F.col("additional_personal_emails"))).alias("email"),
                               F.lit(0).alias("is_personal"))
    return (personal.unionByName(additional).join(emails, "email", "left_semi")
            .groupBy("up_id", "email").agg(F.max("is_personal").alias("p"))
            .select("up_id", "email", F.when(F.col("p") == 1, "PERSONAL").otherwise("ADDITIONAL").alias("source")))


def run_contact_email_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    partner = read_table(spark, tables_dir, "partner_feed", ["email_address_1"]).withColumnRenamed("email_address_1", "email")
    people = read_table(spark, tables_dir, "people",
                        ["up_id", "last_updated", "personal_emails", "additional_personal_emails"])
    return email_matches(partner, people)


def identity_bridge(device_keys: DataFrame, people: DataFrame, min_share: float) -> DataFrame:
    """(ip_address, sha256, up_id) for confident address-hash pairs; hashes match exactly."""
    keys = (device_keys.where(F.col("distribution_percentage") >= F.lit(min_share))
            .select("ip_address", F.col("sha256_lc_hem").alias("sha256")).distinct())
    persons = (people.where(F.col("sha256_personal_email").isNotNull())
               .select(F.col("sha256_personal_email").alias("sha256"), "up_id").distinct())
    return keys.join(persons, "sha256").select("ip_address", "sha256", "up_id").distinct()


def run_ip_identity_bridge(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Build and write the address-to-person lookup table, partitioned for point lookups by address."""
    dk = read_table(spark, tables_dir, "device_keys", ["ip_address", "distribution_percentage", "sha256_lc_hem"])
    people = read_table(spark, tables_dir, "people", ["up_id", "sha256_personal_email"])
    bridge = identity_bridge(dk, people, 0.5)
    path = out_path or new_area(spark, "ip_bridge")
    return write_and_read(bridge.repartitionByRange("ip_address", "up_id").sortWithinPartitions("ip_address", "up_id"), path)


def address_hash_positions(device_keys: DataFrame, first_n: int | None) -> DataFrame:
    """Distinct (ip_address, token, position) from each row's hash list.

    Positions count from 0 after empty tokens are dropped; with ``first_n`` the
    list is sliced before exploding, so a long list costs no more than n rows.
    """
    tokens = list_tokens(F.col("hem_array"))
    if first_n is not None:
        tokens = F.slice(tokens, 1, first_n)
    return (device_keys.select("ip_address", "hem_array").distinct()
            .select("ip_address", F.posexplode(tokens).alias("position", "token"))
            .groupBy("ip_address", "token").agg(F.min("position").alias("position")))


def person_hashes(people: DataFrame) -> DataFrame:
    return (people.where(F.col("sha256_personal_email").isNotNull())
            .select(F.col("sha256_personal_email").alias("token"), "up_id").distinct())


def array_head_join(device_keys: DataFrame, people: DataFrame, first_n: int = 4) -> DataFrame:
    """Addresses linked to people whose hash is among the first n hashes of the address's list."""
    return (address_hash_positions(device_keys, first_n).join(person_hashes(people), "token")
            .groupBy("ip_address", "up_id").agg(F.min("position").cast("int").alias("hem_position")))


def run_device_hash_array_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    dk = read_table(spark, tables_dir, "device_keys", ["ip_address", "hem_array"])
    people = read_table(spark, tables_dir, "people", ["up_id", "sha256_personal_email"])
    return array_head_join(dk, people, 4)


def list_membership_join(device_keys: DataFrame, people: DataFrame) -> DataFrame:
    """Addresses linked to people whose hash is a whole token anywhere in the address's list."""
    links = (address_hash_positions(device_keys, None).join(person_hashes(people), "token")
             .select("ip_address", "up_id").distinct())
    counts = device_keys.groupBy("ip_address").agg(F.max("hem_count").alias("hem_count"))
    return links.join(counts, "ip_address").select("ip_address", "up_id", "hem_count")


def run_hem_list_membership_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    dk = read_table(spark, tables_dir, "device_keys", ["ip_address", "hem_array", "hem_count"])
    people = read_table(spark, tables_dir, "people", ["up_id", "sha256_personal_email"])
    return list_membership_join(dk, people)


def cookie_persons(partner: DataFrame, people: DataFrame) -> DataFrame:
    """(up_id, partner_uid) of partner cookies matched to people by e-mail or by hash."""
    p = partner.select("partner_uid", normalized_email(F.col("email_address_1")).alias("p_email"),
                       F.col("sha256").alias("p_sha")).distinct()
    q = people.select("up_id", normalized_email(F.split_part(F.col("personal_emails"), F.lit(","), F.lit(1))).alias("q_email"),
                      F.col("sha256_personal_email").alias("q_sha")).distinct()
    return or_join(p, q, [("p_email", "q_email"), ("p_sha", "q_sha")], ["up_id", "partner_uid"])


def resolve_visits(partner: DataFrame, people: DataFrame, visits: DataFrame) -> DataFrame:
    """Visits resolved to people through partner cookies."""
    cookies = cookie_persons(partner, people)
    v = visits.select(F.col("cookie_sync_id").alias("partner_uid"), "url",
                      F.col("created_at").alias("visit_created_at"), "path")
    return cookies.join(v, "partner_uid").select("up_id", "partner_uid", "url", "visit_created_at", "path").distinct()


def run_pixel_visit_resolution(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    partner = read_table(spark, tables_dir, "partner_feed", ["partner_uid", "email_address_1", "sha256"])
    people = read_table(spark, tables_dir, "people", ["up_id", "personal_emails", "sha256_personal_email"])
    visits = read_table(spark, tables_dir, "pixel_visits", ["cookie_sync_id", "url", "created_at", "path"])
    path = out_path or new_area(spark, "resolved_visits")
    return write_and_read(resolve_visits(partner, people, visits), path)


def match_rates(visits: DataFrame, partner: DataFrame, people: DataFrame) -> DataFrame:
    """Per account and day: visits, visitors (cookies), and those of them that are known people.

    Visits are summed up per cookie first, so a busy account is spread over its visitors.
    """
    day = F.to_date(browser_timestamp(F.regexp_replace("created_at", '"', ""))["utc"])
    seen = visits.distinct().groupBy("account_id", day.alias("day"), F.col("cookie_sync_id").alias("partner_uid")).agg(F.count("*").alias("n"))
    known = cookie_persons(partner, people).select("partner_uid").distinct().withColumn("known", F.lit(True))
    counts = seen.join(known, "partner_uid", "left").groupBy("account_id", "day").agg(
        F.sum("n").alias("visits"), F.count("partner_uid").alias("visitors"),
        F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0)).alias("identified_visits"), F.count("known").alias("identified_visitors"))
    return counts.withColumn("match_rate", F.try_divide(F.col("identified_visitors").cast("double"), "visitors"))


def run_visit_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    partner = read_table(spark, tables_dir, "partner_feed", ["partner_uid", "email_address_1", "sha256"])
    people = read_table(spark, tables_dir, "people", ["up_id", "personal_emails", "sha256_personal_email"])
    return match_rates(read_table(spark, tables_dir, "pixel_visits"), partner, people)


def person_clusters(id_map: DataFrame, most: int = 3) -> DataFrame:
    """The person behind each profile id: ids that share a hash belong together, directly or through other ids.

    A hash with more than ``most`` ids is a shared address and links nobody. A person is named by the smallest id.
    """
    ids = id_map.select("sha256_lc_hem", F.explode("up_ids").alias("up_id")).where(F.col("up_id").isNotNull()).distinct()
    hashes = ids.where(F.col("sha256_lc_hem").isNotNull()).groupBy("sha256_lc_hem").agg(F.count("*").alias("n"), F.min("up_id").alias("a")).where(F.col("n").between(2, most))
    persons = smallest_reachable(ids.join(hashes, "sha256_lc_hem").select("a", F.col("up_id").alias("b")))
    named = (ids.select("up_id").distinct().join(persons.withColumnRenamed("id", "up_id"), "up_id", "left")
             .select("up_id", F.coalesce("smallest", "up_id").alias("person_id")))
    return named.join(named.groupBy("person_id").agg(F.count("*").alias("profiles")), "person_id").select("up_id", "person_id", "profiles")


def run_person_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return person_clusters(read_table(spark, tables_dir, "id_map"))


CONTACT_COLUMNS = ["first_name", "last_name", "business_email", "personal_state"]
VISITOR_COLUMNS = ["pixel_id", "up_id", "first_visit", "last_visit", "last_url"]


def merge_visitors(earlier: DataFrame | None, visits: DataFrame, partner: DataFrame, people: DataFrame) -> DataFrame:
    """The visitor table after a batch of visits: per pixel and person the first and latest visit, with the current profile.

    Batches may come in any order and size, and more than once. Visits are summed up per cookie before they
    meet people. Visits without a readable time are left out.
    """
    time = browser_timestamp(F.regexp_replace("created_at", '"', ""))["utc"]
    seen = (visits.select("pixel_id", F.col("cookie_sync_id").alias("partner_uid"), "url", time.alias("at")).where(F.col("at").isNotNull())
            .groupBy("pixel_id", "partner_uid").agg(F.min("at").alias("first_visit"), F.max(F.struct("at", "url")).alias("last")))
    found = seen.join(cookie_persons(partner, people), "partner_uid").select(
        "pixel_id", "up_id", "first_visit", F.col("last.at").alias("last_visit"), F.col("last.url").alias("last_url"))
    if earlier is not None:
        found = found.unionByName(earlier.select(*VISITOR_COLUMNS))
    visitors = (found.groupBy("pixel_id", "up_id").agg(F.min("first_visit").alias("first_visit"), F.max(F.struct("last_visit", "last_url")).alias("last"))
                .select("pixel_id", "up_id", "first_visit", "last.*"))
    return visitors.join(latest_profiles(people, CONTACT_COLUMNS), "up_id", "left").select(*VISITOR_COLUMNS, *CONTACT_COLUMNS)


def write_visitors(visitors: DataFrame, path: str) -> DataFrame:
    """One table per pixel, in a folder of its own."""
    folder = F.coalesce(F.concat(F.lit("p"), "pixel_id"), F.lit("none"))
    stored = visitors.withColumn("pixel", folder).repartitionByRange("pixel", "up_id")
    return write_and_read(stored, path, ["pixel"]).select(*visitors.columns)


def run_pixel_visitor_merge(spark: SparkSession, tables_dir: str, earlier: DataFrame | None = None, out_path: str | None = None) -> DataFrame:
    """Merge the visits into the tables of an earlier run, if there is one.

    Each merge writes a folder of its own under ``out_path``, so the tables that it reads stay whole if it fails.
    """
    visits = read_table(spark, tables_dir, "pixel_visits", ["pixel_id", "cookie_sync_id", "url", "created_at"])
    partner = read_table(spark, tables_dir, "partner_feed", ["partner_uid", "email_address_1", "sha256"])
    people = read_table(spark, tables_dir, "people", ["up_id", "personal_emails", "sha256_personal_email", "last_updated", *CONTACT_COLUMNS])
    return write_visitors(merge_visitors(earlier, visits, partner, people), f"{out_path or new_area(spark, 'visitors')}/{uuid.uuid4().hex}")


def address_persons(visits: DataFrame, device_keys: DataFrame, people: DataFrame) -> DataFrame:
    """Every visit address with its number of distinct visits and the profile of its most likely person, if it has one."""
    counted = visits.distinct().groupBy("ip_address").agg(F.count(F.lit(1)).alias("visits"))
    keys = (device_keys.join(counted, "ip_address", "left_semi").groupBy("ip_address", F.col("sha256_lc_hem").alias("token"))
            .agg(F.max("distribution_percentage").alias("share")))
    # the greatest share comes first, then the smallest id; unknown shares come last
    rank = F.struct(F.col("share").isNull().alias("unknown"), (-F.col("share")).alias("less"), "up_id", "share")
    best = keys.join(person_hashes(people), "token").groupBy("ip_address").agg(F.min(rank).alias("best")).select("ip_address", "best.up_id", "best.share")
    known = best.join(latest_profiles(people, CONTACT_COLUMNS), "up_id")
    return counted.join(known, "ip_address", "left").select("ip_address", "visits", "up_id", "share", *CONTACT_COLUMNS)


def run_visit_address_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    people = read_table(spark, tables_dir, "people", ["up_id", "sha256_personal_email", "last_updated", *CONTACT_COLUMNS])
    return address_persons(read_table(spark, tables_dir, "pixel_visits"), read_table(spark, tables_dir, "device_keys"), people)


def standardize_contacts(people: DataFrame) -> DataFrame:
    """Latest profile of each person with names, e-mails, phone number and postal code in one form."""
    trim = lambda c: F.btrim(c, F.lit(" \t\r\n"))
    emails = F.split(F.concat_ws(",", "personal_emails", "additional_personal_emails", "business_email"), ",")
    emails = F.filter(F.transform(emails, lambda e: F.lower(trim(e))), lambda e: e != "")
    phone = F.regexp_replace(F.regexp_replace("mobile_phone", "[^0-9]", ""), "^1([0-9]{10})$", "$1")
    code = trim(F.col("personal_zip"))
    long = code.rlike("^[0-9]{5}-[0-9]{4}$")
    zip5 = F.when(code.rlike("^[0-9]{5}$") | long, F.substring(code, 1, 5)).when(code.rlike("^[0-9]{4}$"), F.concat(F.lit("0"), code))
    fields = ["first_name", "last_name", "personal_emails", "additional_personal_emails", "business_email", "mobile_phone", "personal_zip"]
    return latest_profiles(people, fields).select(
        "up_id", *[F.nullif(trim(F.col(c)), F.lit("")).alias(c) for c in fields[:2]], F.sort_array(F.array_distinct(emails)).alias("emails"),
        F.when(F.length(phone) == 10, phone).alias("phone"), zip5.alias("zip5"), F.when(long, F.substring(code, 7, 4)).alias("zip4"))


def run_people_contact_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standardize_contacts(read_table(spark, tables_dir, "people"))


# ---------------------------------------------------------------- retention and repair

def expired_dates(run_date: dt.date, days: int) -> dt.date:
    return run_date - dt.timedelta(days=days)


def purge_expired(spark: SparkSession, table_path: str, run_date: dt.date, days: int, report_path: str) -> DataFrame:
    """Remove date partitions older than ``run_date - days`` and record rows deleted per date.

    Rows per expired date come from a scan pruned to those partitions; then the
    folders are removed. A second run on the same date finds nothing to remove.
    """
    cutoff = expired_dates(run_date, days)
    table = spark.read.parquet(table_path)
    deleted = (table.where(F.col("feed_date") < F.lit(cutoff)).groupBy("feed_date")
               .agg(F.count(F.lit(1)).alias("rows_deleted"))
               .withColumn("run_date", F.lit(run_date)))
    deleted.write.mode("append").parquet(report_path)
    old = [v for v in partition_values(spark, table_path, "feed_date") if v < cutoff.isoformat()]
    drop_partitions(spark, table_path, "feed_date", old)
    return spark.read.parquet(table_path).select(*SEGMENT_COLUMNS)


def run_segment_retention_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_area(spark, "segments_retained")
    run_segment_table_build(spark, tables_dir, path)
    return purge_expired(spark, path, dt.date(2024, 3, 31), 7, path + "_purge_log")


def backfill_dates(spark: SparkSession, feed: DataFrame, id_map: DataFrame, table_path: str,
                   dates: Sequence[dt.date]) -> DataFrame:
    """Rebuild only the given days from their own feed files and overwrite just those partitions.

    Dynamic partition overwrite replaces the rebuilt days and leaves every other
    partition folder untouched. A day that still has its old files afterwards has no rows any more, and
    its folder is removed. Returns the rebuilt rows.
    """
    days = [F.lit(d) for d in dates]
    day_files = feed.where(file_date("file_name").isin(*days))
    folders = {d.isoformat(): f"{table_path}/feed_date={d.isoformat()}" for d in dates}
    old = {day: child_files(spark, folder) for day, folder in folders.items()}
    write_segments(build_segments(day_files, id_map, distinct=False), table_path, partitionOverwriteMode="dynamic")
    stale = [day for day, folder in folders.items() if old[day] and child_files(spark, folder) == old[day]]
    if stale:
        drop_partitions(spark, table_path, "feed_date", stale)
    return spark.read.parquet(table_path).where(F.col("feed_date").isin(*days)).select(*SEGMENT_COLUMNS)


REPAIR_DATES = (dt.date(2024, 3, 10), dt.date(2024, 3, 11))


def run_segment_backfill_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_area(spark, "segments_repaired")
    run_segment_table_build(spark, tables_dir, path)
    feed = read_table(spark, tables_dir, "intent_feed", ["file_name", "sha256_lc_hem", "topic"])
    id_map = read_table(spark, tables_dir, "id_map")
    return backfill_dates(spark, feed, id_map, path, REPAIR_DATES)


# ---------------------------------------------------------------- reference SQL (DuckDB) for checking

SEGMENT_TABLE_SQL = """
WITH lines AS (
  SELECT DISTINCT CAST(try_strptime(substr(file_name, 10, 8), '%Y%m%d') AS DATE) AS feed_date,
         topic AS segment, sha256_lc_hem
  FROM intent_feed WHERE topic IS NOT NULL AND sha256_lc_hem IS NOT NULL),
persons AS (
  SELECT DISTINCT sha256_lc_hem, up_id
  FROM (SELECT sha256_lc_hem, UNNEST(up_ids) AS up_id FROM id_map WHERE sha256_lc_hem IS NOT NULL)
  WHERE up_id IS NOT NULL)
SELECT DISTINCT feed_date, segment, up_id FROM lines JOIN persons USING (sha256_lc_hem)
"""

DAILY_SEGMENT_COUNTS_SQL = f"""
SELECT segment, feed_date, COUNT(*) AS people FROM ({SEGMENT_TABLE_SQL}) GROUP BY segment, feed_date
"""

RETAINED_SEGMENTS_SQL = f"SELECT * FROM ({SEGMENT_TABLE_SQL}) WHERE feed_date >= DATE '2024-03-24'"

REPAIRED_SEGMENTS_SQL = f"SELECT * FROM ({SEGMENT_TABLE_SQL}) WHERE feed_date IN (DATE '2024-03-10', DATE '2024-03-11')"

PERSON_TOPIC_PROFILE_SQL = f"""
SELECT up_id, list_sort(list(DISTINCT segment)) AS segments, CAST(COUNT(DISTINCT segment) AS INTEGER) AS segment_count,
       MIN(feed_date) AS first_date, MAX(feed_date) AS last_date
FROM ({SEGMENT_TABLE_SQL}) GROUP BY up_id
"""

_LATEST_PEOPLE_SQL = """
SELECT * FROM people QUALIFY row_number() OVER (PARTITION BY up_id ORDER BY last_updated DESC) = 1
"""

LATEST_PROFILE_SQL = f"""
SELECT l.up_id, first_name, last_name, personal_emails, sha256_personal_email, mobile_phone, personal_state,
       l.last_updated, v.versions
FROM ({_LATEST_PEOPLE_SQL}) l
JOIN (SELECT up_id, COUNT(DISTINCT last_updated) AS versions FROM people GROUP BY up_id) v USING (up_id)
"""

AUDIENCE_SIZE_SQL = f"""
WITH hits AS (
  SELECT s.segment, s.up_id FROM ({SEGMENT_TABLE_SQL}) s
  JOIN ({_LATEST_PEOPLE_SQL}) p USING (up_id)
  WHERE s.feed_date BETWEEN DATE '2024-03-08' AND DATE '2024-03-14'
    AND s.segment IN ('Insurance / Auto Shoppers', 'Travel / Planners', 'Pets / Renewals')
    AND p.personal_state IN ('CA', 'TX') AND p.age_range = '25-34'),
wanted AS (SELECT * FROM (VALUES ('Insurance / Auto Shoppers'), ('Travel / Planners'), ('Pets / Renewals')) t(segment))
SELECT w.segment, COUNT(h.up_id) AS matched_rows, COUNT(DISTINCT h.up_id) AS distinct_people
FROM wanted w LEFT JOIN hits h USING (segment) GROUP BY w.segment
"""

AUDIENCE_PAGE_SQL = f"""
WITH aud AS (
  SELECT DISTINCT up_id FROM ({SEGMENT_TABLE_SQL})
  WHERE segment = 'Insurance / Auto Shoppers' AND feed_date BETWEEN DATE '2024-03-08' AND DATE '2024-03-14'),
ranked AS (
  SELECT p.up_id, first_name, last_name, personal_emails, personal_state, age_range,
         row_number() OVER (ORDER BY p.up_id) AS page_position
  FROM aud JOIN ({_LATEST_PEOPLE_SQL}) p USING (up_id))
SELECT * FROM ranked WHERE page_position BETWEEN 1001 AND 1500
"""

EMAIL_MATCH_SQL = f"""
WITH up AS (SELECT DISTINCT lower(trim(email_address_1)) AS email FROM partner_feed WHERE email_address_1 IS NOT NULL),
latest AS ({_LATEST_PEOPLE_SQL}),
toks AS (
  SELECT up_id, lower(trim(UNNEST(string_split(personal_emails, ',')))) AS email, 1 AS is_personal FROM latest
  UNION ALL
  SELECT up_id, lower(trim(UNNEST(string_split(additional_personal_emails, ',')))) AS email, 0 FROM latest)
SELECT up_id, email, CASE WHEN MAX(is_personal) = 1 THEN 'PERSONAL' ELSE 'ADDITIONAL' END AS source
FROM toks JOIN up USING (email) WHERE email <> '' GROUP BY up_id, email
"""

IDENTITY_BRIDGE_SQL = """
SELECT DISTINCT d.ip_address, d.sha256_lc_hem AS sha256, p.up_id
FROM device_keys d JOIN people p ON p.sha256_personal_email = d.sha256_lc_hem
WHERE d.distribution_percentage >= 0.5
"""

_ADDRESS_TOKENS_SQL = """
SELECT ip_address, UNNEST(toks) AS token, generate_subscripts(toks, 1) - 1 AS position
FROM (SELECT DISTINCT ip_address, hem_array,
             list_filter(list_transform(string_split(hem_array, ','), lambda x: trim(x)), lambda x: x <> '') AS toks
      FROM device_keys)
"""

ARRAY_HEAD_JOIN_SQL = f"""
SELECT t.ip_address, p.up_id, CAST(MIN(t.position) AS INTEGER) AS hem_position
FROM ({_ADDRESS_TOKENS_SQL}) t JOIN people p ON p.sha256_personal_email = t.token
WHERE t.position < 4 GROUP BY t.ip_address, p.up_id
"""

LIST_MEMBERSHIP_JOIN_SQL = f"""
SELECT l.ip_address, l.up_id, c.hem_count
FROM (SELECT DISTINCT t.ip_address, p.up_id FROM ({_ADDRESS_TOKENS_SQL}) t
      JOIN people p ON p.sha256_personal_email = t.token) l
JOIN (SELECT ip_address, MAX(hem_count) AS hem_count FROM device_keys GROUP BY ip_address) c USING (ip_address)
"""

VISIT_RESOLUTION_SQL = """
WITH cookies AS (
  SELECT DISTINCT q.up_id, p.partner_uid
  FROM partner_feed p JOIN people q
    ON lower(trim(p.email_address_1)) = lower(trim(split_part(q.personal_emails, ',', 1)))
    OR p.sha256 = q.sha256_personal_email)
SELECT DISTINCT c.up_id, c.partner_uid, v.url, v.created_at AS visit_created_at, v.path
FROM cookies c JOIN pixel_visits v ON v.cookie_sync_id = c.partner_uid
"""

_COOKIE_PERSONS_SQL = """
SELECT DISTINCT q.up_id, p.partner_uid FROM partner_feed p JOIN people q
ON lower(trim(p.email_address_1)) = lower(trim(split_part(q.personal_emails, ',', 1))) OR p.sha256 = q.sha256_personal_email
"""

# visit times: local time less the offset, as in 'Thu Mar 21 2024 01:07:24 GMT-0700 (...)'
VISITORS_SQL = f"""
WITH v AS (
  SELECT pixel_id, cookie_sync_id, url, replace(created_at, '"', '') AS c FROM pixel_visits),
t AS (
  SELECT *, strptime(substr(c, 5, 20), '%b %d %Y %H:%M:%S')
            - CAST(substr(c, 29, 1) || '1' AS INT) * (60 * CAST(substr(c, 30, 2) AS INT) + CAST(substr(c, 32, 2) AS INT)) * INTERVAL 1 MINUTE AS seen
  FROM v WHERE regexp_matches(c, 'GMT[+-]')),
s AS (
  SELECT pixel_id, up_id, min(seen) AS first_visit, max(seen) AS last_visit, max({{'seen': seen, 'url': url}}).url AS last_url
  FROM t JOIN ({_COOKIE_PERSONS_SQL}) k ON t.cookie_sync_id = k.partner_uid GROUP BY ALL)
SELECT s.*, first_name, last_name, business_email, personal_state FROM s JOIN ({_LATEST_PEOPLE_SQL}) USING (up_id)
"""

ADDRESS_PERSONS_SQL = f"""
WITH v AS (SELECT ip_address, COUNT(*) AS visits FROM (SELECT DISTINCT * FROM pixel_visits) GROUP BY 1),
best AS (
  SELECT d.ip_address, p.up_id, d.distribution_percentage AS share
  FROM device_keys d JOIN people p ON p.sha256_personal_email = d.sha256_lc_hem
  QUALIFY row_number() OVER (PARTITION BY d.ip_address ORDER BY share DESC NULLS LAST, p.up_id) = 1)
SELECT v.ip_address, visits, up_id, share, first_name, last_name, business_email, personal_state
FROM v LEFT JOIN best USING (ip_address) LEFT JOIN ({_LATEST_PEOPLE_SQL}) USING (up_id)
"""

STANDARD_CONTACTS_SQL = f"""
SELECT up_id, nullif(trim(first_name, E' \\t\\r\\n'), '') AS first_name, nullif(trim(last_name, E' \\t\\r\\n'), '') AS last_name,
       list_sort(list_distinct(list_filter(list_transform(
         string_split(concat_ws(',', personal_emails, additional_personal_emails, business_email), ','),
         lambda x: lower(trim(x, E' \\t\\r\\n'))), lambda x: x <> ''))) AS emails,
       nullif(regexp_extract(regexp_replace(mobile_phone, '[^0-9]', '', 'g'), '^1?([0-9]{{10}})$', 1), '') AS phone,
       CASE WHEN regexp_full_match(z, '[0-9]{{5}}(-[0-9]{{4}})?') THEN substr(z, 1, 5) WHEN regexp_full_match(z, '[0-9]{{4}}') THEN '0' || z END AS zip5,
       CASE WHEN regexp_full_match(z, '[0-9]{{5}}-[0-9]{{4}}') THEN substr(z, 7) END AS zip4
FROM (SELECT *, trim(personal_zip, E' \\t\\r\\n') AS z FROM ({_LATEST_PEOPLE_SQL}))
"""
