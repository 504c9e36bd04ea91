"""Protected views of patient records: masks, date shifting and row policies by role."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.hashing import uniform_from_key
from wharf.operators.masking import (RowPolicy, apply_masks, code_list_mask, constant_mask, effective_tags, full_mask,
                                     nearest_tags, null_mask, prefix_mask, scoped_delete, scoped_update, tag_masks)
from wharf.operators.relational import literal_table
from wharf.sources.tables import read_table
from wharf.sources.workspace import new_area, write_and_read

# Diagnosis codes treated as sensitive (mental health and similar), as listed by the masking rules.
SENSITIVE_CODES = ("F20.9", "F32.9", "F41.1", "F10.20")
SHIFT_CODES = ("F20.9", "F32.9", "F41.1", "F10.20", "B20")

# Diagnosis code classes for entitlement mapping.
CODE_CLASSES = {
    "green": ("E11.9", "I10", "J45.909", "Z00.00", "M54.5", "K21.9", "N39.0", "R51", "J06.9", "G43.909",
              "E66.9", "C50.911"),
    "orange": ("O80", "Z34.90", "B20", "A53.9"),
    "red": ("F20.9", "F32.9", "F41.1", "F10.20"),
}
ENTITLEMENTS = {"CLAIMS": ("green",), "ETL_DEV": ("green", "orange")}

def regional_policy() -> RowPolicy:
    """REGIONAL_ANALYST sees CA and TX rows outside place of service 81; ADMIN sees all."""
    return RowPolicy(
        predicates={"REGIONAL_ANALYST": F.col("state").isin("CA", "TX") & (F.col("pos") != 81)},
        exempt_roles=("ADMIN",),
    )


def patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "patients")


def role_mask(df: DataFrame, role: str) -> DataFrame:
    masks = {"patient_name": full_mask, "adr_line_1": prefix_mask(2), "adr_line_2": full_mask}
    return apply_masks(df, masks, role, exempt_roles=("ANALYST_FULL", "ACCOUNTADMIN"))


def run_patient_role_mask(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the masked copy for the role; the role reads that copy, never the source."""
    cols = ["patient_id", "patient_name", "adr_line_1", "adr_line_2", "city", "state", "diagnosis"]
    masked = role_mask(patients(spark, tables_dir).select(*cols), "ANALYST")
    return write_and_read(masked, out_path or new_area(spark, "patients_analyst"))


def diagnosis_mask(df: DataFrame, role: str) -> DataFrame:
    if role not in ("ANALYST", "CONTRACTOR"):
        return df
    rules = [(("F20.9", "B20", "A53.9"), null_mask),
             (("F32.9", "F41.1", "F10.20"), prefix_mask(3)),
             (("O80", "Z34.90"), lambda c: F.lit("00"))]
    return df.withColumns({
        "diagnosis": code_list_mask(F.col("diagnosis"), rules),
        "state": F.when(F.col("state").isin("UT", "CT"), F.lit(None).cast("string")).otherwise(F.col("state")),
        "zip": F.when(F.col("zip") < 1000, F.lit(None).cast("bigint")).otherwise(F.col("zip")),
    })


def run_diagnosis_code_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnosis_mask(patients(spark, tables_dir).select("patient_id", "diagnosis", "state", "zip"), "ANALYST")


def conditional_mask(df: DataFrame, role: str) -> DataFrame:
    """Mask a column according to another; applied before any filter of the role's own."""
    if role != "ANALYST":
        return df
    sensitive = F.coalesce(F.col("diagnosis").isin(*SENSITIVE_CODES), F.lit(False))
    hide_zip = F.coalesce(F.col("state").isin("UT", "CT"), F.lit(False))
    return df.withColumns({
        "patient_name": F.when(sensitive, F.substring("patient_name", 1, 2)).otherwise(F.col("patient_name")),
        "zip": F.when(hide_zip, F.lit(None).cast("bigint")).otherwise(F.col("zip")),
    })


def run_patient_conditional_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["patient_id", "patient_name", "diagnosis", "state", "zip"]
    return conditional_mask(patients(spark, tables_dir).select(*cols), "ANALYST")


def date_shift(df: DataFrame, role: str, salt: str, date_cols=("dob", "service_start_date", "service_end_date")) -> DataFrame:
    """Move all dates of a sensitive patient forward by one salted, per-patient 5 to 14 days."""
    sensitive = F.coalesce(F.col("diagnosis").isin(*SHIFT_CODES), F.lit(False)) & F.lit(role == "ANALYST")
    days = (F.lit(5) + F.floor(uniform_from_key(salt, F.col("patient_id")) * 10)).cast("int")
    shifted = {c: F.when(sensitive, F.date_add(F.col(c), days)).otherwise(F.col(c)) for c in date_cols}
    return df.withColumns(shifted).withColumn("is_shifted", sensitive)


def run_patient_date_shift(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Shifted dates as an analyst sees them. Without a secret ``salt`` a random one holds for this run alone."""
    df = patients(spark, tables_dir).select("patient_id", "diagnosis", "dob", "service_start_date", "service_end_date")
    return date_shift(df, "ANALYST", salt or secrets.token_hex(32)).select("patient_id", "is_shifted", "dob", "service_start_date", "service_end_date")


def run_patient_row_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = patients(spark, tables_dir).select("patient_id", "state", "pos", "provider_name")
    return regional_policy().apply(df, "REGIONAL_ANALYST")


def entitlement_filter(df: DataFrame, role: str) -> DataFrame:
    """Rows whose diagnosis is in a class the role holds, through two small mapping tables."""
    spark = df.sparkSession
    codes = literal_table(spark, [(cls, code) for cls, cs in CODE_CLASSES.items() for code in cs],
                          "code_class string, diagnosis string")
    grants = literal_table(spark, [(r, cls) for r, cls_list in ENTITLEMENTS.items() for cls in cls_list],
                           "role string, code_class string")
    visible = F.broadcast(codes.join(grants.where(F.col("role") == role), "code_class").select("diagnosis", "code_class"))
    return df.join(visible, "diagnosis")


def run_patient_entitlement_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entitlement_filter(patients(spark, tables_dir).select("patient_id", "diagnosis"), "ETL_DEV").select(
        "patient_id", "diagnosis", "code_class")


def run_policy_scoped_delete(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Delete reversed service dates as REGIONAL_ANALYST; write the new state and a deleted-row count."""
    cols = ["patient_id", "state", "pos", "service_start_date", "service_end_date"]
    df = patients(spark, tables_dir).select(*cols)
    cond = F.col("service_end_date") < F.col("service_start_date")
    remaining, hit = scoped_delete(df, regional_policy(), "REGIONAL_ANALYST", cond)
    path = out_path or new_area(spark, "patients_after_delete")
    out = write_and_read(remaining, path)
    df.agg(F.count_if(hit).alias("rows_deleted")).write.mode("overwrite").parquet(path + "_report")
    return out


def run_policy_scoped_update(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Swap reversed service dates as REGIONAL_ANALYST; write the new state and an updated-row count."""
    cols = ["patient_id", "state", "pos", "service_start_date", "service_end_date"]
    df = patients(spark, tables_dir).select(*cols)
    cond = F.col("service_end_date") < F.col("service_start_date")
    updated = scoped_update(df, regional_policy(), "REGIONAL_ANALYST", cond,
                            {"service_start_date": F.col("service_end_date"),
                             "service_end_date": F.col("service_start_date")}, flag="changed")
    path = out_path or new_area(spark, "patients_after_update")
    out = write_and_read(updated, path)
    out.agg(F.count_if("changed").alias("rows_updated")).write.mode("overwrite").parquet(path + "_report")
    return out


# Tags: the table carries 'internal'; these columns override it.
TABLE_TAG = "internal"
COLUMN_TAGS = {"patient_name": "pii", "adr_line_1": "pii", "adr_line_2": "pii", "dob": "pii", "diagnosis": "phi"}


def pii_text(c):
    return full_mask(c)


def pii_date(c):
    return F.lit(None).cast("date")


def phi_text(c):
    return F.substring(c, 1, 3)


TAG_POLICIES = {("pii", "text"): pii_text, ("pii", "date"): pii_date, ("phi", "text"): phi_text}


def tag_masking(df: DataFrame, role: str) -> tuple[DataFrame, list[tuple[str, str, str, str]]]:
    tags = effective_tags(df.columns, TABLE_TAG, COLUMN_TAGS)
    if role != "ANALYST":
        return df, [(c, "", t or "", "none") for c, t in tags.items()]
    return tag_masks(df, tags, TAG_POLICIES)


def run_tag_based_masking(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    cols = ["patient_id", "patient_name", "dob", "diagnosis", "adr_line_1", "city"]
    masked, report = tag_masking(patients(spark, tables_dir).select(*cols), "ANALYST")
    spark.createDataFrame(report, "column_name string, type_family string, tag string, policy string") \
        .write.mode("overwrite").parquet(report_path or new_area(spark, "tag_report"))
    return masked


# Value patterns for column classification, matched against whole values.
SEMANTIC_PATTERNS = {
    "EMAIL": r"[^@\s,]+@[^@\s,]+\.[^@\s,]+(\s*,\s*[^@\s,]+@[^@\s,]+\.[^@\s,]+)*",
    "PHONE_NUMBER": r"(\+1[-. ]?)?\(?\d{3}\)?[-. ]?\d{3}[-. ]?\d{4}",
    "US_POSTAL_CODE": r"\d{4,5}(-\d{4})?",
    "US_STATE_OR_PROVINCE": r"[A-Z]{2}",
    "GENDER": r"(M|F|U|Male|Female|Unknown)",
    "AGE_RANGE": r"\d{2}-\d{2}|\d{2}\+",
    "HASHED_IDENTIFIER": r"[0-9a-f]{32}|[0-9a-f]{64}",
}
PRIVACY = {"EMAIL": "IDENTIFIER", "PHONE_NUMBER": "IDENTIFIER", "HASHED_IDENTIFIER": "IDENTIFIER",
           "US_POSTAL_CODE": "QUASI_IDENTIFIER", "US_STATE_OR_PROVINCE": "QUASI_IDENTIFIER",
           "GENDER": "QUASI_IDENTIFIER", "AGE_RANGE": "QUASI_IDENTIFIER"}


def classify_columns(df: DataFrame, min_share: float = 0.8, certain: float = 0.95) -> DataFrame:
    """Semantic and privacy category per text column from whole-value pattern match rates.

    One aggregate counts matches of every pattern in every column; the best
    category wins when at least ``min_share`` of non-NULL values match, other
    categories above 0.2 are alternates, and ``is_certain`` marks columns to tag.
    """
    from wharf.functions.text import whole_match

    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    aggs = [F.count(F.col(c)).alias(f"{c}__n") for c in text_cols]
    for c in text_cols:
        for cat, pat in SEMANTIC_PATTERNS.items():
            aggs.append(F.count_if(F.coalesce(whole_match(F.col(c), pat), F.lit(False))).alias(f"{c}__{cat}"))
    wide = df.agg(*aggs)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(cat).alias("category"),
                 F.col(f"{c}__{cat}").alias("matches"), F.col(f"{c}__n").alias("non_null"))
        for c in text_cols for cat in SEMANTIC_PATTERNS]))
    long = wide.select(cells.alias("x")).select("x.*").withColumn(
        "share", F.when(F.col("non_null") > 0, F.col("matches") / F.col("non_null")).otherwise(F.lit(0.0)))
    privacy = F.create_map(*[F.lit(x) for kv in PRIVACY.items() for x in kv])
    best = long.groupBy("column_name").agg(
        F.max_by("category", F.struct("share", "category")).alias("best"), F.max("share").alias("probability"),
        F.sort_array(F.collect_list(F.when(F.col("share") >= 0.2, F.struct((-F.col("share")).alias("s"), "category")))).alias("alts"))
    sem = F.when(F.col("probability") >= min_share, F.col("best"))
    return best.select(
        "column_name", sem.alias("semantic_category"), F.element_at(privacy, sem).alias("privacy_category"),
        F.round("probability", 4).alias("probability"),
        F.filter(F.transform("alts", lambda a: a["category"]), lambda c: c != F.coalesce(sem, F.lit(""))).alias("alternates"),
        (F.col("probability") >= certain).alias("is_certain"))


def run_people_column_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_columns(read_table(spark, tables_dir, "people"))


#: Place of each table, and the tags of a marketing and a clinical database.
TAGGED_TABLES = {"people": ("marketing", "profiles", "people"), "partner_feed": ("marketing", "profiles", "partner_feed"),
                 "contact_updates": ("marketing", "crm", "contact_updates"), "patients": ("clinic", "records", "patients")}
DATABASE_TAGS = {
    ("marketing",): "orange", ("clinic",): "red", ("marketing", "crm"): "red", ("marketing", "profiles", "partner_feed"): "green",
    ("marketing", "profiles", "people", "up_id"): "green", ("marketing", "crm", "contact_updates", "customer_id"): "green",
    ("clinic", "records", "patients", "patient_id"): "green", ("marketing", "profiles", "partner_feed", "email_address_1"): "red"}
PROTECTION_SCHEMA = "table_name string, column_name string, tag string, tag_level string, rows_shown bigint, cells_masked bigint"


def protect_table(table: DataFrame, place: tuple[str, str, str], tags: dict[tuple[str, ...], str], recent: Column | None,
                  path: str) -> list[tuple]:
    """Write the copy of a table that its tags allow to show; returns a report row for each column.

    Red masks every type, orange only text. A table that is red as a whole shows recent rows only.
    """
    found = nearest_tags(place, table.columns, tags)
    whole = nearest_tags(place, [""], tags)[""][0]
    shown = table if whole != "red" or recent is None else table.filter(F.coalesce(recent, F.lit(False)))
    masked = [c for c, t in table.dtypes if found[c][0] == "red" or found[c][0] == "orange" and t == "string"]
    types = dict(table.dtypes)
    shown.withColumns({c: constant_mask(F.col(c), types[c]) for c in masked}).write.mode("overwrite").parquet(path)
    # Masks keep NULLs, so the written copy tells which cells they replaced.
    counts = table.sparkSession.read.parquet(path).agg(F.count("*").alias("rows"), *[F.count(F.col(c)).alias(f"n_{c}") for c in masked]).first()
    return [(place[2], c, *found[c], counts["rows"], counts[f"n_{c}"] if c in masked else 0) for c in table.columns]


def run_tagged_database_protect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protect four tables of two databases; returns which tag applied to each column, and what it masked."""
    area, report = new_area(spark, "protected"), []
    since = F.lit("2024-03-10").cast("timestamp_ntz")
    for name, place in TAGGED_TABLES.items():
        table = read_table(spark, tables_dir, name)
        day = next((c for c in ("update_time", "service_start_date") if c in table.columns), None)
        report += protect_table(table, place, DATABASE_TAGS, F.col(day) >= since if day else None, f"{area}/{name}")
    return spark.createDataFrame(report, PROTECTION_SCHEMA)


# ---------------------------------------------------------------- reference SQL (DuckDB) for checking

ROLE_MASK_SQL = """
SELECT patient_id, CASE WHEN patient_name IS NOT NULL THEN '##-###-##' END AS patient_name,
       substr(adr_line_1, 1, 2) AS adr_line_1, CASE WHEN adr_line_2 IS NOT NULL THEN '##-###-##' END AS adr_line_2,
       city, state, diagnosis
FROM patients
"""

CODE_LIST_MASK_SQL = """
SELECT patient_id,
       CASE WHEN diagnosis IN ('F20.9', 'B20', 'A53.9') THEN NULL
            WHEN diagnosis IN ('F32.9', 'F41.1', 'F10.20') THEN substr(diagnosis, 1, 3)
            WHEN diagnosis IN ('O80', 'Z34.90') THEN '00' ELSE diagnosis END AS diagnosis,
       CASE WHEN state IN ('UT', 'CT') THEN NULL ELSE state END AS state,
       CASE WHEN zip < 1000 THEN NULL ELSE zip END AS zip
FROM patients
"""

CONDITIONAL_MASK_SQL = """
SELECT patient_id,
       CASE WHEN diagnosis IN ('F20.9', 'F32.9', 'F41.1', 'F10.20') THEN substr(patient_name, 1, 2) ELSE patient_name END AS patient_name,
       diagnosis, state, CASE WHEN state IN ('UT', 'CT') THEN NULL ELSE zip END AS zip
FROM patients
"""

ROW_POLICY_SQL = """
SELECT patient_id, state, pos, provider_name FROM patients
WHERE COALESCE(state IN ('CA', 'TX') AND pos <> 81, FALSE)
"""

ENTITLEMENT_SQL = """
SELECT p.patient_id, p.diagnosis, c.code_class
FROM patients p JOIN (VALUES
  ('green', 'E11.9'), ('green', 'I10'), ('green', 'J45.909'), ('green', 'Z00.00'), ('green', 'M54.5'),
  ('green', 'K21.9'), ('green', 'N39.0'), ('green', 'R51'), ('green', 'J06.9'), ('green', 'G43.909'),
  ('green', 'E66.9'), ('green', 'C50.911'), ('orange', 'O80'), ('orange', 'Z34.90'), ('orange', 'B20'),
  ('orange', 'A53.9')) c(code_class, code) ON p.diagnosis = c.code
"""

SCOPED_DELETE_SQL = """
SELECT patient_id, state, pos, service_start_date, service_end_date FROM patients
WHERE NOT COALESCE(state IN ('CA', 'TX') AND pos <> 81 AND service_end_date < service_start_date, FALSE)
"""

SCOPED_UPDATE_SQL = """
SELECT patient_id, state, pos,
       CASE WHEN hit THEN service_end_date ELSE service_start_date END AS service_start_date,
       CASE WHEN hit THEN service_start_date ELSE service_end_date END AS service_end_date,
       hit AS changed
FROM (SELECT *, COALESCE(state IN ('CA', 'TX') AND pos <> 81 AND service_end_date < service_start_date, FALSE) AS hit
      FROM patients)
"""
