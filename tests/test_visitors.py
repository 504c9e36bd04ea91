"""Visitor tables take batches of visits in any order, also twice; the rows are made up for the test."""

from tests.helpers import rows
from wharf.plans.audience import CONTACT_COLUMNS, merge_visitors, write_visitors

STAMP = "Thu Mar {:02d} 2024 01:07:24 GMT-0700 (Mountain Standard Time)"


def test_batches_in_any_order_give_the_same_tables(spark, scratch):
    visits = [("p1", "c1", f"u{d}", STAMP.format(d)) for d in (5, 9, 7)] + [("p2", "c2", "u", STAMP.format(3)), ("p2", "none", "u", STAMP.format(4))]
    schema = "pixel_id string, cookie_sync_id string, url string, created_at string"
    partner = spark.createDataFrame([("c1", "a@x.example", None), ("c2", None, "h2"), ("c2", None, "h2")], "partner_uid string, email_address_1 string, sha256 string")
    contact = ", ".join(f"{c} string" for c in CONTACT_COLUMNS)
    people = spark.createDataFrame([("a", "a@x.example", "h1", None, *["x"] * len(CONTACT_COLUMNS)), ("b", "b@x.example", "h2", None, *["y"] * len(CONTACT_COLUMNS))],
                                   f"up_id string, personal_emails string, sha256_personal_email string, last_updated timestamp_ntz, {contact}")
    whole = rows(merge_visitors(None, spark.createDataFrame(visits, schema), partner, people))
    assert [r[:2] for r in whole] == [("p1", "a"), ("p2", "b")]
    table = None
    for k, batch in enumerate((visits[2:], visits[:1], visits[1:4], visits[:1])):
        table = write_visitors(merge_visitors(table, spark.createDataFrame(batch, schema), partner, people), f"{scratch}/{k}")
    assert rows(table) == whole
