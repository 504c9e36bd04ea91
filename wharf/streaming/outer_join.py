"""A full outer join kept current while both of its sides change.

Both sides and the joined table are stored in parts by the join key. A refresh joins again just the keys that its batch
touches: a row gets its missing side when the first match comes, and loses it when the last one goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.plans.contacts import STATE_SCHEMA, upsert_merge
from wharf.sources.parts import PartTable

ORDER_SCHEMA = "customer_id bigint, o_orderkey bigint, o_orderstatus string, o_orderpriority string"
JOINED_SCHEMA = f"{ORDER_SCHEMA}, has_contact boolean, first_name string, last_name string, email string"


def of_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows with (``left_semi``) or without (``left_anti``) one of the customer ids, NULL equal to NULL."""
    return rows.join(keys.select(F.col("customer_id").alias("key")), F.col("customer_id").eqNullSafe(F.col("key")), how)


def join_contacts(orders: DataFrame, contacts: DataFrame) -> DataFrame:
    """All orders with their customer's contact, and all contacts without orders."""
    present = contacts.filter(~F.col("is_deleted")).select("customer_id", F.lit(True).alias("has_contact"), "first_name", "last_name", "email")
    return orders.join(present, "customer_id", "full").select(
        *orders.columns, F.coalesce("has_contact", F.lit(False)).alias("has_contact"), "first_name", "last_name", "email")


class OrdersWithContacts:
    """Orders, which only arrive, joined with contacts, which change and go."""

    def __init__(self, spark: SparkSession, root: str, parts: int = 32):
        self.orders = PartTable(spark, f"{root}/orders", ORDER_SCHEMA, "customer_id", parts)
        self.contacts = PartTable(spark, f"{root}/contacts", STATE_SCHEMA, "customer_id", parts)
        self.joined = PartTable(spark, f"{root}/joined", JOINED_SCHEMA, "customer_id", parts)

    def refresh(self, version: int, orders: DataFrame | None = None, changes: DataFrame | None = None) -> int:
        """Take in new orders and contact changes; returns how many parts of the joined table were rewritten.

        A refresh that failed is repeated under its version.
        """
        keys = []
        if orders is not None:
            new = orders.withColumnRenamed("o_custkey", "customer_id")
            self.orders.append(new, version)
            keys.append(new.select("customer_id"))
        if changes is not None:
            self.contacts.merge(changes, upsert_merge, version)
            keys.append(changes.select("customer_id"))
        touched = keys[0].unionByName(keys[-1]).distinct()

        def join_again(rows: DataFrame, keys: DataFrame) -> DataFrame:
            parts = self.joined.parts_of(keys)
            sides = [of_keys(side.read(parts, version + 1), keys, "left_semi") for side in (self.orders, self.contacts)]
            return of_keys(rows, keys, "left_anti").unionByName(join_contacts(*sides))

        return self.joined.merge(touched, join_again, version)

    def table(self) -> DataFrame:
        return self.joined.read()


ORDERS_WITH_CONTACTS_SQL = """
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM contact_updates)
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY update_time DESC, change_id DESC) = 1)
SELECT COALESCE(o.o_custkey, p.customer_id) AS customer_id, o_orderkey, o_orderstatus, o_orderpriority,
       p.customer_id IS NOT NULL AS has_contact, first_name, last_name, email
FROM orders o FULL OUTER JOIN (SELECT * FROM c WHERE op <> 'DELETE') p ON o.o_custkey = p.customer_id
"""
