"""Customer identity resolution and unique email key generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillroll.analytics import measures
from tillroll.functions.columns import alias_columns
from tillroll.functions.money import cents_to_amount
from tillroll.operators.combine import join_summary, union_by_name
from tillroll.operators.components import find_component_roots
from tillroll.operators.suffixes import SUFFIXED_NAME, assign_unique_suffixes
from tillroll.sources.shop import Shop, ShopSource, open_shop


def linked_customer_accounts(
    spark: SparkSession, source: ShopSource, max_holders: int = 20
) -> DataFrame:
    """Group accounts that share an email or phone number, directly or transitively, and total their spend.

    Emails are trimmed and lowercased, and phone numbers are normalized to digits. A value shared by more than
    ``max_holders`` accounts is treated as a placeholder and ignored. ``person_id`` is the smallest
    customer id in each group.
    """
    shop = open_shop(spark, source)
    roots = find_component_roots(_shared_contact_edges(shop, max_holders)).toDF(
        "customer_id", "root"
    )
    accounts = (
        shop.customers()
        .join(roots, "customer_id", "left")
        .selectExpr("customer_id", "coalesce(root, customer_id) AS person_id")
    )
    person_totals = (
        accounts.join(measures.customer_spend(shop), "customer_id", "left")
        .groupBy("person_id")
        .agg(
            *alias_columns(
                account_count="count(*)",
                person_spend=cents_to_amount("zeroifnull(sum(revenue_cents))"),
            )
        )
    )
    return join_summary(accounts, person_totals, ["person_id"]).select(
        *accounts.columns, "account_count", "person_spend"
    )


def _shared_contact_edges(shop: Shop, max_holders: int) -> DataFrame:
    """Return an edge from each account with a shared email or phone number to the smallest customer id using it."""
    contacts = (
        shop.customers("email", "phone")
        .selectExpr(
            "customer_id",
            "posexplode(array(lower(trim(email)), regexp_replace(phone, '[^0-9]', ''))) AS (kind, contact)",
        )
        .filter("contact <> ''")
    )
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(*alias_columns(holders="count(*)", first_holder="min(customer_id)"))
        .filter(col("holders").between(2, max_holders))
    )
    return join_summary(contacts, shared_contacts, ["kind", "contact"]).select(
        "customer_id", "first_holder"
    )


def unique_email_key(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Generate a lowercase first.last@domain key per customer, suffixing the name with 1, 2, ... on collision.

    Keys are assigned in customer id order, so new customers never change an existing key. Keys are unique even
    if a name ends in a digit. Customers missing a first name, last name or email domain get nulls.
    """
    customers = open_shop(spark, source).customers("first_name", "last_name", "email")
    has_required_fields = expr(
        "first_name IS NOT NULL AND last_name IS NOT NULL AND contains(email, '@') IS TRUE"
    )
    base_names = customers.filter(has_required_fields).selectExpr(
        "customer_id AS id",
        "lower(concat(first_name, '.', last_name)) AS name",
        "lower(substring_index(email, '@', -1)) AS space",
    )
    email_keys = assign_unique_suffixes(base_names).selectExpr(
        "id AS customer_id",
        "suffix AS suffix_no",
        f"concat({SUFFIXED_NAME}, '@', space) AS email_key",
    )
    return union_by_name(
        [email_keys, customers.filter(~has_required_fields).select("customer_id")]
    )
