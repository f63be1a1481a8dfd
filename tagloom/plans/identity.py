"""Identity: person -> PII token -> phone key (ciphertext) and plain phone -> web accounts.

Every tag family starts here. Facts are keyed by phone key (directly, or
through a vehicle's plate); tags are computed per key and then attached to
every person holding that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.sources.tables import Tables


def person_keys(t: Tables) -> DataFrame:
    """One row per person: person_id, pii_token, phone_key, phone (null without a phones row)."""
    def build():
        phones = t.phones.select("pii_token", "phone_key", "phone")
        return (t.people.select("person_id", "pii_token").join(phones, "pii_token", "left")
                .select("person_id", "pii_token", "phone_key", "phone"))
    return t.derived("person_keys", build, common=True)


def owners(t: Tables) -> DataFrame:
    """(phone_key, person_id) for every person with a non-null phone key."""
    return t.derived("owners", lambda: person_keys(t).where(F.col("phone_key").isNotNull())
                     .select("phone_key", "person_id"), common=True)


def phone_holders(t: Tables) -> DataFrame:
    """(phone, person_id) for every person with a non-null plain phone."""
    return person_keys(t).where(F.col("phone").isNotNull()).select("phone", "person_id")


def identity_resolution(t: Tables) -> DataFrame:
    """Every person with their phone key, plain phone and each web account of that key.

    A person whose key matches k accounts gets k rows; with none (or a null
    key) one row with null member_id and uuid. Values are copied unchanged.
    """
    accounts = t.web_accounts.where(F.col("phone_key").isNotNull()).select("phone_key", "member_id", "uuid")
    return (person_keys(t).join(accounts, "phone_key", "left")
            .select("person_id", "pii_token", "phone_key", "phone", "member_id", "uuid"))


def person_accounts(t: Tables) -> DataFrame:
    """(person_id, member_id): one row per web account of the person's key, or one null row."""
    return t.derived("person_accounts", lambda: identity_resolution(t).select("person_id", "member_id"), common=True)
