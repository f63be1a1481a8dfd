"""Erases people who asked for it from all personal tables and the tag store.

An identifier (a phone key, an account id) may belong to several people. Rows
that carry it are erased only if nobody who stays has it too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.operators.reuse import Reuse
from tagloom.sinks.published import publish
from tagloom.sinks.tag_store import TagStore
from tagloom.sources.tables import Tables


def _digits(phone: str) -> Column:
    return F.regexp_replace(F.regexp_replace(phone, "[^0-9]", ""), "^0+", "")


def erased_only(*holders: tuple[DataFrame, str | Column]) -> DataFrame:
    """(id, only_erased) for each identifier: whether all rows that hold it are erased.

    Each holder is a table with a column ``erased`` and the identifier in it.
    Null and empty identifiers belong to nobody.
    """
    held = reduce(DataFrame.unionByName, [rows.select((F.col(c) if isinstance(c, str) else c).alias("id"), "erased")
                                          for rows, c in holders])
    return held.where("id != ''").groupBy("id").agg(F.bool_and("erased").alias("only_erased"))


def _marked(rows: DataFrame, *by: tuple[str | Column, DataFrame]) -> DataFrame:
    """``rows`` with ``erased``: an erased identifier occurs in them, and none of somebody who stays."""
    found = []
    for i, (column, ids) in enumerate(by):
        rows = (rows.withColumn(f"_id{i}", F.col(column) if isinstance(column, str) else column)
                .join(ids.select(F.col("id").alias(f"_id{i}"), F.col("only_erased").alias(f"_only{i}")), f"_id{i}", "left")
                .drop(f"_id{i}"))
        found.append(F.col(f"_only{i}"))
    # The least of true and false is false. Unknown identifiers are null, which doesn't count.
    return rows.withColumn("erased", F.coalesce(reduce(F.least, found), F.lit(False))).drop(*[f"_only{i}" for i in range(len(by))])


def erase_people(t: Tables, requests: DataFrame, prefix: str, location: str, store: TagStore | None = None) -> DataFrame:
    """Writes the cleaned tables and returns (table_name, rows_before, removed, emptied).

    ``requests`` has the person_id of everyone to erase, repeats allowed. Each
    cleaned table is published as catalog table ``prefix`` + its name, with its
    files under ``location``; the tables read stay as they are, so a run that
    stopped can simply be repeated. Vehicles keep their rows and lose the phone
    key. With ``store``, the erased people's tags go as well.

    Identifiers are reduced to one row each before they meet the facts, so a
    phone with a third of all contacts is one row on one side of a join.
    """
    with Reuse(keep=False) as reuse:  # so no copy of personal data stays behind
        gone = requests.select("person_id").distinct().withColumn("_gone", F.lit(True))
        people = reuse(t.people.join(gone, "person_id", "left")
                       .withColumn("erased", F.coalesce("_gone", F.lit(False))).drop("_gone"))
        phones = reuse(_marked(t.phones, ("pii_token", erased_only((people, "pii_token")))))
        # A person's phone is that of their token, so a key counts as kept if any person who stays leads to it.
        owned = t.phones.join(people.select("pii_token", "erased"), "pii_token")
        keys = reuse(erased_only((owned, "phone_key")))
        numbers = erased_only((owned, _digits("phone")))
        accounts = reuse(_marked(t.web_accounts, ("phone_key", keys),
                                 ("messenger_id", erased_only((people, "messenger_id")))))
        visitors = reuse(_marked(t.visitor_keys, ("phone_key", keys)))
        marked = {
            "people": people, "phones": phones, "web_accounts": accounts, "visitor_keys": visitors,
            "crm_contacts": _marked(t.crm_contacts, ("phone_key", keys)),
            "preorder_sheets": _marked(t.preorder_sheets, (_digits("phone"), numbers)),
            "collectibles": _marked(t.collectibles, ("uuid", erased_only((accounts, "uuid")))),
            "page_views": _marked(t.page_views, ("visitor_id", erased_only((visitors, "visitor_id")))),
            "messenger_tags": _marked(t.messenger_tags, (
                "messenger_id", erased_only((people, "messenger_id"), (accounts, "messenger_id")))),
        }
        cleaned = {name: rows.where(~F.col("erased")).select(*t.read(name).columns) for name, rows in marked.items()}
        vehicles = _marked(t.vehicles, ("phone_key", keys))
        key = F.when(~F.col("erased"), F.col("phone_key"))
        cleaned["vehicles"] = vehicles.withColumn("phone_key", key).select(*t.vehicles.columns)

        report = []
        for name, rows in cleaned.items():
            after, counted = publish(rows, f"{prefix}{name}", f"{location}/{name}"), [F.count(F.lit(1))]
            if name == "vehicles":
                counted.append(F.count("phone_key"))
            old, new = t.read(name).agg(*counted).first(), after.agg(*counted).first()
            report.append((name, old[0], old[0] - new[0], old[1] - new[1] if name == "vehicles" else 0))
        if store is not None:
            store.merge_people(store.read().limit(0), gone)
        return t.spark.createDataFrame(report, "table_name string, rows_before long, removed long, emptied long")
