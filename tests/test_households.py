"""Households are the connected components of shared phone keys and messenger ids."""

import os

import duckdb

from helpers import tables
from tagloom.plans.households import shared_phone_households
from tagloom.sources.tables import Tables


def union_find(n_ids, links):
    parent = {i: i for i in n_ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for person, link in links:
        groups.setdefault(link, []).append(person)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {i: find(i) for i in n_ids}
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    return {i: (min(j for j in n_ids if comp[j] == comp[i]), size[comp[i]]) for i in n_ids}


def test_chain_of_links_is_one_household(spark):
    # 1-2 share a phone key, 2-3 a messenger id, 3-4 a phone key; 5 is alone; 6 has an empty messenger id.
    t = tables(spark,
               people=[{"person_id": i, "pii_token": f"t{i}", "messenger_id": m}
                       for i, m in [(1, None), (2, "L1"), (3, "L1"), (4, None), (5, "L9"), (6, ""), (7, "")]],
               phones=[{"pii_token": "t1", "phone_key": "A"}, {"pii_token": "t2", "phone_key": "A"},
                       {"pii_token": "t3", "phone_key": "B"}, {"pii_token": "t4", "phone_key": "B"},
                       {"pii_token": "t5", "phone_key": None}])
    got = {r["person_id"]: (r["household_id"], r["size"]) for r in shared_phone_households(t).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 1), 7: (7, 1)}


def test_a_thousand_people_in_one_chain(spark):
    # Neighbours share a phone key or a messenger id by turns.
    n = 1000
    t = tables(spark, people=[{"person_id": i, "pii_token": f"t{i}", "messenger_id": f"L{(i + 1) // 2}"} for i in range(n)],
               phones=[{"pii_token": f"t{i}", "phone_key": f"K{i // 2}"} for i in range(n)])
    assert {tuple(r)[1:] for r in shared_phone_households(t).collect()} == {(0, n)}


def test_matches_union_find_on_generated_tables(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    con = duckdb.connect()
    ids = [r[0] for r in con.execute(f"select person_id from '{folder}/people.parquet'").fetchall()]
    links = con.execute(f"""
        select p.person_id, 'k:' || ph.phone_key from '{folder}/people.parquet' p
        join '{folder}/phones.parquet' ph on ph.pii_token = p.pii_token where ph.phone_key is not null
        union all
        select person_id, 'm:' || messenger_id from '{folder}/people.parquet'
        where messenger_id is not null and messenger_id <> ''""").fetchall()
    want = union_find(set(ids), links)
    got = {r["person_id"]: (r["household_id"], r["size"])
           for r in shared_phone_households(Tables(spark, folder)).collect()}
    assert got == want
