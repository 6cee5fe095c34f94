"""Account clusters equal a union-find over the same account-device links."""

from __future__ import annotations

from shopstream.operators import graph as G
from shopstream.plans import engagement


def _union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for uid, mid in links:
        a, b = find(("u", uid)), find(("m", mid))
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for uid, mid in links:
        members.setdefault(find(("u", uid)), (set(), set()))
        members[find(("u", uid))][0].add(uid)
        members[find(("u", uid))][1].add(mid)
    out = {}
    for accounts, devices in members.values():
        for uid in accounts:
            out[uid] = (min(accounts), len(accounts), len(devices))
    return out


def test_small_rings(spark):
    # A chain a-d1-b-d2-c, a ring sharing d3, and a loner; ids are made up for the test.
    links = [("a", "d1"), ("b", "d1"), ("b", "d2"), ("c", "d2"), ("x", "d3"), ("y", "d3"),
             ("z", "d3"), ("y", "d4"), ("solo", "d9")]
    df = spark.createDataFrame(links, "uid string, mid string")
    got = {r.uid: (r.cluster_id, r.accounts, r.devices) for r in G.account_clusters(df).collect()}
    assert got == _union_find(links)
    assert got["c"] == ("a", 3, 2) and got["solo"] == ("solo", 1, 1)


def test_clusters_equal_union_find(spark, sf001):
    result = engagement.account_device_clusters(spark, sf001)
    got = {r.uid: (r.cluster_id, r.accounts, r.devices) for r in result.collect()}
    from shopstream.operators import actions as A
    from shopstream.operators import launches as L
    from shopstream.sources.tables import read_table
    links = G.account_device_links(L.accepted_launches(read_table(spark, sf001, "launch_topic")),
                                   A.accepted_actions(read_table(spark, sf001, "action_topic")))
    expected = _union_find([(r.uid, r.mid) for r in links.collect()])
    assert got == expected
