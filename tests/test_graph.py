import os

import pytest

from riskloom.operators import graph as G
from riskloom.plans import graph_reports, oracle

from .helpers import assert_frames_match, duck

SCHEMA = "account_id string, device_id string, ip_address string, phone string, email_domain string, is_fraud int"


def _accounts(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_planted_rings_and_chain(spark):
    rows = []
    # Made-up identities for the test: two rings of eight sharing an IP, two devices and a phone.
    for r in range(2):
        for i in range(8):
            rows.append((f"R{r}{i}", f"dev{r}{i % 2}", f"ip{r}", f"ph{r}" if i < 4 else f"p{r}{i}", "x", 1))
    # A chain of ten accounts linked device-to-phone-to-device, needing many hops.
    for i in range(10):
        dev = f"cd{i // 2}" if i % 2 == 0 else f"cd{(i - 1) // 2}"
        ph = f"cp{(i + 1) // 2}"
        rows.append((f"C{i:02d}", dev, f"cip{i}", ph, "x", 0))
    rows.append(("Z1", None, None, None, None, 0))
    acc = _accounts(spark, rows)
    edges = G.shared_attribute_edges(acc)
    comps = {r.account_id: (r.component_id, r.component_size) for r in G.connected_components(acc, edges).collect()}
    assert comps["R07"] == ("R00", 8) and comps["R17"] == ("R10", 8)
    assert comps["C09"] == ("C00", 10)
    assert comps["Z1"] == ("Z1", 1)
    ring = [r for r in edges.collect() if r.src.startswith("R0")]
    assert len(ring) == 28 and sum(r.weight for r in ring) == 46
    feats = {r.account_id: r for r in G.account_features(acc, edges, G.connected_components(acc, edges)).collect()}
    assert feats["R00"].degree == 7 and feats["R00"].weighted_degree == 13
    assert feats["R05"].weighted_degree == 10


def test_holder_limit_keeps_100_drops_101(spark):
    rows = [(f"A{i:03d}", "shared100", None, None, None, 0) for i in range(100)]
    rows += [(f"B{i:03d}", None, "shared101", None, None, 0) for i in range(101)]
    edges = G.shared_attribute_edges(_accounts(spark, rows))
    got = edges.collect()
    assert len(got) == 100 * 99 // 2
    assert all(r.src.startswith("A") for r in got)


def test_values_with_too_many_holders_link_nobody(spark):
    # A hot device held by 150 accounts, a shared phone among 3 of them, a lone IP, and two
    # accounts holding the same phone and IP (weight 2).
    rows = [(f"H{i:03d}", "emu", None, None, None, 0) for i in range(150)]
    rows += [(f"H{i:03d}x", None, "ip-solo" if i == 0 else None, "p1", None, 1) for i in range(3)]
    rows += [("Q1", None, "ip2", "p2", None, 0), ("Q2", None, "ip2", "p2", None, 1)]
    acc = _accounts(spark, rows)
    assert G.linking_holders(acc).where("value = 'emu'").count() == 0
    as_set = lambda df: sorted(map(tuple, df.collect()))
    assert as_set(G.shared_attribute_edges(acc)) == [("H000x", "H001x", 1), ("H000x", "H002x", 1),
                                                     ("H001x", "H002x", 1), ("Q1", "Q2", 2)]
    hubs = as_set(G.hub_edges(acc))
    assert hubs == [("H000x", "H001x"), ("H000x", "H002x"), ("Q1", "Q2")]


def test_no_edges(spark):
    acc = _accounts(spark, [("A", "d1", None, None, None, 1), ("B", "d2", None, None, None, 0)])
    edges = G.shared_attribute_edges(acc)
    comps = G.connected_components(acc, edges).collect()
    assert sorted((r.account_id, r.component_size) for r in comps) == [("A", 1), ("B", 1)]


@pytest.mark.parametrize("name,key", [
    ("shared_attribute_edges", ["src", "dst"]), ("connected_components", ["account_id"]),
    ("account_graph_features", ["account_id"]), ("suspicious_rings", ["n_rings"]),
    ("component_scores", ["component_id"]), ("graph_summary", ["is_fraud"]),
    ("ring_features_leave_one_out", ["account_id"]), ("fraud_ring_job", ["component_id"]),
    ("graph_feature_histogram", ["feature", "is_fraud", "bin"])])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, key, folder):
    path = os.path.join(data_root, folder)
    expected = duck(path, oracle.with_views(name))
    got = getattr(graph_reports, name)(spark, path)
    assert_frames_match(got, expected, key, rel=1e-9)
