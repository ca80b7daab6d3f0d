import datetime as dt
import itertools
import random

import numpy as np

from missive.operators import graph as G

EDGE_SCHEMA = "sender string, recipient string"


def random_edges(seed=3, n_nodes=12, n_edges=30):
    rnd = random.Random(seed)
    nodes = [f"u{i}@x" for i in range(n_nodes)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(n_edges)]
    edges.append(("Hub <U0@X>", "u1@x"))  # display name and case fold to u0@x
    edges.append(("solo@x", "solo@x"))    # mail to oneself only: isolated node
    return edges


def norm(a):
    a = a.strip()
    if "<" in a:
        a = a[a.index("<") + 1:a.index(">")]
    return a.strip().lower()


def adjacency(edges):
    nodes = sorted({norm(x) for e in edges for x in e})
    und = {n: set() for n in nodes}
    for s, r in edges:
        s, r = norm(s), norm(r)
        if s != r:
            und[s].add(r)
            und[r].add(s)
    return nodes, und


def test_components_and_triangles_match_brute_force(spark):
    edges = random_edges()
    df = spark.createDataFrame(edges, EDGE_SCHEMA)
    nodes, und = adjacency(edges)
    comp = {}
    for n in nodes:
        if n in comp:
            continue
        stack, seen = [n], {n}
        while stack:
            x = stack.pop()
            for y in und[x]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        for x in seen:
            comp[x] = (min(seen), len(seen))
    got = {r.address: (r.component, r.size) for r in G.correspondence_components(df).collect()}
    assert got == comp
    tri = {n: 0 for n in nodes}
    for a, b, c in itertools.combinations(nodes, 3):
        if b in und[a] and c in und[a] and c in und[b]:
            for x in (a, b, c):
                tri[x] += 1
    got = {r.address: (r.degree, r.n_triangles) for r in G.triangle_counts(df).collect()}
    assert got == {n: (len(und[n]), tri[n]) for n in nodes}
    brokers = {r.address: r.n_bridged_pairs for r in G.broker_addresses(G.triangle_counts(df)).collect()}
    assert brokers == {n: len(und[n]) * (len(und[n]) - 1) // 2 - tri[n] for n in nodes if len(und[n]) >= 2}


def test_pagerank_matches_dense_power_iteration(spark):
    edges = random_edges(seed=5)
    df = spark.createDataFrame(edges, EDGE_SCHEMA)
    nodes, _ = adjacency(edges)
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for s, r in edges:
        if norm(s) != norm(r):
            w[idx[norm(s)], idx[norm(r)]] += 1
    n = len(nodes)
    x = np.full(n, 1.0 / n)
    for _ in range(1000):
        out = w.sum(axis=1)
        dangling = x[out == 0].sum()
        share = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        new = 0.15 / n + 0.85 * (share.T @ x + dangling / n)
        if np.abs(new - x).max() <= 1e-12:
            x = new
            break
        x = new
    got = {r.address: r.rank for r in G.address_pagerank(df).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node, i in idx.items():
        assert abs(got[node] - x[i]) < 1e-8


def pagerank_fixed_point(nodes, links, damping):
    """Exact PageRank by solving the linear system, dangling rank spread evenly."""
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, x in links:
        w[idx[s], idx[d]] += x
    out = w.sum(axis=1)
    m = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    m[out == 0] = 1.0 / n
    x = np.linalg.solve(np.eye(n) - damping * m.T, np.full(n, (1 - damping) / n))
    return {v: x[i] / x.sum() for v, i in idx.items()}


def test_pagerank_extrapolation_keeps_the_fixed_point(spark):
    # A two-way loop, a closed four-way loop (whose error parts grow under
    # extrapolation, so it must be undone) and a three-way loop leaking to a
    # dangling node; c and e never send.
    links = [("a", "b", 2), ("b", "a", 1), ("w", "x", 1), ("x", "y", 1), ("y", "z", 1), ("z", "w", 1),
             ("p", "q", 1), ("q", "r", 1), ("r", "p", 1), ("r", "c", 3), ("d", "a", 1), ("d", "p", 1),
             ("d", "w", 1), ("d", "e", 1)]
    nodes = sorted({v for s, d, _ in links for v in (s, d)})
    link_df = spark.createDataFrame(links, "src string, dst string, weight long")
    node_df = spark.createDataFrame([(v,) for v in nodes], "node string")
    want = pagerank_fixed_point(nodes, links, 0.6)
    got = {r.node: r.rank for r in G.pagerank(node_df, link_df, damping=0.6, tol=1e-12,
                                                extrapolate_every=2).collect()}
    assert got.keys() == want.keys()
    assert abs(sum(got.values()) - 1.0) < 1e-12
    for v in want:
        assert abs(got[v] - want[v]) < 1e-11


def test_components_on_long_chains(spark):
    # Two shuffled chains (40 and 25 nodes), a star and a lone node: every
    # node must end with the smallest node of its own group.
    rnd = random.Random(7)
    chain_a = [f"a{i:03d}" for i in range(40)]
    chain_b = [f"b{i:03d}" for i in range(25)]
    rnd.shuffle(chain_a)
    rnd.shuffle(chain_b)
    links = list(zip(chain_a, chain_a[1:])) + list(zip(chain_b, chain_b[1:]))
    links += [("s0", f"s{i}") for i in range(1, 6)]
    groups = [chain_a, chain_b, [f"s{i}" for i in range(6)], ["lone"]]
    nodes = [v for g in groups for v in g]
    link_df = spark.createDataFrame([(min(x, y), max(x, y)) for x, y in links], "a string, b string")
    node_df = spark.createDataFrame([(v,) for v in nodes], "node string")
    got = {r.node: (r.component, r.size) for r in G.connected_components(node_df, link_df).collect()}
    assert got == {v: (min(g), len(g)) for g in groups for v in g}


def test_label_propagation_matches_python(spark):
    edges = random_edges(seed=11)
    df = spark.createDataFrame(edges, EDGE_SCHEMA)
    nodes, _ = adjacency(edges)
    weight = {}
    for s, r in edges:
        s, r = norm(s), norm(r)
        if s != r:
            key = (min(s, r), max(s, r))
            weight[key] = weight.get(key, 0) + 1
    label = {n: n for n in nodes}
    for _ in range(10):
        votes = {n: {} for n in nodes}
        for (a, b), wt in weight.items():
            votes[a][label[b]] = votes[a].get(label[b], 0) + wt
            votes[b][label[a]] = votes[b].get(label[a], 0) + wt
        label = {n: (min(v.items(), key=lambda kv: (-kv[1], kv[0]))[0] if v else label[n])
                 for n, v in votes.items()}
    got = {r.address: r.community for r in G.community_labels(df).collect()}
    assert got == label


def test_hop_distances(spark):
    edges = [("a@x", "b@x"), ("b@x", "c@x"), ("c@x", "a@x"), ("d@x", "a@x"), ("c@x", "e@x")]
    df = spark.createDataFrame(edges, EDGE_SCHEMA)
    got = {r.address: r.hops for r in G.hop_distance_from_address(df, "A@X").collect()}
    assert got == {"a@x": 0, "b@x": 1, "c@x": 2, "e@x": 3}


def test_response_chains_take_the_longest_way(spark):
    """1 -> 2 -> 3 -> 4 beside the short cut 1 -> 4; 5 -> 6 at one time; 7 alone with its later answer 8."""
    hours = {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8}
    links = [(1, 2), (2, 3), (3, 4), (1, 4), (1, 4), (5, 6), (7, 8), (8, 7)]
    pairs = spark.createDataFrame([(str(a), str(b), dt.datetime(2001, 1, 1, hours[a]), dt.datetime(2001, 1, 1, hours[b])) for a, b in links],
                                  "initial_path string, response_path string, initial_sent_at timestamp, response_sent_at timestamp")
    threads = spark.createDataFrame([(str(n), t) for n, t in zip(hours, "aaaabbcc")], "path string, thread_id string")
    assert {r.thread_id: r.max_depth for r in G.response_chains(pairs, threads).collect()} == {"a": 3, "b": 0, "c": 1}


def test_reply_threads_join_chains_of_answers(spark):
    import datetime as dt

    t = [dt.datetime(2001, 1, 1, 10, i) for i in range(6)]
    pairs = spark.createDataFrame([("b", t[1], "a", t[2]), ("a", t[2], "c", t[3]), ("x", t[0], "y", t[5])],
                                  "initial_path string, initial_sent_at timestamp, response_path string, response_sent_at timestamp")
    got = {r.path: (r.thread_id, r.thread_size, r.first_sent_at) for r in G.reply_threads(pairs).collect()}
    assert got == {**{p: ("a", 3, t[1]) for p in "abc"}, **{p: ("x", 2, t[0]) for p in "xy"}}
