"""Groups of the mail network against brute force on small random graphs."""

import random

import pytest

from missive.operators import groups as GR


def edges_of(spark, pairs):
    return spark.createDataFrame(pairs, "sender string, recipient string")


def random_mail(seed, people, n):
    rng = random.Random(seed)
    name = lambda: f"p{rng.randrange(people):02d}@x"
    return [(name(), name().upper() if rng.random() < 0.3 else f"Some One <{name()}>") for _ in range(n)]


def plain(address):
    return address.split("<")[-1].rstrip(">").lower()


@pytest.mark.parametrize("seed, people, n", [(1, 40, 45), (2, 30, 60), (3, 12, 60), (4, 60, 50)])
def test_mutual_reach_and_cores(spark, seed, people, n):
    mail = random_mail(seed, people, n)
    links = {(plain(a), plain(b)) for a, b in mail}
    nodes = {x for link in links for x in link}
    reach = {}
    for start in nodes:
        seen, todo = {start}, [start]
        while todo:
            at = todo.pop()
            new = {b for a, b in links if a == at} - seen
            seen |= new
            todo += new
        reach[start] = seen
    want = {a: frozenset(b for b in reach[a] if a in reach[b]) for a in nodes}
    got = GR.mutual_reach_groups(edges_of(spark, mail)).collect()
    assert {r.address: (r.group_id, r.group_size) for r in got} == {a: (min(g), len(g)) for a, g in want.items()} and len(got) == len(nodes)

    both = {frozenset(link) for link in links if len(set(link)) == 2}
    cores, k = dict.fromkeys(nodes, 0), 1
    left = set(nodes)
    while left:
        while True:
            weak = {a for a in left if sum(a in link and link <= left for link in both) < k}
            if not weak:
                break
            left -= weak
        cores |= dict.fromkeys(left, k)
        k += 1
    got = GR.core_numbers(edges_of(spark, mail)).collect()
    assert {r.address: r.core_number for r in got} == cores and len(got) == len(nodes)


def test_groups_without_mail(spark):
    empty = edges_of(spark, [])
    assert GR.mutual_reach_groups(empty).collect() == [] and GR.core_numbers(empty).collect() == []
