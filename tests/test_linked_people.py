"""People who registered under several aliases. All names and addresses are made up."""

import random

from ledgerlens.plans.people import linked_accounts


def _groups(rows):
    """Plain union-find over aliases and their contacts."""
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for alias, mail, phone in rows:
        for contact in (("m", mail), ("t", phone)):
            if contact[1]:
                a, b = sorted([root(("a", alias)), root(contact)])
                parent[b] = a
    people = {}
    for x in list(parent):
        if x[0] == "a":
            people.setdefault(root(x), set()).add(x[1])
    return {a: (min(g), len(g)) for g in people.values() if len(g) > 1 for a in g}


def _run(spark, rows, seats=()):
    users = spark.createDataFrame(rows, "alias string, correo_electronico string, telefono string")
    members = spark.createDataFrame(list(seats), "alias string, codigo_partida string")
    return {r.alias: r for r in linked_accounts(users, members).collect()}


def test_chains_of_shared_contacts_equal_a_plain_search(spark):
    rng = random.Random(5)
    rows = [(f"u{rng.randrange(10**6)}", f"m{rng.randrange(150)}", f"t{rng.randrange(150)}") for _ in range(90)]
    chain = [(f"c{(i * 37) % 101:03}", f"x{i}", f"x{i + 1}") for i in range(100)]
    chain = [(a, m if i % 2 else f"{m}m", t) for i, (a, m, t) in enumerate(chain)]
    links = [(a, f"link{i // 2}", f"link{(i + 1) // 2}") for i, (a, _, _) in enumerate(chain)]
    found = _run(spark, rows + links)
    assert {a: (r.persona, r.n_alias) for a, r in found.items()} == _groups(rows + links)


def test_blank_contacts_join_nobody_and_seats_are_counted_per_game(spark):
    rows = [("ana", " ANA@x ", None), ("bea", "ana@x", ""), ("eva", None, " "), ("luz", "", None), ("", "ana@x", "1"),
            ("sol", "sol@x", "1"), (None, "sol@x", "2")]
    seats = [("ana", "g1"), ("bea", "g1"), ("bea", "g1"), ("ana", "g2"), ("bea", "g3"), ("sol", "g1")]
    found = _run(spark, rows, seats)
    assert {a: tuple(r) for a, r in found.items()} == {"ana": ("ana", "ana", 2, 1), "bea": ("bea", "ana", 2, 1)}
    assert _run(spark, []) == {}
