"""Deletes along references against a plain loop, on small made-up tables."""

import random

from ledgerlens.operators.cascade import Reference, delete_with_dependants

REFERENCES = [Reference("rooms", "rooms", "houses", ("house",), ("room",)),
              Reference("chairs", "chairs", "rooms", ("room",), ("chair",)),
              Reference("guests", "guests", "rooms", ("room",), ("guest",), blocks=True)]


def test_deletes_equal_a_loop(spark):
    rng = random.Random(4)
    houses = list(range(30))
    rooms = [(i, rng.choice([None, *houses])) for i in range(80)]
    chairs = [(i, rng.randrange(80)) for i in range(200)]
    guests = [(i, rng.choice([None, *range(0, 80, 4)])) for i in range(20)]
    tables = {"houses": spark.createDataFrame([(h,) for h in houses + houses[:5]], "house int"),
              "rooms": spark.createDataFrame(rooms + rooms[:9], "room int, house int"),
              "chairs": spark.createDataFrame(chairs, "chair int, room int"),
              "guests": spark.createDataFrame(guests, "guest int, room int")}
    report, left = delete_with_dependants(tables, "houses", spark.createDataFrame([(h,) for h in range(0, 30, 2)], "house int"), REFERENCES)
    gone_houses, gone_rooms, expected = set(), set(), {}
    for h in range(0, 30, 2):
        own = {r for r, of in rooms if of == h}
        inside = [sum(r in own for _, r in rows) for rows in (chairs, guests)]
        expected[h] = (len(own), *inside, inside[1] > 0)
        if not inside[1]:
            gone_houses.add(h)
            gone_rooms |= own
    assert {r.house: tuple(r)[1:] for r in report.collect()} == expected and gone_rooms
    assert {r.house for r in left["houses"].collect()} == set(houses) - gone_houses
    assert sorted(r.room for r in left["rooms"].collect()) == sorted(r for r, _ in rooms + rooms[:9] if r not in gone_rooms)
    assert {r.chair for r in left["chairs"].collect()} == {c for c, r in chairs if r not in gone_rooms}
    assert left["guests"].count() == len(guests)
