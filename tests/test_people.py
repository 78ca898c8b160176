"""People behind orders. All names, addresses and numbers are made up for the tests."""

import random

from merchantlake.operators.components import connected_components
from merchantlake.plans import people
from tests.feeds import order, ts, write_feeds


def customer(store, n, email=None, phone=None):
    return {"store_id": store, "gid": f"gid://shop/Customer/{n}", "legacy_id": n, "email": email, "phone": phone,
            "source": "bulk", "created_at": ts("2026-01-01"), "updated_at": ts("2026-01-01"), "ingested_at": ts("2026-01-02")}


def test_components_of_chains_stars_and_rings(spark):
    chance = random.Random(5)
    names = [f"n{k}" for k in range(700)]
    chance.shuffle(names)
    edges = [(names[k], names[k + 1]) for k in range(299)]  # a long chain
    edges += [(names[300], names[k]) for k in range(301, 500)]  # a star
    edges += [(names[500 + k], names[500 + (k + 1) % 100]) for k in range(100)] * 2  # a ring, twice
    edges += [(names[600], names[600]), (None, names[601]), (names[602], names[603])]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a string, b string")).collect()}
    groups = {}
    for node, component in found.items():
        groups.setdefault(component, set()).add(node)
    assert sorted(map(sorted, groups.values())) == sorted(
        map(sorted, (names[:300], names[300:500], names[500:600], names[602:604])))
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_people_are_found_through_chains_of_marks(spark, tmp_path):
    relay = "orders@relay.marketplace.invalid"
    base = write_feeds(spark, str(tmp_path), {
        "order_feed": [
            # Ann: by email in store 2, by the phone of her customer in store 1 and of one without orders.
            order(2, 1, email=" Ann@Example.test "), order(1, 2, customer_gid="gid://shop/Customer/10"),
            order(1, 3, customer_gid="gid://shop/Customer/10", email="other@example.test"), order(3, 4, email="OTHER@example.test"),
            # The relay address and empty marks belong to nobody.
            order(1, 5, email=relay), order(1, 6, email=relay), order(1, 7, email="", customer_gid=""), order(1, 8),
            # The same customer id in another store is someone else.
            order(2, 9, customer_gid="gid://shop/Customer/10")],
        "customer_feed": [customer(1, 10, None, "+1 (555) 01"), customer(5, 11, "ann@example.test", "155501"),
                          customer(2, 10, relay, "()")]})
    found = {r["gid"][-1]: (r["person_store_id"], r["person_gid"][-1], r["person_orders"], r["person_stores"])
             for r in people.buyer_identities(spark, base).collect()}
    ann = (1, "2", 4, 3)
    assert found == {"1": ann, "2": ann, "3": ann, "4": ann, "5": (1, "5", 1, 1), "6": (1, "6", 1, 1), "7": (1, "7", 1, 1),
                     "8": (1, "8", 1, 1), "9": (2, "9", 1, 1)}
