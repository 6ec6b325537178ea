"""Customer, catalog and campaign reports on made-up rows, against plain Python or figures worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from basketry.operators import (assortment, duplicates, growth, prices, subscriptions)


def day(n: int) -> dt.date:
    """The n-th day after 1 July 2025."""
    return dt.date(2025, 7, 1) + dt.timedelta(n)


def order(order_id: int, when: int, user: int | None = 1, lines=(), **more) -> dict:
    """An order version; lines are (product, quantity, total)."""
    at = dt.datetime.combine(day(when), dt.time(12))
    return {"order_id": order_id, "registered_date": day(when), "registered_at": at, "ingested_at": at, "user": {"id": user},
            "restaurant": {"id": 5}, "country": {"country_code": "ar"}, "business_type_id": 2, "confirmed_order": 1,
            "details": [{"product": {"product_id": p}, "product_name": "x", "quantity": q, "total": Decimal(t)} for p, q, t in lines]} | more


def test_duplicate_skus_equal_all_pairs(spark, made):
    draw = random.Random(4)
    stems = ["leche entera larga vida", "café  molido INTENSO", "pan de molde", "ab", "té", "yogur natural cremoso sin azúcar"]
    rows = []
    for i in range(150):
        name = list(draw.choice(stems))
        for _ in range(draw.randrange(3)):
            name[draw.randrange(len(name))] = draw.choice("aeño ")
        rows.append({"sku": f"s{draw.randrange(60)}", "product_name": "".join(name) + draw.choice(["", " 1 l", " 500 g", " 50 0 g", "  "])})
    rows += [{"sku": None, "product_name": "pan de molde"}, {"sku": "s1", "product_name": None}, {"sku": "s2", "product_name": "  "}]
    names: dict[str, set] = {}
    for r in rows:
        if r["sku"] and (r["product_name"] or "").split():
            names.setdefault(r["sku"], set()).add(" ".join(r["product_name"].lower().split()))

    def similarity(a, b):
        if [c for c in a if c.isdigit()] != [c for c in b if c.isdigit()]:
            return 0.0
        x, y = ({n[k:k + 3] for k in range(max(len(n) - 2, 1))} for n in (a, b))
        return len(x & y) / len(x | y)

    want = set()
    for a in names:
        for b in names:
            if a < b:
                best = min((-similarity(x, y), x.encode(), y.encode()) for x in names[a] for y in names[b])
                if best[0] <= -0.8:
                    want.add((a, b, best[1].decode(), best[2].decode(), -best[0]))
    assert len(want) > 50
    assert set(map(tuple, duplicates.duplicate_skus(made("vendor_products", rows)).collect())) == want


def test_subscriber_churn_equals_a_list_of_days(made):
    draw, rows = random.Random(9), []
    for user in range(60):
        for _ in range(draw.randint(1, 5)):
            start = draw.randrange(200)
            length = draw.choice([-3, 0, 1, 5, 30, 31, 62, 90])
            rows.append({"user_id": user, "start_date": day(start), "inactive_date": day(start + length) if draw.random() < 0.8 else None})
            if draw.random() < 0.4:  # one that touches it, and a copy
                rows += [{"user_id": user, "start_date": day(start + max(length, 0)), "inactive_date": day(start + 70)}, rows[-1]]
    on = lambda d: {r["user_id"] for r in rows if r["start_date"] <= d and (r["inactive_date"] is None or r["inactive_date"] > d)}
    month, want, ever, d = min(r["start_date"] for r in rows).replace(day=1), [], set(), day(-1)
    while month <= dt.date(2026, 2, 1):
        after = (month + dt.timedelta(32)).replace(day=1)
        while d < month - dt.timedelta(1):
            d += dt.timedelta(1)
            ever |= on(d)
        opening, closing = on(month - dt.timedelta(1)), on(after - dt.timedelta(1))
        joined, lost = closing - opening, opening - closing
        want.append((month, len(opening), len(joined), len(joined & ever), len(lost), len(closing), len(lost) / len(opening) if opening else None))
        month = after
    assert sum(w[3] for w in want) > 5
    assert sorted(map(tuple, subscriptions.subscriber_churn(made("subscriptions", rows), dt.date(2026, 2, 15)).collect())) == want


def test_price_index_over_a_month_without_sales(made):
    facts = made("order_facts", [
        order(1, 0, lines=[(1, 2, "20"), (2, 1, "5"), (9, 1, "7")]), order(2, 3, lines=[(1, 2, "24")]),
        # nothing in August; product 2 is not sold in September, product 3 is new
        order(3, 65, lines=[(1, 1, "22"), (3, 4, "4"), (3, 0, "4"), (1, 1, "0")]),
        order(4, 95, lines=[(2, 1, "6")]), order(5, 125, lines=[(2, 3, "27"), (3, 1, "9")]), order(6, 125, confirmed_order=0, lines=[(2, 1, "99")])])
    catalog = made("vendor_products", [{"remote_product_id": p, "master_category_names": {"level_one": "Snacks"}} for p in (1, 2, 3, 3)])
    rows = prices.grocery_price_index(facts, catalog).where("level_one = 'Snacks'").orderBy("month").collect()
    assert [(r.month, r.matched_products) for r in rows] == [
        (dt.date(2025, 7, 1), 0), (dt.date(2025, 9, 1), 1), (dt.date(2025, 10, 1), 0), (dt.date(2025, 11, 1), 1)]
    assert [r.price_change for r in rows] == [None, pytest.approx(2.0), None, pytest.approx(1.5)]
    assert [r.price_index for r in rows] == pytest.approx([100, 200, 200, 300])


def test_assortment_gaps_without_crossing_stores_and_skus(made):
    draw = random.Random(2)
    catalog = [{"remote_product_id": p, "remote_vendor_id": draw.randrange(8), "sku": f"k{p % 30}", "country_code": draw.choice(["AR", "uy", None])}
               for p in range(120)] + [{"remote_product_id": 3, "remote_vendor_id": 1, "sku": None, "country_code": "ar"}]
    orders = [order(i, i % 30, lines=[(draw.randrange(130), draw.choice([1, 2, None]), "1")], restaurant={"id": draw.randrange(8)},
                    country={"country_code": draw.choice(["ar", "AR", "uy", None])}) for i in range(400)]
    stores = [{"partner_id": k, "is_darkstore": [True, False, None][k % 3]} for k in range(9)] + [{"partner_id": 0, "is_darkstore": True}]
    units, sellers = Counter(), {}
    for o in orders:
        country, (line,) = (o["country"]["country_code"] or "").lower(), o["details"]
        for sku in {c["sku"] for c in catalog if c["sku"] and c["remote_product_id"] == line["product"]["product_id"]} if country else ():
            units[country, sku] += line["quantity"] or 0
            sellers.setdefault((country, sku), set()).add(o["restaurant"]["id"])
    want = set()
    for store in {s["partner_id"] for s in stores if s["is_darkstore"]}:
        own = [c for c in catalog if c["remote_vendor_id"] == store]
        for country in {c["country_code"].lower() for c in own if c["country_code"]}:
            gaps = sorted((-n, sku) for (at, sku), n in units.items() if at == country and sku not in {c["sku"] for c in own})
            want |= {(store, country, k + 1, sku, -n, len(sellers[country, sku])) for k, (n, sku) in enumerate(gaps[:5])}
    found = assortment.store_assortment_gaps(made("partners", stores), made("vendor_products", catalog), made("order_facts", orders), top=5)
    assert want and set(map(tuple, found.collect())) == want
    assert "Cartesian" not in found._jdf.queryExecution().toString() and "NestedLoop" not in found._jdf.queryExecution().toString()


def test_growth_accounting_fills_months_without_orders(made):
    at = {"jul": 0, "aug": 31, "oct": 92}
    spent = [(1, "jul", "10"), (1, "aug", "4"), (1, "oct", "6"), (2, "jul", "3"), (2, "aug", "8"), (3, "aug", None)]
    rows = [order(n, at[m], user, total_amount=None if v is None else Decimal(v)) for n, (user, m, v) in enumerate(spent)]
    rows += [order(90, 120, user=9, total_amount=Decimal(5), country=None), order(91, 10, user=None), order(92, 10, confirmed_order=0)]
    got = {(r.country_code, r.month.month): tuple(int(v) for v in r[2:]) for r in growth.gmv_growth_accounting(made("order_facts", rows)).collect()}
    # opening, new, returned, expansion, contraction, lost, closing; then users new, returned, kept, lost
    assert got == {
        ("ar", 7): (0, 13, 0, 0, 0, 0, 13, 2, 0, 0, 0),
        ("ar", 8): (13, 0, 0, 5, 6, 0, 12, 1, 0, 2, 0),
        ("ar", 9): (12, 0, 0, 0, 0, 12, 0, 0, 0, 0, 3),
        ("ar", 10): (0, 0, 6, 0, 0, 0, 6, 0, 1, 0, 0),
        (None, 10): (0, 5, 0, 0, 0, 0, 5, 1, 0, 0, 0)}


def test_reorder_rate_counts_day_60_and_leaves_out_young_orders(made):
    rows = [order(1, 0, 1), order(2, 60, 1, restaurant={"id": 6}), order(3, 0, 2), order(4, 61, 2), order(5, 130, 3), order(6, 0, 4)]
    # made-up answers: order 6 has two different choices, order 5 is too young to be judged
    chosen = [(1, "1"), (3, "1"), (5, "1"), (6, "1"), (6, "2")]
    answers = [{"order_id": str(o), "id": None, "question_category": "delivery-time", "option_id": a, "option_selected": True} for o, a in chosen]
    got = growth.rating_reorder_rate(made("survey_answers", answers), made("order_facts", rows)).collect()
    assert [tuple(r) for r in got] == [(None, "delivery-time", "1", 2, 1, 0, 0.5, 0.0)]
