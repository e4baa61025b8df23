"""The mart's facts worked out one rental at a time, to compare reports with."""

from __future__ import annotations

from collections import defaultdict


def facts(src) -> list[dict]:
    """One entry for each rental and category, with the natural values and the names of the film row's cast."""
    rows = {name: [r.asDict() for r in src.table(name).distinct().collect()]
            for name in ("country", "city", "address", "patron", "film", "category", "film_category", "film_actor",
                         "actor", "inventory", "rental")}
    by_id = {name: {r[f"{key}_id"]: r for r in rows[name]} for name, key in
             (("country", "country"), ("city", "city"), ("address", "address"), ("patron", "customer"),
              ("film", "film"), ("category", "category"), ("actor", "actor"), ("inventory", "inventory"))}
    cast = defaultdict(set)
    for r in rows["film_actor"]:
        cast[r["film_id"]].add(r["actor_id"])
    categories, names = defaultdict(list), defaultdict(list)
    for r in rows["film_category"]:
        film, category = by_id["film"].get(r["film_id"]), by_id["category"].get(r["category_id"])
        if film and category:
            categories[r["film_id"]].append(category["name"])
            for actor in filter(None, map(by_id["actor"].get, cast[r["film_id"]])):
                names[category["name"], film["title"]].append((actor["first_name"], actor["last_name"]))
    found = []
    for r in {r["rental_id"]: r for r in rows["rental"]}.values():
        copy, patron = by_id["inventory"].get(r["inventory_id"]), by_id["patron"].get(r["customer_id"])
        address = patron and by_id["address"].get(patron["address_id"])
        city = address and by_id["city"].get(address["city_id"])
        country = city and by_id["country"].get(city["country_id"])
        if not (copy and country and r["rental_date"]):
            continue
        days = max(1, int((r["return_date"] - r["rental_date"]).total_seconds() / 86400)) if r["return_date"] else 1
        for category in categories[copy["film_id"]]:
            title = by_id["film"][copy["film_id"]]["title"]
            if (category, title) in names:
                known = [f"{a} {b}" for a, b in names[category, title] if a is not None and b is not None]
                found.append({
                    "customer_id": r["customer_id"], "country": country["country"], "city": city["city"],
                    "address": address["address"], "store_id": copy["store_id"],
                    "category": category, "title": title, "year": r["rental_date"].year,
                    "month": r["rental_date"].month, "day": r["rental_date"].day, "amount": 500 * days,
                    "actors": [x.strip() for name in known for x in name.split(",") if x.strip()]})
    return found


def summary(rows: list[dict], by: list[str]) -> dict[tuple, tuple[int, int]]:
    """Rentals and amount by the given attributes; with ``actor`` each fact counts once for each name."""
    totals = defaultdict(lambda: (0, 0))
    for row in rows:
        for actor in row["actors"] if "actor" in by else [None]:
            key = tuple((row | {"actor": actor})[name] for name in by)
            totals[key] = (totals[key][0] + 1, totals[key][1] + row["amount"])
    return dict(totals)
