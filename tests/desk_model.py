"""Sequential models of the desk-log jobs: one request at a time, in plain Python.

They are the specification the Spark jobs are tested against on small inputs.
"""

from __future__ import annotations

from collections import Counter


def apply_requests_model(rentals, copies, customers, requests):
    """rentals: rows with rental_id, inventory_id, return_date (and the rest);
    copies, customers: sets of ids; requests: desk rows. Returns
    (outcomes {request_id: (kind, rental_id, status)}, list of new or changed rental rows)."""
    state = {}
    for r in rentals:
        state.setdefault(r["rental_id"], dict(r))
    out_count = Counter(r["inventory_id"] for r in state.values() if r["return_date"] is None)
    outcomes, changed = {}, {}
    seen = set()
    for q in sorted(requests, key=lambda q: q["request_id"]):
        if q["request_id"] in seen or q["kind"] not in ("checkout", "return"):
            continue
        seen.add(q["request_id"])
        if q["kind"] == "checkout":
            inv = q["inventory_id"]
            if out_count[inv] > 0:
                status = "unavailable"
            elif inv not in copies or q["customer_id"] not in customers:
                status = "invalid_reference"
            else:
                status = "rented"
                row = {"rental_id": q["rental_id"], "rental_date": q["requested_at"], "inventory_id": inv,
                       "customer_id": q["customer_id"], "staff_id": q["staff_id"], "return_date": None,
                       "last_update": q["requested_at"]}
                if q["rental_id"] is not None:
                    state[q["rental_id"]] = row
                changed[id(row)] = row
                out_count[inv] += 1
            outcomes[q["request_id"]] = ("checkout", q["rental_id"], status)
        else:
            # A null id never matches a rental, as in SQL.
            r = state.get(q["rental_id"]) if q["rental_id"] is not None else None
            if r is None:
                status = "not_found"
            elif r["return_date"] is not None:
                status = "already_returned"
            else:
                status = "returned"
                r["return_date"] = q["requested_at"]
                r["last_update"] = q["requested_at"]
                changed[id(r)] = r
                out_count[r["inventory_id"]] -= 1
            outcomes[q["request_id"]] = ("return", q["rental_id"], status)
    return outcomes, list(changed.values())


def register_customers_model(patrons, addresses, cities, requests):
    """Sign-ups one at a time: {request_id: (status, customer_id)}."""
    city_ids = {}
    for c in sorted(cities, key=lambda c: c["city_id"]):
        city_ids.setdefault(c["city"].upper(), c["city_id"])
    known_cities = {c["city_id"] for c in cities}
    addr_city = {a["address_id"]: a["city_id"] for a in addresses}
    people = [dict(p) for p in patrons]
    next_customer = max([p["customer_id"] for p in patrons], default=0)
    out, seen = {}, set()

    def key(p):
        parts = (p["store_id"], p["first_name"], p["last_name"], p["email"])
        if any(v is None for v in parts):
            return None
        return (p["store_id"], p["first_name"].upper(), p["last_name"].upper(), p["email"].lower())

    for q in sorted(requests, key=lambda q: q["request_id"]):
        if q["request_id"] in seen or q["kind"] != "signup":
            continue
        seen.add(q["request_id"])
        k = key(q)
        match = None
        if k is not None:
            ids = [p["customer_id"] for p in people
                   if key(p) == k and addr_city.get(p["address_id"]) in known_cities]
            match = min(ids) if ids else None
        if match is not None:
            out[q["request_id"]] = ("existing", match)
            continue
        city = city_ids.get(q["city"].upper()) if q["city"] is not None else None
        if city is None:
            out[q["request_id"]] = ("unknown_city", None)
            continue
        next_customer += 1
        new_address = ("new", q["request_id"])
        addr_city[new_address] = city
        people.append({"customer_id": next_customer, "store_id": q["store_id"], "first_name": q["first_name"],
                       "last_name": q["last_name"], "email": q["email"], "address_id": new_address})
        out[q["request_id"]] = ("created", next_customer)
    return out
