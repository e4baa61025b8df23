"""Ranked film search and misspelt patrons against plain Python, on names and films made up for the tests."""

import math
import random
import re
from collections import Counter
from itertools import combinations

from helpers import table
from rentalmart.operators import misspelt
from rentalmart.operators.film_index import FilmIndex
from rentalmart.session import new_run_dir


def test_ranked_search_equals_scores_worked_out_film_by_film(spark):
    rng = random.Random(4)
    words = ["Ship", "river", "dog,", "LOST", "año", "x9", "sea-dog", "of"]
    films = [{"film_id": i, "title": " ".join(rng.choices(words, k=2)), "length": 1,
              "description": rng.choice([None, "", " ".join(rng.choices(words, k=rng.randint(1, 30)))])} for i in range(60)]
    texts = {f["film_id"]: re.findall(r"[^\W_]+", f"{f['title']} {f['description'] or ''}".lower()) for f in films}
    mean = sum(map(len, texts.values())) / len(texts)
    searches = ["lost ship river", "Dog dog", "AÑO x9 unknown", "nothing", ""]
    wanted = set()
    for search in searches:
        scores = Counter()
        for word in set(re.findall(r"[^\W_]+", search.lower())):
            n = sum(word in own for own in texts.values())
            for film, own in texts.items():
                if f := own.count(word):
                    scores[film] += (math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) * 2.2 * f
                                     / (f + 0.3 + 0.9 * len(own) / mean))
        order = sorted((-round(score, 6), film) for film, score in scores.items())[:10]
        wanted |= {(search, i, film, films[film]["title"], -score) for i, (score, film) in enumerate(order, 1)}
    index = FilmIndex.build(table(spark, "film", films), new_run_dir(spark, "film-index-test"))
    found = {tuple(r) for r in FilmIndex(spark, index.root).search(searches).collect()}
    assert found == wanted and len(wanted) == 30


def _apart(one: str, other: str) -> bool:
    """One typing error at most, by trying them all."""
    letters = set(one + other)
    tries = {one} | {one[:i] + one[i + 1:] for i in range(len(one))}
    tries |= {one[:i] + x + one[i + cut:] for i in range(len(one) + 1) for x in letters for cut in (0, 1)}
    tries |= {one[:i] + one[i + 1:i + 2] + one[i:i + 1] + one[i + 2:] for i in range(len(one) - 1)}
    return other in tries


def test_misspelt_patrons_equal_trying_all_errors(spark, monkeypatch):
    monkeypatch.setattr(misspelt, "LONG_LIST", 20)
    rng = random.Random(5)

    def typed(text):
        i = rng.randrange(len(text))
        return rng.choice([text, text, text.upper(), text[:i] + text[i + 1:], text[:i] + "é" + text[i:], text[:i] + "z" + text[i + 1:],
                           text[:i] + text[i:i + 2][::-1] + text[i + 2:], f" {text} "])
    people = [("ana", "mora", "ana@x.cr"), ("ana", "mota", "ana@x.cr"), ("luis", "o'neil", "lo@y.cr"), ("eva", "ruiz", None)]
    patrons = [dict(zip(("first_name", "last_name", "email"), (value and typed(value) for value in rng.choice(people))))
               | {"customer_id": i, "store_id": rng.randint(1, 2)} for i in range(90)]
    wanted = set()
    for one, other in combinations(patrons, 2):
        if one["email"] is None or other["email"] is None:
            continue
        a, b = ([p[x].lower().strip(" ") for x in ("first_name", "last_name", "email")] for p in (one, other))
        same = all(one[x] == other[x] if x == "store_id" else one[x].lower() == other[x].lower()
                   for x in ("store_id", "first_name", "last_name", "email"))
        if not same and all(map(_apart, a, b)):
            wanted.add((one["customer_id"], other["customer_id"], sum(x != y for x, y in zip(a, b))))
    pairs = misspelt.misspelt_customers(table(spark, "patron", patrons))
    found = pairs.collect()
    assert "ReusedExchange" in pairs._jdf.queryExecution().executedPlan().toString()  # the lists are shuffled once
    assert len(found) == len(wanted) > 100 and {tuple(r) for r in found} == wanted
