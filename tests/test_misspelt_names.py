"""Nearly equal names against a comparison of all pairs.  All people are made up for the tests."""

import random

import pytest

from starloom.plans.identity import build_misspelt_person_candidates
from starloom.sources import SOURCE_SCHEMAS, Sources
from support import data_dir


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(persons, addresses):
    """(id, id, edits, same phone, same postal code) from every pair of persons."""
    found = set()
    people = sorted((i, " ".join(f"{first or ''} {last or ''}".split()).lower(), {p["number"] for p in phones or [] if p and p["number"]},
                     {(c, p) for j, c, p in addresses if j == i}) for i, first, last, phones in persons)
    for k, (i, name, phones, postal) in enumerate(people):
        for j, other, phones_j, postal_j in people[k + 1:]:
            shared = bool(phones & phones_j), bool(postal & postal_j)
            if any(shared) and abs(len(name) - len(other)) <= 2 and (edits := distance(name, other)) <= 2:
                found.add((i, j, edits, *shared))
    return found


def sources(spark, persons, addresses):
    def frame(name, records):
        fields = SOURCE_SCHEMAS[name].fieldNames()
        return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in records], SOURCE_SCHEMAS[name])

    return Sources.of(spark, {
        "person": frame("person", [dict(business_entity_id=i, first_name=a, last_name=b, phones=p) for i, a, b, p in persons]),
        "person_address": frame("person_address", [dict(business_entity_id=i, country_code=c, postal_code=p) for i, c, p in addresses])})


def test_every_near_pair_is_found(spark):
    r = random.Random(4)
    persons, addresses = [], []
    for i in range(150):
        first, last = r.choice(["Ana", "Jo", "Bartholomew", None, "Łucja", "李"]), r.choice(["Li", "Nowak", "Montgomery-Featherstone", None, "Ng"])
        letters = list(last or "")
        for _ in range(r.randrange(4)):
            at = r.randrange(len(letters) + 1)
            letters[at:at + r.randrange(2)] = r.choice(["", "x", "é", "𝒳"])
        persons.append((i, first, "".join(letters) if last else None, r.choice([None, [], [None], [dict(number=None)], [dict(number=str(r.randrange(3)))] * 2])))
        addresses += [(i, r.choice("US DE".split()), str(r.randrange(3))) for _ in range(r.randrange(3))]
    got = build_misspelt_person_candidates(sources(spark, persons, addresses)).collect()
    want = all_pairs(persons, addresses)
    assert len(got) == len(want) > 50 and set(map(tuple, got)) == want


def test_names_worked_out_by_hand(spark):
    phone = [dict(number="1")]
    persons = [(1, "Jon ", "Smith", phone), (2, "john", "SMITH", phone), (3, "Joan", "Smythe", phone), (4, "Jon", "Smith", [])]
    assert set(map(tuple, build_misspelt_person_candidates(sources(spark, persons, [(1, "US", "9"), (4, "US", "9"), (2, "DE", "9")])).collect())) == {
        (1, 2, 1, True, False), (1, 4, 0, False, True)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_source_tables(spark, scale):
    src = Sources.read(spark, data_dir(scale))
    persons = [(r[0], r[1], r[2], [p and p.asDict() for p in r[3] or []]) for r in src.person.select("business_entity_id", "first_name", "last_name", "phones").collect()]
    addresses = [tuple(r) for r in src.person_address.select("business_entity_id", "country_code", "postal_code").collect()]
    assert set(map(tuple, build_misspelt_person_candidates(src).collect())) == all_pairs(persons, addresses)
