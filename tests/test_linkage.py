"""Name matching against comparing all names, and on made-up misspellings."""

import math
import random

import pytest

from tests import rows as R
from tradelens.jobs.common import table
from tradelens.operators.linkage import near_pairs, weighted_pieces
from tradelens.plans.awards import match_recipients


def similarities(wanted, listed):
    names = wanted | listed
    pieces = {n: {f" {n} "[i:i + 3] for i in range(len(n))} for n in names}
    having = {}
    for own in pieces.values():
        for p in own:
            having[p] = having.get(p, 0) + 1
    square = {p: math.log(1 + len(names) / n) ** 2 for p, n in having.items()}
    size = {n: sum(map(square.get, own)) for n, own in pieces.items()}
    return lambda a, b: sum(map(square.get, pieces[a] & pieces[b])) / math.sqrt(size[a] * size[b])


def plain(name):
    return " ".join((name or "").lower().split())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_equals_comparing_all_names(spark, folder, request):
    base = request.getfixturevalue(folder)
    awards, companies = table(spark, base, "subsidy_awards"), table(spark, base, "companies")
    wanted = {plain(r.company) for r in awards.select("company").collect()} - {""}
    all_listed = [plain(r.company_name) for r in companies.select("company_name").collect()]
    listed = set(all_listed) - {""}
    similarity = similarities(wanted, listed)
    got = {r.recipient: r for r in match_recipients(awards, companies, 0.7).collect()}
    assert got.keys() == wanted
    for name, row in got.items():
        best = min((-round(similarity(name, c), 12), c) for c in listed)
        if best[0] > -0.7:
            assert (row.matched_name, row.similarity, row.companies) == (None, None, 0)
        else:
            assert row.matched_name == best[1] and row.companies == all_listed.count(best[1])
            assert row.similarity == pytest.approx(-best[0], abs=1e-9)


def test_misspelt_and_shortened_names_find_their_company(spark):
    """All names are made up."""
    rng = random.Random(5)
    part = lambda: "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(2, 4)))
    names = sorted({f"{part()} {part()} Corporation" for _ in range(300)})
    spelled = {}
    for name in names[:100]:
        at = rng.randrange(len(name) - 12)
        spelled[plain(name[:at] + name[at + 1:]).strip()] = plain(name)  # one letter is missing
        spelled[plain(name.replace("Corporation", "Corp"))] = plain(name)
    strangers = {f"{part()} {part()} Holding" for _ in range(100)}
    companies = R.companies(spark, [(str(i), n, "fabless", 1, "x", 2000, "USD") for i, n in enumerate(names)])
    awards = spark.createDataFrame([(n.upper(),) for n in [*spelled, *strangers]], "company string")
    got = {r.recipient: r.matched_name for r in match_recipients(awards, companies, 0.7).collect()}
    found = sum(got[name] == company for name, company in spelled.items())
    matched = sum(x is not None for x in got.values())
    assert found / len(spelled) > 0.85  # recall
    assert found / matched > 0.95  # precision


def test_few_pairs_are_compared_and_none_is_missed(spark):
    """All names are made up, of few syllables and endings, so that most pairs have common pieces."""
    rng = random.Random(7)
    syllables = ["vel", "zor", "kel", "fen", "rus", "tan", "mir", "\u00e9th", "\U0001d538d", "\U0001d539d"]
    made = lambda: "".join(rng.choice(syllables) for _ in range(3)) + rng.choice([" memory", " foundry", " devices"])
    wanted, listed = {made() for _ in range(300)}, {made() for _ in range(300)}
    similarity = similarities(wanted, listed)
    near = {(a, b): similarity(a, b) for a in wanted for b in listed if similarity(a, b) >= 0.7}
    rated = weighted_pieces(spark.createDataFrame(
        [(n, n in wanted, n in listed) for n in sorted(wanted | listed)], "name string, wanted boolean, listed boolean"))
    got = near_pairs(rated.where("wanted"), rated.where("listed"), 0.7).collect()
    found = {(r.name, r.matched_name): r.similarity for r in got}
    assert near.keys() <= found.keys()
    assert all(found[pair] == pytest.approx(value, abs=1e-9) for pair, value in near.items())
    assert len(got) < len(wanted) * len(listed) / 20


def test_names_of_the_same_pieces_are_equal(spark):
    """All names are made up."""
    companies = R.companies(spark, [(n, n, "fabless", 1, "x", 2000, "USD") for n in ["Oooooo Works", "Ooooo Works", "Zel"]])
    awards = spark.createDataFrame([("oooooo works",), ("Oooo  Works",), ("zel",)], "company string")
    got = {r.recipient: (r.matched_name, r.similarity) for r in match_recipients(awards, companies, 0.7).collect()}
    assert got == {"oooooo works": ("ooooo works", 1.0), "oooo works": ("ooooo works", 1.0), "zel": ("zel", 1.0)}
