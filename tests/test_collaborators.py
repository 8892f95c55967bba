"""People who share films, held against a count over all pairs."""

import random
from collections import Counter

import pytest

from docfold.plans.collaborators import collaborators


def brute_force(credits, most):
    casts = {}
    for person, film in credits:
        casts.setdefault(film, set()).add(person)
    shared = {}
    for cast in casts.values():
        for person in cast:
            shared.setdefault(person, Counter()).update(cast - {person})
    return {(p, rank, other, films) for p, found in shared.items()
            for rank, (other, films) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:most], 1)}


@pytest.mark.parametrize("large_cast", [0, 4, 1000])
def test_large_casts_count_like_any_other(spark, large_cast):
    rng = random.Random(large_cast)
    credits = {(f"p{rng.randrange(40):02}", f"f{k}") for k in range(30) for _ in range(rng.choice([1, 2, 3, 4, 6, 25]))}
    credits |= {(f"p{k:02}", "everyone") for k in range(45)}
    got = collaborators(spark.createDataFrame(sorted(credits), "person_id string, filmwork_id string"), most=3, large_cast=large_cast)
    assert {tuple(r) for r in got.collect()} == brute_force(credits, 3)


def test_no_credits(spark):
    assert collaborators(spark.createDataFrame([], "person_id string, filmwork_id string")).count() == 0
