"""The plan of exclusions equals a plain greedy search over the payments."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from builders import batches_df, envelope, hit, response
from vigil.operators import ingest as I
from vigil.operators.exclusions import plan_exclusions


def greedy(payments, target):
    left, steps = [set(p) for p in payments], []
    while sum(map(bool, left)) > target * len(payments):
        held = Counter(s for p in left for s in p)
        cleared = Counter(next(iter(p)) for p in left if len(p) == 1)
        best = min(held, key=lambda s: (-cleared[s], -held[s], s))
        left = [p - {best} for p in left]
        steps.append((len(steps) + 1, *best, cleared[best], sum(map(bool, left))))
    return steps


@pytest.mark.parametrize("target", [0.5, 0.0])
def test_plan_equals_greedy_search(spark, target):
    # Made-up payments with one to three subjects each; repeated hits, bypassed hits and allowed hits hold nothing.
    rng = random.Random(7)
    subjects = [(code, name) for code in ("1", "2") for name in ("A", "B", "a")]
    payments = [rng.sample(subjects, rng.choice((1, 1, 2, 3))) for _ in range(30)]
    free = [hit(list_code="9", name="FREE", bypass=" "), hit(list_code="9", name="FREE", group="part")]
    held = [envelope(response([hit(list_code=c, name=n) for c, n in p + p[:1]] + free)) for p in payments]
    batches = batches_df(spark, [(1, held + [envelope(), envelope(response(free))])])
    plan = plan_exclusions(I.Ingest(batches).accepted, target).orderBy("step").collect()
    assert [tuple(r) for r in plan] == greedy(payments, target)


def test_no_payments_in_review_give_no_steps(spark):
    assert plan_exclusions(I.Ingest(batches_df(spark, [(1, [envelope()])])).accepted).collect() == []
