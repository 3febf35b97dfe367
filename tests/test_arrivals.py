"""Batches in order of arrival, the nightly replay and the effect of single rules, against step-by-step statements."""

from __future__ import annotations

import copy
import datetime as dt
import json

import pytest

import reference_ingest as reference
from builders import batches_df, envelope, hit, response
from vigil.operators.arrivals import append_batches
from vigil.operators.facts import SCHEMAS, current_rows, read_facts
from vigil.operators.ingest import Ingest
from vigil.operators.nights import replay_nights
from vigil.operators.reports import rule_impact
from vigil.plans.lifecycle_jobs import ingest_batches

DAYS = ("2025-03-10", "2025-03-11", "2025-03-12")
ARRIVAL = "batch_id bigint, received_at timestamp, body string"


def _arrivals():
    """Made-up arrivals (batch, hour, envelopes per day or a broken body), in no order."""
    def body(*per_day, bad=0):
        good = [envelope(response([hit()]), out_ts=f"{day}T10:00:01.000") for day, n in zip(DAYS, per_day) for _ in range(n)]
        return json.dumps(good + [envelope(input_timestamp="never")] * bad, ensure_ascii=False)
    rows = [(1, 5, body(0, 1, 3)), (1, 1, body(2, 1)), (2, 1, body(3)), (1, 3, "[]"), (2, 6, body(3)), (3, 2, None),
            (3, 4, body(1, 0, 0, bad=2)), (1, 7, body(1)), (4, 7, body(0, 4, bad=1)), (4, 7, "["), (4, 7, None)]
    return [(b, dt.datetime(2025, 3, 12, hour, tzinfo=dt.timezone.utc), text) for b, hour, text in rows]


def _stepwise(rows):
    """Each arrival on its own, in order, over a store held as a dictionary."""
    latest = {}
    for batch, at, text in rows:
        if text is not None:
            latest[at, batch] = max(text, latest.get((at, batch), ""))
        latest.setdefault((at, batch), "")
    store, out = {}, []
    for (at, batch), text in sorted(latest.items()):
        envelopes = json.loads(text) if text not in ("", "[") else []
        if not envelopes:
            out.append((batch, at.replace(tzinfo=None), True, 0, 0, 0, sum(map(len, store.values()))))
            continue
        old, new = store.get(batch, []), [e["output_timestamp"][:10] for e in envelopes if e["input_timestamp"] != "never"]
        store[batch] = new
        out.append((batch, at.replace(tzinfo=None), False, len(old), len(new), len({*old, *new}), sum(map(len, store.values()))))
    return out, store


def test_all_arrivals_at_once_equal_one_after_another(spark, tmp_path):
    rows = _arrivals()
    expected, store = _stepwise(rows)
    read = lambda df: sorted((tuple(r) for r in df.collect()), key=lambda r: (r[1], r[0]))
    assert read(append_batches(spark.createDataFrame(rows, ARRIVAL), f"{tmp_path}/once")) == expected
    cut = dt.datetime(2025, 3, 12, 4, tzinfo=dt.timezone.utc)
    parts = [append_batches(spark.createDataFrame([r for r in rows if (r[1] > cut) == late], ARRIVAL), f"{tmp_path}/twice") for late in (False, True)]
    assert [r for part in parts for r in read(part)] == expected
    for name in ("once", "twice"):
        facts = read_facts(spark, f"{tmp_path}/{name}")
        days = sorted((b, day) for b, own in store.items() for day in own)
        for table in (facts.results, facts.hits, facts.matches):
            assert sorted((r["batch_id"], str(r["date"])) for r in table.select("batch_id", "date").collect()) == days
        assert sorted(r["batch_id"] for r in current_rows(spark, f"{tmp_path}/{name}", "dead_letters").collect()) == [3, 3, 4]
        refused = spark.read.parquet(f"{tmp_path}/{name}/refused")
        assert refused.count() == sum(r[2] for r in expected)


def test_load_without_hits_can_be_read(spark, tmp_path):
    ingest_batches(batches_df(spark, [(1, [envelope()])]), str(tmp_path))
    facts = read_facts(spark, f"{tmp_path}/facts")
    assert (facts.results.count(), facts.hits.count(), facts.matches.count()) == (1, 0, 0)


def test_schemas_are_those_of_the_ingest(spark):
    staged = Ingest(batches_df(spark, []))
    for name, schema in SCHEMAS.items():
        fields = [(f.name, f.dataType) for f in getattr(staged, name).schema]
        assert fields == [(f.name, f.dataType) for f in spark.createDataFrame([], schema).schema]


@pytest.mark.parametrize("first, last", [(dt.date(2025, 3, 2), dt.date(2025, 3, 31)), (dt.date(2025, 3, 16), dt.date(2025, 3, 18))])
def test_nights_one_after_another(spark, small, first, last):
    results = Ingest(spark.read.parquet(f"{small}/screening_batches.parquet")).results.select("date", "resolution", "created_date")
    waiting = sorted(((r["created_date"], r["date"], r["resolution"]) for r in results.collect()), key=lambda r: r[0])
    everything, store, expected = list(waiting), [], []
    for n in range((last - first).days + 1):
        night = first + dt.timedelta(days=n)
        begin, day = dt.datetime.combine(night, dt.time(1, 30)), night - dt.timedelta(days=1)
        new = [r for r in waiting if r[0] < begin]
        waiting, store = waiting[len(new):], store + new
        own = [r[2] for r in store if r[1] == day]
        late = sum(r[1] == day and r[0] >= begin for r in everything)
        left = [r for r in store if r[2] != "empty" or r[1] >= night - dt.timedelta(days=14)]
        expected.append((night, day, len(new), len(own), own.count("empty"), len(own) - own.count("empty"), own.count("review"),
                         late, len(store) - len(left), len(left)))
        store = left
    assert [tuple(r) for r in replay_nights(results, first, last).orderBy("night").collect()] == expected


def test_each_rule_switched_off_alone(spark):
    # Made-up hits: one space is a name, an empty string, a number and a null name are none.
    exclusion = lambda name: {"nameList": name, "phrasesToExclude": ["x"]}
    payments = [[hit(bypass="A")], [hit(bypass="A"), hit(bypass="A")], [hit(bypass="A"), hit(group="part")], [hit(bypass="A", exclusion=exclusion("X"))],
                [hit(exclusion=exclusion("X"))], [hit(exclusion=exclusion("X")), hit()], [hit(group="part", exclusion=exclusion("Y"))],
                [hit(bypass=" "), hit(bypass="B")], [hit(bypass=""), hit(exclusion=exclusion(""))], [hit(exclusion={"nameList": 7})],
                [hit(exclusion={"nameList": None}), hit(group="other", bypass="B", auto=True)], [hit(exclusion=exclusion("A"), auto=True)], []]
    envelopes = [envelope(response(hits)) for hits in payments for _ in range(2)]
    expected = {}
    for hits in payments:
        lists = [h.get("searchCheckResultsExclusionList", {}).get("nameList") for h in hits]
        carried = {("bypass", h["bypassName"]) for h in hits if h.get("bypassName")} | {("exclusion", n) for n in lists if isinstance(n, str) and n}
        for kind, rule in carried:
            changed, count = copy.deepcopy(hits), 0
            for h, name in zip(changed, lists):
                if kind == "bypass" and h.get("bypassName") == rule:
                    del h["bypassName"]
                    count += 1
                elif kind == "exclusion" and name == rule:
                    del h["searchCheckResultsExclusionList"]
                    count += 1
            before, after = reference.payment_resolution(hits), reference.payment_resolution(changed)
            row = expected.setdefault((kind, rule), [0, 0, 0, 0])
            for i, n in enumerate((count, 1, before != after, before != after == "review")):
                row[i] += 2 * n
    found = rule_impact(Ingest(batches_df(spark, [(1, envelopes)])).accepted).collect()
    assert {(r["kind"], r["rule"]): list(r)[2:] for r in found} == expected
    assert found == sorted(found, key=lambda r: (r["kind"], r["rule"]))
