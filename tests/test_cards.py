"""Card histories and alerts against a plain loop over made-up transactions."""

import os
import random

import pytest

from rarebird.operators.history import card_history
from rarebird.sources.tables import CARD_TXN_SCHEMA
from rarebird.streaming import card_alerts


def _rows(seed=2):
    """(txn_id, time, amount) and (txn_id, card_id): ties in a second, unknown cards and amounts, copies and a busy card."""
    rng = random.Random(seed)
    txns = [(k, float(rng.choice([rng.randint(0, 9_000), rng.randint(0, 200_000)])), rng.choice([None, 0.0, rng.randint(1, 9999) / 100]))
            for k in range(400)]
    cards = [(k, rng.choice([1, 1, 1, 2, 3, 4, 5, None])) for k in range(390)]
    txns += [(900 + k, 86_400.0 * k, 5.0) for k in range(3)] + [(910, 3600.0, None), (911, 0.0, 0.0)]
    cards += [(900, 77), (901, 77), (902, 77), (910, 78), (911, 78)]
    return txns, cards


def _history(txns, cards):
    card = dict(cards)
    result = {}
    for txn, time, amount in txns:
        mine = card.get(txn)
        past = [(t, a) for other, t, a in txns if mine is not None and card.get(other) == mine and t < time]
        if mine is None:
            result[txn] = (None,) * 5
            continue
        day = [a for t, a in past if t >= time - 86_400]
        known = [a for _, a in past if a is not None]
        mean = sum(known) / len(known) if known else None
        result[txn] = (
            sum(t >= time - 3_600 for t, _ in past), len(day), pytest.approx(sum(a or 0 for a in day)),
            time - max(t for t, _ in past) if past else None,
            pytest.approx(amount / mean) if mean and amount is not None else None,
        )
    return result


def test_card_history_equals_a_loop_over_all_earlier_uses(spark):
    txns, cards = _rows()
    got = card_history(
        spark.createDataFrame(txns + txns[:40], "txn_id long, time double, amount double").repartition(4),
        spark.createDataFrame(cards + cards[:40], "txn_id long, card_id long"),
    ).collect()
    want = _history(txns, cards)
    assert len(got) == len(txns)
    for r in got:
        assert tuple(r)[3:] == want[r.txn_id], r


@pytest.mark.parametrize("seed,batches", [(1, 1), (2, 5), (3, 9)])
def test_alerts_are_the_same_in_any_order_and_after_restarts(spark, scratch, seed, batches):
    txns, cards = _rows()
    want = {t: h[0] + 1 for t, h in _history(txns, cards).items() if h[0] is not None and h[0] >= 2}
    arrivals = txns + txns[:60]
    random.Random(seed).shuffle(arrivals)
    links = spark.createDataFrame(cards + cards[:40], "txn_id long, card_id long")
    source, out = (os.path.join(scratch, f"alerts_{part}_{seed}") for part in ("in", "out"))
    empty = [None] * 28
    for k in range(batches):
        rows = [(t, 1, time, *empty, amount, 0, None) for t, time, amount in arrivals[k::batches]]
        spark.createDataFrame(rows, CARD_TXN_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        if k % 2 == 0:  # stops and starts again, with one or two new files
            card_alerts.card_alerts(spark, source, links, out, max_files=1)
    card_alerts.card_alerts(spark, source, links, out, max_files=1)
    got = card_alerts.read_alerts(spark, out).collect()
    assert len(got) == len(want) and {r.txn_id: r.uses_1h for r in got} == want


def test_a_late_transaction_corrects_alerts_already_written(spark):
    columns = "txn_id long, card_id long, time double"
    known = spark.createDataFrame([(1, 7, 0.0), (2, 7, 100.0), (3, 7, 3700.0), (4, 8, 50.0)], columns)
    late = spark.createDataFrame([(9, 7, 90.0)], columns)
    got = {r.txn_id: r.uses_1h for r in card_alerts.raised_alerts(late, known, 3).collect()}
    assert got == {2: 3}
    got = {r.txn_id: r.uses_1h for r in card_alerts.raised_alerts(late, known, 2).collect()}
    assert got == {9: 2, 2: 3}
