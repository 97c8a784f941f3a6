from itertools import combinations, product

from rarebird.operators import ensembles

MODELS = ["DT", "RF", "GBT", "LR", "LSVC"]


def _all_patterns(spark):
    """All 32 patterns of five votes, one transaction each, label alternating."""
    rows = []
    for i, votes in enumerate(product([0, 1], repeat=5)):
        for m, v in zip(MODELS, votes):
            rows.append((m, i, i % 2, float(v)))
    return spark.createDataFrame(rows, "model string, txn_id long, label int, prediction double")


def test_strict_majority_over_all_patterns(spark):
    df = _all_patterns(spark)
    for k, expected in [(2, 8), (3, 16), (4, 10), (5, 16)]:
        votes = ensembles.majority_vote(df, MODELS[:k])
        assert votes.where("vote = 1").count() == expected


def test_vote_ignores_member_order(spark):
    df = _all_patterns(spark)
    a = {(r.txn_id, r.vote) for r in ensembles.majority_vote(df, ["DT", "RF", "LR"]).collect()}
    b = {(r.txn_id, r.vote) for r in ensembles.majority_vote(df, ["LR", "DT", "RF"]).collect()}
    assert a == b


def test_sweep_has_every_subset_and_equals_separate_votes(spark):
    df = _all_patterns(spark)
    sweep = {r.ensemble: r for r in ensembles.ensemble_sweep(df, MODELS).collect()}
    assert len(sweep) == 26
    assert len(ensembles.subset_table(spark, MODELS[:4]).collect()) == 11
    for size in range(2, 6):
        for combo in combinations(MODELS, size):
            name = " ".join(combo)
            votes = ensembles.majority_vote(df, list(combo)).collect()
            tp = sum(1 for v in votes if v.label == 1 and v.vote == 1)
            fp = sum(1 for v in votes if v.label == 0 and v.vote == 1)
            assert (sweep[name].tp, sweep[name].fp, sweep[name].n) == (tp, fp, 32)
            assert list(sweep[name].members) == list(combo)


def test_missing_member_gives_null_vote_and_alignment_lists_problems(spark):
    rows = [
        ("DT", 1, 1, 1.0), ("RF", 1, 1, 1.0),           # fine
        ("DT", 2, 0, 0.0),                               # RF missing
        ("DT", 3, 0, 1.0), ("DT", 3, 0, 1.0), ("RF", 3, 0, 0.0),  # DT repeated (an exact copy)
        ("DT", 4, 1, 1.0), ("RF", 4, 0, 1.0),           # labels conflict
    ]
    df = spark.createDataFrame(rows, "model string, txn_id long, label int, prediction double")
    votes = {r.txn_id: r for r in ensembles.majority_vote(df.distinct(), ["DT", "RF"]).collect()}
    assert votes[2].vote is None and votes[1].vote == 1 and votes[4].label is None
    problems = {r.txn_id: r for r in ensembles.check_alignment(df, ["DT", "RF"]).collect()}
    assert set(problems) == {2, 3, 4}
    assert problems[2].missing == ["RF"] and problems[3].repeated == ["DT"] and problems[4].conflict


def test_pairwise_agreement_counts(spark):
    rows = [("DT", 1, 1, 1.0), ("RF", 1, 1, 1.0), ("DT", 2, 0, 0.0), ("RF", 2, 0, 1.0), ("DT", 3, 0, 0.0)]
    df = spark.createDataFrame(rows, "model string, txn_id long, label int, prediction double")
    r = ensembles.pairwise_agreement(df, ["DT", "RF"]).first()
    assert (r.model_a, r.model_b, r.common, r.agree, r.both_fraud, r.agreement) == ("DT", "RF", 2, 1, 1, 0.5)
