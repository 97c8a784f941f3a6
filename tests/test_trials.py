from datetime import datetime, timedelta

from rarebird.operators import trials

# One family with three repeats per version: (version, repeat, test_error, exec_time).
# Errors are built from counts on 10,000 test rows so that rates are exact.
CASE = [
    (1, [0.10, 0.20, 0.30], [3, 4, 5]),
    (2, [0.05, 0.10, 0.15], [6, 6, 6]),
    (3, [0.10, 0.10, 0.10], [1, 2, 3]),
    (4, [0.08, 0.10, 0.12], [2, 2, 2]),
]


def _log(spark):
    t0 = datetime(2026, 4, 1)
    rows = []
    for version, errors, times in CASE:
        for rep, (err, secs) in enumerate(zip(errors, times), start=1):
            wrong = int(round(err * 10000))
            tp, fn, fp, tn = 5000 - wrong, wrong, 0, 5000
            params = {"maxDepth": str(version)}
            rows.append((1, "DT", version, rep, params, 10000, tp, fp, fn, tn, float(secs),
                         t0 + timedelta(minutes=version * 10 + rep), None))
    # A failed earlier attempt and a later failed retry of another key.
    rows.append((1, "DT", 1, 1, {"maxDepth": "1"}, None, None, None, None, None, None, t0, "boom\nstack"))
    rows.append((1, "DT", 2, 2, {"maxDepth": "2"}, None, None, None, None, None, None,
                 t0 + timedelta(days=1), "late failure\nmore"))
    schema = ("run_id long, family string, version int, repeat int, params map<string,string>, n long, tp long, "
              "fp long, fn long, tn long, exec_time double, logged_at timestamp, error string")
    return spark.createDataFrame(rows, schema)


def test_summary_best_and_family_statistics(spark):
    log = _log(spark)
    summary = {r.version: r for r in trials.summarize_trials(log).collect()}
    assert abs(summary[1].test_error_mean - 0.2) < 1e-12 and abs(summary[1].test_error_stdev - 0.1) < 1e-12
    assert abs(summary[1].exec_time_mean - 4.0) < 1e-12 and abs(summary[1].exec_time_stdev - 1.0) < 1e-12
    assert summary[3].test_error_stdev == 0.0
    best = trials.best_configuration(trials.summarize_trials(log), log).first()
    assert best.version == 3 and best.params == {"maxDepth": "3"}
    fam = {r.metric: r for r in trials.summarize_families(trials.summarize_trials(log)).collect()}
    assert abs(fam["test_error"].mean - 0.125) < 1e-12 and abs(fam["test_error"].stdev - 0.05) < 1e-12
    assert abs(fam["exec_time"].mean - 3.5) < 1e-12 and abs(fam["exec_time"].stdev - 1.9148542155) < 1e-9


def test_failed_and_latest_attempts(spark):
    log = _log(spark)
    failed = {(r.version, r.repeat): r for r in trials.failed_trials(log).collect()}
    assert set(failed) == {(2, 2)}
    assert failed[(2, 2)].first_line == "late failure" and failed[(2, 2)].attempts == 2
    assert trials.current_trials(log).count() == 12


def test_missing_and_status(spark):
    runs = spark.createDataFrame(
        [(1, 1, 3, 1234, ["DT"], datetime(2026, 4, 1), None, "a", "h", None)],
        "run_id long, dataset_code int, multiplier int, split_seed int, families array<string>, "
        "started_at timestamp, ended_at timestamp, launched_by string, host string, notes string",
    )
    log = _log(spark)
    missing = trials.missing_trials(runs, log)
    assert missing.count() == 18 * 3 - 12
    status = trials.run_status(runs, log).first()
    assert (status.expected, status.done, status.failed, status.complete, status.ended) == (54, 12, 0, False, False)
