import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from rarebird.operators import models
from rarebird.operators.features import assemble_features
from rarebird.operators.splitting import is_train
from rarebird.plans import modeling
from rarebird.sources.tables import COMPONENTS


def _planted(spark, n=400):
    """Synthetic rows (made up for the test) with a signal planted in v1..v3."""
    rows = []
    for i in range(n):
        label = 1 if i % 2 == 0 else 0
        vals = [((i * 37 + k * 11) % 101) / 101.0 for k in range(28)]
        for k in range(3):
            vals[k] = vals[k] * 0.5 + 0.5 * label
        rows.append((i, *vals, label))
    schema = "txn_id long, " + ", ".join(f"{c} double" for c in COMPONENTS) + ", label int"
    return spark.createDataFrame(rows, schema)


def test_tree_matches_a_direct_spark_fit(spark):
    data = assemble_features(_planted(spark)).withColumn("is_train", is_train())
    train, test = data.where("is_train"), data.where("not is_train")
    ours = models.score(models.fit("DT", train, {"impurity": "gini", "maxDepth": 5, "maxBins": 32}), test, "DT")
    direct = DecisionTreeClassifier(maxDepth=5, maxBins=32, impurity="gini").fit(train).transform(test)
    a = {(r.txn_id, r.prediction) for r in ours.collect()}
    b = {(r.txn_id, int(r.prediction)) for r in direct.collect()}
    assert a == b


def test_boosted_regression_losses_cut_at_zero(spark):
    data = assemble_features(_planted(spark)).withColumn("is_train", is_train())
    train, test = data.where("is_train"), data.where("not is_train")
    for loss in ["squared", "absolute"]:
        model = models.fit_boosted_regression(train, loss, 3, 32, 10)
        out = models.score_boosted_regression(model, test)
        acc = out.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        assert acc > 0.6


def test_forest_trees_grow_on_bootstrap_samples(spark):
    # some labels are flipped, so that no single split is best for every sample
    flipped = F.when(F.col("txn_id") % 7 == 0, 1 - F.col("label")).otherwise(F.col("label"))
    data = assemble_features(_planted(spark).withColumn("label", flipped)).coalesce(1)
    model = models.fit("RF", data, {"numTrees": 5, "maxDepth": 3, "featureSubsetStrategy": "all"})
    assert model.getBootstrap() and model.getSubsamplingRate() == 1.0
    # with all features allowed at every node, only different samples can make the trees differ
    assert len({t.toDebugString.split("\n", 1)[1] for t in model.trees}) > 1
    again = models.fit("RF", data, {"numTrees": 5, "maxDepth": 3, "featureSubsetStrategy": "all"})
    assert again.toDebugString.split("\n", 1)[1] == model.toDebugString.split("\n", 1)[1]


def test_trees_of_an_ensemble_are_wrapped_only_when_asked_for(spark):
    data = assemble_features(_planted(spark, 60)).coalesce(1)
    for family, size in (("RF", {"numTrees": 3}), ("GBT", {"maxIter": 3})):
        model = models.fit(family, data, {**size, "maxDepth": 2})
        assert "trees" not in vars(model)
        assert len(model.trees) == model.getNumTrees == 3 and model.trees[0].depth <= 2


def test_settings_replace_defaults_and_unknown_names_fail(spark, sf001):
    rows = modeling.configured_classifier(spark, sf001).collect()
    assert all(r.flagged == (r.fraud_share > 0.5) for r in rows)
    renamed = modeling.configured_classifier(spark, sf001, "LR", {"labelCol": "truth", "featuresCol": "x", "maxIter": 5})
    assert renamed.columns == ["txn_id", "label", "prediction", "fraud_share"] and renamed.count() == len(rows)
    plain = modeling.configured_classifier(spark, sf001, settings={}).select("txn_id", "label", "prediction")
    assert sorted(plain.collect()) == sorted(modeling.decision_tree(spark, sf001).collect())
    with pytest.raises(TypeError):
        models.estimator("DT", {"numTrees": 5})
