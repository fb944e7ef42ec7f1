from types import SimpleNamespace

import numpy as np
import pytest

from riskloom.plans import models, regression


def test_partial_dependence_grid_is_even_and_not_rounded(spark, tiny_dir):
    rows = models.partial_dependence(spark, tiny_dir).collect()
    data, _ = models.boosting_data(spark, tiny_dir)
    test = data.where("split = 'test'").select("user_age", "payout_type").collect()
    ages = sorted({r.user_age for r in test if r.user_age is not None})
    got = sorted(float(r.value) for r in rows if r.feature == "user_age")
    assert got == pytest.approx(ages if len(ages) <= 20 else list(np.linspace(ages[0], ages[-1], 20)))
    assert {r.value for r in rows if r.feature == "payout_type"} == {r.payout_type for r in test} - {None}


def test_a_damaged_model_is_an_error(spark, tiny_dir, tmp_path):
    path = tmp_path / "model"
    path.mkdir()
    assert not models.model_exists(spark, str(path)) and not models.model_exists(spark, str(tmp_path / "none"))
    (path / "part-0").write_text("not a model; made up for the test")
    with pytest.raises(Exception):
        models.train_or_load_model(spark, tiny_dir, str(path))
    assert (path / "part-0").exists()


def test_fold_summary(spark):
    folds = spark.createDataFrame([(1, 5, 2.0), (2, 5, 4.0)], "fold int, rows bigint, rmse double")
    assert tuple(regression.summarise_folds(folds).first()) == (2, 3.0, 1.0)


def test_training_texts_are_dealt_out_by_their_number(spark, monkeypatch):
    parts = []
    monkeypatch.setattr(models, "text_pipeline", lambda: SimpleNamespace(fit=lambda train: parts.append(train.rdd.getNumPartitions())))
    rows = spark.range(0, 100, 1, 1).selectExpr("id AS object_id", "id % 2 AS label", "'some text' AS text", "'train' AS split")
    models.fit_text_model(rows, task_rows=10)
    models.fit_text_model(rows, task_rows=100)
    assert parts == [10, 1]
