"""Test model fitting and scoring on simulated stays with known hazards."""

from __future__ import annotations

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql.functions import ceil, col, explode, expr, lit, when

from aftercare.models import blocks, trees
from aftercare.models.boosted import (
    CATEGORY_FEATURES,
    SCORE_COLUMN,
    BoostedWeibull,
    TreePreprocessor,
    fit_boosted_weibull,
)
from aftercare.models.cox import efron_nodes, fit_cox
from aftercare.models.documents import from_document, to_document
from aftercare.models.features import Imputer, select_features
from aftercare.models.logistic import fit_logistic
from aftercare.models.weibull import fit_weibull
from aftercare.operators import scoring
from aftercare.operators.gold import LABEL_COLUMNS
from aftercare.session import create_local_df
from aftercare.settings import BoostingSettings, DischargeOptions
from aftercare.tasks import READMISSION
from tests import brute_force
from tests.comparison import collect_sorted_rows

FEATURES = ["age", "hr_mean", "icd10_chap_09"]
IMPUTER = Imputer(dict.fromkeys([*FEATURES, "constant"], 0.0))
DISCHARGE_LOCATIONS = DischargeOptions().locations
TRUE_SHAPE = 1.4


@pytest.fixture(scope="module")
def simulated() -> pd.DataFrame:
    rng, row_count = np.random.default_rng(11), 4_000
    pdf = pd.DataFrame(
        {
            "hadm_id": np.arange(row_count),
            "split": rng.choice(["train", "val", "test"], row_count, p=[0.6, 0.2, 0.2]),
            "age": rng.uniform(20, 90, row_count),
            "hr_mean": rng.normal(80, 15, row_count),
            "icd10_chap_09": rng.integers(0, 2, row_count),
            "constant": 0.1,
            "discharge_location": rng.choice(DISCHARGE_LOCATIONS, row_count),
        }
    )
    pdf["true_score"] = (
        (pdf.age - 55) / 25
        + abs(pdf.hr_mean - 80) / 15
        - (pdf.discharge_location == "SNF")
    )
    days_to_event = 70 * (rng.exponential(size=row_count) / np.exp(pdf.true_score)) ** (
        1 / TRUE_SHAPE
    )
    return pdf.assign(
        time=np.minimum(days_to_event, 30), event=(days_to_event <= 30).astype(int)
    )


@pytest.fixture(scope="module")
def stays(spark, simulated):
    return spark.createDataFrame(simulated).repartition(3)


def assemble_scaled_features(spark, stays_pdf, ddof):
    scaled_pdf = stays_pdf.copy()
    scaled_pdf[FEATURES] = brute_force.standardise(stays_pdf[FEATURES].to_numpy(), ddof)
    scaled_pdf["weight"] = len(scaled_pdf) / (
        2 * scaled_pdf.groupby("event").event.transform("size")
    )
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        spark.createDataFrame(scaled_pdf)
    )


def test_feature_selection_filters_by_type_and_prevents_label_leakage(spark):
    schema = (
        "hadm_id bigint, age int, race string, gender string, weight decimal(5, 1), smoker boolean, dischtime date, "
        "admityear int, event_flag_mortality int, days_to_death double, readmission_event_30d int, note_emb_001 double"
    )
    df = create_local_df(spark, [], schema)
    assert select_features(df) == ["gender", "age", "weight", "smoker", "note_emb_001"]
    with pytest.raises(ValueError, match="mortality_event_12m"):
        select_features(df, LABEL_COLUMNS)


def test_missing_values_and_columns_are_imputed_from_training_data(spark):
    rows = [
        ("m", 1.0, None, 1),
        ("F", 2.0, None, 1),
        (" F", float("nan"), None, 1),
        (None, 10.0, None, None),
    ]
    train_df = create_local_df(
        spark, rows, "gender string, age double, hr_mean double, icd10_chap_01 int"
    )
    imputer = Imputer.fit(train_df, select_features(train_df))
    assert imputer.fill_values == {
        "gender": 0.5,
        "age": 2,
        "hr_mean": 0,
        "icd10_chap_01": 0,
    }
    inference_df = create_local_df(spark, [(1, "77"), (2, "old")], "id int, age string")
    assert collect_sorted_rows(imputer.align(inference_df, ["id"])) == [
        (1, "gender,hr_mean,icd10_chap_01", 0.5, 77, 0, 0),
        (2, "gender,hr_mean,icd10_chap_01", 0.5, 2, 0, 0),
    ]


def test_cox_fit_maximises_objective_with_tree_aggregation(
    stays, simulated, monkeypatch
):
    monkeypatch.setattr(blocks, "MERGE_FAN_IN", 2)
    predictor = fit_cox(stays, IMPUTER, "time", "event", horizon_days=30).predictor
    assert predictor.ratios()[-1] == ("constant", 0.1, 0, 1)
    x = brute_force.standardise(simulated[IMPUTER.features].to_numpy(), ddof=1)
    outcomes = np.ceil(simulated.time.to_numpy()), simulated.event.to_numpy()
    brute_force.assert_maximum(
        brute_force.cox_objective, np.array(predictor.coefficients), x, *outcomes
    )


@pytest.mark.parametrize("ties", [1, 2, 999, 3_000_000])
def test_efron_nodes_approximate_exact_sum_over_ties(ties):
    nodes, weights = efron_nodes(ties)
    assert len(nodes) < 20_000
    assert weights @ np.log(1.001 - nodes) == pytest.approx(
        np.log(1.001 - np.arange(ties) / ties).sum(), rel=1e-11
    )


def test_logistic_fit_matches_spark_ml(spark, stays, simulated):
    estimator = LogisticRegression(
        labelCol="event",
        weightCol="weight",
        regParam=1 / len(simulated),
        standardization=False,
        tol=1e-12,
    )
    expected = estimator.fit(assemble_scaled_features(spark, simulated, ddof=0))
    predictor = fit_logistic(stays, IMPUTER, "event").predictor
    assert predictor.coefficients == pytest.approx(
        [*expected.coefficients, 0], abs=1e-6
    )
    assert predictor.intercept == pytest.approx(expected.intercept, abs=1e-6)


def test_weibull_fit_matches_spark_ml(spark, stays, simulated):
    estimator = AFTSurvivalRegression(labelCol="time", censorCol="event", tol=1e-12)
    expected = estimator.fit(assemble_scaled_features(spark, simulated, ddof=1))
    model = fit_weibull(stays, IMPUTER, "time", "event")
    assert model.log_scale.coefficients == pytest.approx(
        [*expected.coefficients, 0], abs=1e-6
    )
    assert (model.log_scale.intercept, model.shape) == pytest.approx(
        (expected.intercept, 1 / expected.scale)
    )


@pytest.mark.parametrize("condition", ["false", "hadm_id < 9", "event = 0"])
def test_fit_returns_none_with_too_few_rows_or_no_events(stays, condition):
    train_df = stays.where(condition)
    assert fit_cox(train_df, IMPUTER, "time", "event", horizon_days=30) is None
    assert fit_logistic(train_df, IMPUTER, "event") is None
    assert fit_weibull(train_df, IMPUTER, "time", "event") is None


def test_missing_label_raises_error_with_column_name(stays):
    with pytest.raises(ValueError, match="missing from the training table: time"):
        fit_cox(stays.drop("time"), IMPUTER, "time", "event", horizon_days=30)


@pytest.fixture(scope="module")
def gold(stays):
    missing_columns = {
        name: lit(None).cast("string")
        for name in CATEGORY_FEATURES
        if name not in stays.columns
    }
    label_columns = {
        name: col("event" if "event" in name else "time") for name in LABEL_COLUMNS
    }
    return stays.withColumns(missing_columns | label_columns).drop(
        "time", "event", "true_score"
    )


@pytest.fixture(scope="module")
def tree_inputs(gold):
    return TreePreprocessor.fit(gold.where("split = 'train'"))


@pytest.fixture(scope="module")
def boosted(gold, tree_inputs):
    return fit_boosted_weibull(gold, tree_inputs, READMISSION)


def test_boosted_model_approximates_true_hazard_on_test_split(boosted, stays):
    test_pdf = boosted.score(stays.where("split = 'test'"), "risk").toPandas()
    oracle_c_index = brute_force.c_index(
        test_pdf.time, test_pdf.event, test_pdf.true_score
    )
    assert (
        brute_force.c_index(test_pdf.time, test_pdf.event, test_pdf.risk)
        > oracle_c_index - 0.02
    )
    assert test_pdf.risk.mean() == pytest.approx(test_pdf.event.mean(), abs=0.04)
    assert boosted.curve.shape == pytest.approx(TRUE_SHAPE, abs=0.15)
    assert len(boosted.ensemble.trees) > 20


def test_what_if_identifies_lower_risk_discharge_option(boosted, gold):
    what_if_pdf = scoring.score_what_if(
        gold.where("discharge_location = 'HOME'"), [boosted], DISCHARGE_LOCATIONS
    ).toPandas()
    by_option = what_if_pdf.set_index("discharge_option")
    assert by_option.loc["HOME"].is_current.all()
    assert not by_option.loc["HOME", ["risk_change", "rmst_change"]].to_numpy().any()
    assert (by_option.loc["SNF"].risk_change < 0).all()
    assert (by_option.loc["SNF"].rmst_change > 0).all()


def test_reloaded_model_scores_unseen_categories_and_nulls(spark, boosted):
    loaded_model = from_document(
        BoostedWeibull, json.loads(json.dumps(to_document(boosted)))
    )
    df = create_local_df(
        spark,
        [(1, None, "MOON"), (2, None, None)],
        "id int, age double, discharge_location string",
    )
    (_, unseen_risk), (_, missing_risk) = scores = collect_sorted_rows(
        loaded_model.score(df, "risk"), "id", "risk"
    )
    assert 0 < unseen_risk == missing_risk < 1
    assert scores == collect_sorted_rows(boosted.score(df, "risk"), "id", "risk")


def test_trees_are_independent_of_test_split_partitioning_and_checkpointing(
    gold, tree_inputs, boosted, monkeypatch
):
    monkeypatch.setattr(trees, "MAX_UNSTORED_TREES", 4)
    # Without a validation split, the number of trees equals the early stopping patience.
    train_df = gold.where("split = 'train'").repartition(3)
    monkeypatch.setattr("aftercare.models.boosted._MIN_ROWS_PER_TASK", 1)
    refitted_model = fit_boosted_weibull(
        train_df, tree_inputs, READMISSION, BoostingSettings(patience=16)
    )
    for tree, expected_tree in zip(
        refitted_model.ensemble.trees, boosted.ensemble.trees[:16], strict=True
    ):
        assert tree.levels == expected_tree.levels
        assert tree.values == pytest.approx(expected_tree.values)


def test_each_tree_fits_residuals_of_previous_trees(gold, tree_inputs):
    train_df = gold.where("split = 'train'")
    settings = BoostingSettings(max_depth=2, row_share=1.0, patience=4)
    ensemble = fit_boosted_weibull(
        train_df, tree_inputs, READMISSION, settings
    ).ensemble
    arrow_table = train_df.select(
        tree_inputs.vector(train_df),
        ceil(READMISSION.time_column),
        READMISSION.event_column,
    ).toArrow()
    bins = ensemble.binning.bins(arrow_table[0].combine_chunks())
    day = arrow_table[1].to_numpy()
    event = arrow_table[2].to_numpy()
    hazard = np.ones(len(arrow_table))
    for tree in ensemble.trees:
        expected_events = hazard * sum(
            (day >= t) * event[day == t].sum() / hazard[day >= t].sum()
            for t in set(day)
        )
        residual, weight = (
            np.bincount(tree.leaves(bins), values, 4)
            for values in (event - expected_events, expected_events)
        )
        assert tree.values == pytest.approx(
            settings.learning_rate * residual / (weight + trees.LEAF_L2_PENALTY)
        )
        hazard *= np.exp(tree.predict(bins))


def test_boosted_model_learns_rare_category_of_high_cardinality_feature(gold):
    is_rare = expr("hadm_id % 200 = 0")
    train_df = gold.withColumns(
        {
            "split": lit("train"),
            "insurance": when(is_rare, "RARE").otherwise(
                expr("concat('PLAN ', hadm_id % 39)")
            ),
            "race": expr("concat('GROUP ', hadm_id % 301)"),
            READMISSION.event_column: when(is_rare, 1).otherwise(
                expr("int(pmod(hash(hadm_id), 3) = 0)")
            ),
            READMISSION.time_column: lit(30.0),
        }
    )
    preprocessor = TreePreprocessor.fit(train_df)
    assert (
        len(preprocessor.levels["insurance"]),
        len(preprocessor.levels["race"]),
    ) == (40, 301)
    model = fit_boosted_weibull(
        train_df,
        preprocessor,
        READMISSION,
        BoostingSettings(max_depth=1, feature_share=1.0, patience=2),
    )
    mean_risks = dict(
        model.score(train_df, "risk").groupBy("insurance").avg("risk").collect()
    )
    assert mean_risks.pop("RARE") > 1.05 * max(mean_risks.values())


def test_feature_vector_is_assembled_before_scoring_udf(boosted, gold, capsys):
    scored_df = boosted.with_score_and_risk(gold, "risk")
    scored_df.select("hadm_id", "risk").explain()
    (udf_node,) = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "ArrowEvalPython" in line
    ]
    assert "hr_mean" not in udf_node
    assert scored_df.columns == [*gold.columns, SCORE_COLUMN, "risk"]
    expected = gold.withColumn(
        SCORE_COLUMN, boosted.ensemble.score(boosted.inputs.vector(gold))
    )
    assert collect_sorted_rows(
        scored_df, "hadm_id", SCORE_COLUMN
    ) == collect_sorted_rows(expected, "hadm_id", SCORE_COLUMN)


@pytest.mark.parametrize(
    ("levels", "arrays"), [({}, 1), ({"discharge_location": ["SNF", "HOME"]}, 2)]
)
def test_multi_model_scoring_uses_one_udf_pass_and_reuses_feature_vectors(
    boosted, gold, capsys, levels, arrays
):
    preprocessor = replace(boosted.inputs, levels=boosted.inputs.levels | levels)
    mortality_model = replace(boosted, task_name="mortality", inputs=preprocessor)
    scored_df = scoring.with_risks(gold, [boosted, mortality_model])
    scored_df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("ArrowEvalPython"), plan.count("Generate")) == (1, arrays)
    expected = mortality_model.score(
        boosted.score(gold, "readmission_risk"), "mortality_risk"
    )
    assert scored_df.columns == expected.columns
    assert collect_sorted_rows(
        scored_df, "hadm_id", *scored_df.columns[-2:]
    ) == collect_sorted_rows(expected, "hadm_id", *scored_df.columns[-2:])


def test_what_if_uses_one_udf_pass_and_matches_per_option_scoring(
    boosted, gold, capsys
):
    options = [*DISCHARGE_LOCATIONS, "MOON"]
    columns = ["hadm_id", "discharge_option", "risk"]
    stays_df = gold.withColumn(
        "discharge_location", expr("IF(hadm_id % 9 = 0, NULL, discharge_location)")
    )
    what_if_df = scoring.score_what_if(stays_df, [boosted], options)
    what_if_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    exploded_df = stays_df.withColumn("discharge_option", explode(lit(options)))
    expected = boosted.score(
        exploded_df.withColumn("discharge_location", col("discharge_option")), "risk"
    )
    assert sorted(what_if_df.select(columns).collect()) == sorted(
        expected.select(columns).collect()
    )
