"""Tests for fitting, saving, evaluating and importing the probability of default (PD) model."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, lit

from loanrisk.models import features
from loanrisk.plans import expected_loss, model_data, training, validation
from loanrisk.plans.shared import Scorer, read_panel_features
from loanrisk.schemas import (
    CATEGORICAL_FEATURES,
    FEATURES,
    MACRO_INDICATORS,
    LABEL_COLUMN,
    NUMERIC_FEATURES,
)
from loanrisk.sources.inputs import Inputs
from loanrisk.streaming.runner import append_to_table
from tests.compare import assert_same_rows, query, read_single_csv, read_single_json
from tests.scores import is_within_binomial_tolerance, min_log_loss, log_loss, roc_auc
from tests.tables import make_arrival, make_loan_history, write_inputs


def collect_features_and_labels(spark, input_dir):
    vectors_pdf = model_data.feature_vectors(spark, input_dir).toPandas()
    return np.stack(vectors_pdf.features), vectors_pdf[LABEL_COLUMN].to_numpy()


@pytest.fixture(scope="module")
def odd_features(spark, odd_dir):
    return read_panel_features(Inputs(spark, odd_dir))


@pytest.fixture(scope="module")
def mllib_model(odd_features):
    """Fit a reference PD model using only built-in MLlib stages."""
    index_cols = [f"{name}_index" for name in CATEGORICAL_FEATURES]
    imputed_cols = [f"{name}_filled" for name in NUMERIC_FEATURES]
    stages = [
        StringIndexer(
            inputCols=CATEGORICAL_FEATURES, outputCols=index_cols, handleInvalid="keep"
        ),
        Imputer(inputCols=NUMERIC_FEATURES, outputCols=imputed_cols),
        VectorAssembler(inputCols=imputed_cols + index_cols, outputCol="features"),
        LogisticRegression(labelCol=LABEL_COLUMN, maxIter=5),
    ]
    return Pipeline(stages=stages).fit(features.normalize_categories(odd_features))


@pytest.mark.parametrize("folder_fixture", ["sample_dir", "odd_dir"])
def test_coefficients_minimize_log_loss(spark, request, folder_fixture):
    input_dir = request.getfixturevalue(folder_fixture)
    rows = (
        training.pd_model_coefficients(spark, input_dir)
        .orderBy("feature_position")
        .collect()
    )
    assert [row.feature for row in rows] == ["intercept", *FEATURES]

    vectors, labels = collect_features_and_labels(spark, input_dir)
    intercept, *weights = (row.coefficient for row in rows)
    pds = 1 / (1 + np.exp(-(vectors @ weights + intercept)))
    assert log_loss(labels, pds) == pytest.approx(
        min_log_loss(vectors, labels), abs=1e-4
    )


def test_saved_model_scores_match_fitted_model(spark, odd_dir, tmp_path):
    scored = training.pd_model_roundtrip(spark, odd_dir, tmp_path).toPandas()
    assert scored.pd.equals(scored.pd_before_save)
    min_loss = min_log_loss(*collect_features_and_labels(spark, odd_dir))
    assert log_loss(scored[LABEL_COLUMN], scored.pd) == pytest.approx(
        min_loss, abs=1e-4
    )

    inputs_with_model = Inputs(spark, odd_dir, model_dir=tmp_path / "model")
    rescored = expected_loss.record_expected_loss(spark, inputs_with_model).drop(
        "reporting_month"
    )
    assert_same_rows(
        rescored.collect(), scored[rescored.columns].itertuples(index=False)
    )


def test_training_writes_predictive_model_and_consistent_reports(
    spark, large_dir, tmp_path
):
    metrics = training.train_pd_model(spark, large_dir, tmp_path).first()
    panel = query(
        large_dir, f"SELECT {LABEL_COLUMN}, -borrower_credit_score FROM records"
    )
    assert is_within_binomial_tolerance(metrics.train_rows, len(panel), 0.075)
    assert is_within_binomial_tolerance(metrics.test_rows, len(panel), 0.025)
    assert metrics.eval_split == "test"
    assert metrics.tp + metrics.fp + metrics.tn + metrics.fn == metrics.test_rows
    credit_score_auc = roc_auc(*zip(*(row for row in panel if row[1] is not None)))
    assert metrics.area_under_curve > credit_score_auc - 0.03

    assert read_single_json(tmp_path / "model_metrics") == metrics.asDict()
    counts = read_single_json(tmp_path / "sample_counts")
    assert (
        counts["serious_rows"] + counts["other_rows"]
        == metrics.train_rows + metrics.test_rows
    )
    confusion_matrix = read_single_csv(tmp_path / "confusion_matrix")
    assert sum(int(cell["row_count"]) for cell in confusion_matrix) == metrics.test_rows
    assert len(read_single_csv(tmp_path / "predictions_sample")) == min(
        metrics.test_rows, 10_000
    )
    coefficients = read_single_csv(tmp_path / "model_coefficients")
    assert [row["feature"] for row in coefficients] == ["intercept", *FEATURES]


def test_fit_handles_all_null_features(spark, tmp_path):
    rows = make_loan_history("a", [0, 0, 0, 3], dti=None, channel=None)
    scored = training.pd_model_roundtrip(
        spark, write_inputs(tmp_path, loan_months=rows)
    )
    assert [row.pd for row in scored.collect()] == pytest.approx([0.25] * 4)


def test_error_lists_missing_feature_columns(odd_features):
    with pytest.raises(ValueError, match="absent: channel, ltv_band"):
        features.normalize_categories(odd_features.drop("channel", "ltv_band"))


def test_category_indexes_match_mllib(spark, odd_dir, mllib_model):
    expected = [
        (feature, category, index)
        for feature, categories in zip(
            CATEGORICAL_FEATURES, mllib_model.stages[0].labelsArray
        )
        for index, category in enumerate(categories)
    ]
    indexes = model_data.index_categories(spark, odd_dir).dropna().drop("row_count")
    assert_same_rows(indexes.collect(), expected)


def test_imported_mllib_model_produces_same_pds(
    spark, odd_dir, odd_features, mllib_model, tmp_path
):
    mllib_model.save(str(tmp_path / "model"))
    predictions = mllib_model.transform(features.normalize_categories(odd_features))
    expected = predictions.select("record_id", vector_to_array(col("probability"))[1])
    scored = expected_loss.score_loan_records(
        spark, Inputs(spark, odd_dir, tmp_path / "model")
    )
    assert_same_rows(scored.select("record_id", "pd").collect(), expected.collect())


@pytest.mark.parametrize("padding", [0, 2_000])
def test_terms_for_same_category_are_summed_at_any_model_size(spark, tmp_path, padding):
    terms = [
        ("channel", "R", 1.0, 0.0),
        ("channel", "R", 0.5, 0.0),
        ("channel", None, -1.0, 0.0),
    ]
    terms += [("property_state", str(i), 0.0, 0.0) for i in range(padding)]
    rows = make_loan_history("a", [0]) + make_loan_history("b", [0], 2, channel=None)
    input_dir = write_inputs(tmp_path, loan_months=rows, pd_model_terms=terms)
    scored = Scorer.load(spark, input_dir).whole_panel().select("loan_id", "log_odds")
    assert_same_rows(scored.collect(), [("a", 1.5), ("b", -1.0)])


def test_training_options_propagate_to_saved_model(spark, odd_dir, tmp_path):
    options = {
        "sample_fraction": 1.0,
        "drop_unknown_status": True,
        "null_as_missing": True,
    }
    metrics = training.train_pd_model(spark, odd_dir, tmp_path, **options).first()
    known_status_count = query(
        odd_dir, "SELECT count(current_loan_delinquency) FROM records"
    )
    assert [(metrics.train_rows + metrics.test_rows,)] == known_status_count

    arrivals = [
        make_arrival(arrival_id, "a", "2025-04-01 09:00:00", channel=channel)
        for arrival_id, channel in enumerate([None, "NA", "unseen"])
    ]
    inputs = Inputs(
        spark, write_inputs(tmp_path / "in", loan_arrivals=arrivals), tmp_path / "model"
    )
    null, missing, unseen = sorted(
        training.export_portable_model(spark, inputs).collect()
    )
    assert null.pd == missing.pd != unseen.pd


def test_exported_model_scores_batch_and_streaming_inputs(spark, odd_rows, tmp_path):
    special_chars = "it's \\ ${x} __THIS__"
    extra_rows = {
        "pd_model_terms": [("channel", special_chars, 2.0, 0.0)],
        "loan_arrivals": [
            make_arrival(-1, "a", "2025-04-01 09:00:00", channel=special_chars)
        ],
    }
    tables = {name: rows + extra_rows.get(name, []) for name, rows in odd_rows.items()}
    input_dir = write_inputs(tmp_path / "in", **tables)
    output_dir = tmp_path / "out"
    expected_sql = (
        "SELECT DISTINCT arrival_id, loan_id, pd, prediction FROM scored_arrivals"
    )
    scored = training.export_portable_model(spark, input_dir, output_dir)
    assert_same_rows(scored.collect(), query(input_dir, expected_sql))

    null_macro_cols = dict.fromkeys(MACRO_INDICATORS, lit(None).cast("double"))
    stream = (
        Inputs(spark, input_dir).stream("loan_arrivals").withColumns(null_macro_cols)
    )
    predictions = PipelineModel.load(str(output_dir / "portable_model")).transform(
        stream
    )
    written_df = append_to_table(
        predictions.select("prediction"),
        str(output_dir / "rows"),
        output_dir / "progress",
    )
    assert written_df.dropna().count() == len(tables["loan_arrivals"])


def test_metrics_match_mllib(spark, odd_dir):
    scored = Scorer.load(spark, odd_dir).whole_panel()
    scored = scored.selectExpr(
        f"{LABEL_COLUMN} AS label", "double(prediction) AS prediction", "pd"
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="pd", numBins=0).evaluate(
        scored
    )
    assert validation.auc_exact(
        spark, odd_dir
    ).first().area_under_curve == pytest.approx(auc)

    metrics = validation.classification_metrics(spark, odd_dir).first()
    for column, metric in (
        ("accuracy", "accuracy"),
        ("weighted_precision", "weightedPrecision"),
    ):
        expected = MulticlassClassificationEvaluator(metricName=metric).evaluate(scored)
        assert metrics[column] == pytest.approx(expected)
