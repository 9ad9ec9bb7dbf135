"""Model-based feature selection and claim scoring for policies."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from siftmill.functions.labels import threshold_class
from siftmill.models.ensembles import forest_importances
from siftmill.models.logistic import LogisticModel
from siftmill.operators.columns import code_columns, numeric_columns
from siftmill.operators.dedupe import drop_copies
from siftmill.operators.metrics import classification_report, confusion_metrics
from siftmill.operators.preparation import Preparation, bounds_of, fill_values
from siftmill.operators.profile import (
    categorical_distributions,
    null_profile,
    summarize,
)
from siftmill.operators.selection import (
    MIN_COEFFICIENT,
    FeatureFilters,
    rank_features,
    select_by_coefficient,
    select_by_importance,
)
from siftmill.plans.policies.claims import ClaimModels
from siftmill.plans.policies.table import (
    SEED,
    TEST_FRACTION,
    has_target,
    prepare_feature_matrix,
    read_policies,
)
from siftmill.session import run_in_parallel, create_local_df
from siftmill.sources.inputs import DataLocation, read_input
from siftmill.sources.outputs import JobOutput, saved_model
from siftmill.sources.schemas import NEW_POLICIES

log = logging.getLogger(__name__)

TOP_FEATURES = 10


def _fit_impute_and_scale(
    labelled_df: DataFrame, features: Sequence[str]
) -> Preparation:
    numeric_cols = numeric_columns(features)
    summaries = summarize(labelled_df, numeric_cols, code_columns(features))
    bounds = bounds_of(
        summaries, [name for name in numeric_cols if summaries[name].n_values]
    )
    return Preparation(fill_values(summaries, default=0.0), bounds=bounds)


def _select_features(
    policies: DataFrame, features: Sequence[str], selected: Sequence[str]
) -> DataFrame:
    return policies.drop(*(name for name in features if name not in selected))


def _convergence_summary(model: LogisticModel) -> dict:
    if not model.converged:
        log.warning(
            "the logistic regression did not converge in %d iterations",
            model.iterations,
        )
    return {
        "converged": model.converged,
        "iterations": model.iterations,
        "objective": model.objective,
    }


def _importance_table(
    spark: SparkSession, importances: Mapping[str, float]
) -> DataFrame:
    selected = select_by_importance(importances)
    rows = [
        (name, importances[name], rank, rank <= TOP_FEATURES, name in selected)
        for rank, name in enumerate(rank_features(importances), 1)
    ]
    return create_local_df(
        spark,
        rows,
        "feature string, importance double, place int, top_ten boolean, selected boolean",
    )


def _fit_stages(
    matrix: DataFrame, features: Sequence[str], min_coefficient: float
) -> tuple[dict[int, LogisticModel], dict[str, float]]:
    """Return three models fitted on progressively fewer features, and the random forest importances used for stage 3."""
    train_df = matrix.filter(col("split") == "train")

    def fit_stage(
        stage: int, selected: Sequence[str], max_iterations: int
    ) -> LogisticModel:
        if not selected:
            raise ValueError(f"no feature is left for stage {stage}")
        return LogisticModel.fit(train_df, "id", selected, "target", max_iterations)

    stage1_model = fit_stage(1, features, 500)
    stage2_model = fit_stage(
        2, select_by_coefficient(stage1_model.coefficients, min_coefficient), 1000
    )
    importances = forest_importances(
        train_df, "id", list(stage2_model.coefficients), "target"
    )
    return {
        1: stage1_model,
        2: stage2_model,
        3: fit_stage(3, select_by_importance(importances), 500),
    }, importances


def policy_logistic_selection(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    min_coefficient: float = MIN_COEFFICIENT,
) -> DataFrame:
    """Select features by coefficient magnitude in a class-balanced logistic regression.

    Numeric features are scaled to [0, 1] first, so that their coefficients are comparable. ``fit.json`` records
    whether the fit converged, and the ``policies`` table contains the selected features.
    """
    out = JobOutput(spark, "policy_logistic_selection", output)
    policies, features = read_policies(spark, data)
    labelled_df = policies.filter(has_target())
    model = LogisticModel.fit(
        _fit_impute_and_scale(labelled_df, features).transform(labelled_df),
        "id",
        features,
        "target",
    )
    selected = select_by_coefficient(model.coefficients, min_coefficient)
    out.document("fit", _convergence_summary(model))
    out.table("policies", _select_features(policies, features, selected))
    weights = {**model.coefficients, "(intercept)": model.intercept}
    rows = [
        (name, weight, name in selected, model.objective)
        for name, weight in weights.items()
    ]
    return create_local_df(
        spark,
        rows,
        "feature string, coefficient double, selected boolean, objective double",
    )


def policy_forest_selection(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    trees: int = 100,
    depth: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Rank features by random forest importance, and select those at or above the mean.

    The ``policies`` table contains the selected features.
    """
    out = JobOutput(spark, "policy_forest_selection", output)
    policies, features = read_policies(spark, data)
    labelled_df = policies.filter(has_target())
    imputed_df = replace(
        _fit_impute_and_scale(labelled_df, features), bounds={}
    ).transform(labelled_df)
    importances = forest_importances(
        imputed_df, "id", features, "target", trees, depth, seed
    )
    out.table(
        "policies",
        _select_features(policies, features, select_by_importance(importances)),
    )
    return _importance_table(spark, importances)


def policy_feature_reduction(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    filters: FeatureFilters = FeatureFilters(),
    min_coefficient: float = MIN_COEFFICIENT,
) -> DataFrame:
    """Evaluate feature reduction by scoring every labelled policy with three progressively smaller claim models.

    Stage 1 is a logistic regression on all features that pass the statistical filters. Stage 2 keeps those with
    a large coefficient, and stage 3 keeps the stage 2 features with at least the mean random forest importance.

    Writes ``predictions``, plus ``metrics`` and ``class_report`` per stage and split. Selection and fit details
    are in ``feature_outcomes``, ``coefficients``, ``importances`` and ``fits.json``. ``null_profile``,
    ``value_shares`` and ``unusable`` (policies without a valid target) profile the input. The models are saved for
    ``score_policies_with_saved_models``.
    """
    out = JobOutput(spark, "policy_feature_reduction", output)
    policies, features = read_policies(spark, data)
    (matrix, filter_result), _ = run_in_parallel(
        spark,
        lambda: prepare_feature_matrix(
            out, policies, features, test_share, seed, filters
        ),
        lambda: out.tables(
            null_profile=null_profile(policies),
            value_shares=categorical_distributions(
                policies, ["target", *code_columns(features)]
            ),
            unusable=policies.filter(~has_target()),
        ),
    )
    stages, importances = _fit_stages(matrix, filter_result.kept, min_coefficient)
    out.model("models", ClaimModels(filter_result.preparation, list(stages.values())))

    score_structs = (
        struct(
            lit(stage).alias("stage"),
            lit(len(m.coefficients)).alias("n_features"),
            m.score().alias("score"),
        )
        for stage, m in stages.items()
    )
    scored_df = matrix.select("id", "target", "split", inline(array(*score_structs)))
    prediction = threshold_class(col("score")).alias("prediction")
    predictions = out.table(
        "predictions",
        scored_df.select(
            "stage", "id", "target", "split", "n_features", "score", prediction
        ),
    )

    eval_df = predictions.withColumnRenamed("target", "label")
    coefficient_rows = [
        (stage, *entry)
        for stage, model in stages.items()
        for entry in model.coefficients.items()
    ]
    out.document(
        "fits",
        {
            stage: {"intercept": m.intercept, **_convergence_summary(m)}
            for stage, m in stages.items()
        },
    )
    out.tables(
        metrics=confusion_metrics(eval_df, by=["stage", "split"]),
        class_report=classification_report(eval_df, by=["stage", "split"]),
        feature_outcomes=filter_result.table(spark),
        coefficients=create_local_df(
            spark, coefficient_rows, "stage int, feature string, coefficient double"
        ),
        importances=_importance_table(spark, importances),
    )
    return predictions


def policy_claim_scoring(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    filters: FeatureFilters = FeatureFilters(),
    min_coefficient: float = MIN_COEFFICIENT,
) -> DataFrame:
    """Fit and save the three claim models, then score every policy with the reloaded models and write ``scores``.

    Unlabelled policies are excluded from fitting and assigned the split ``new``. ``scores_before_save`` holds the
    original models' scores, to verify that the save/load round trip is lossless.
    """
    out = JobOutput(spark, "policy_claim_scoring", output)
    policies, features = read_policies(spark, data)
    matrix, filter_result = prepare_feature_matrix(
        out, policies, features, test_share, seed, filters
    )
    models = ClaimModels(
        filter_result.preparation,
        list(_fit_stages(matrix, filter_result.kept, min_coefficient)[0].values()),
    )
    pre_save_df = models.transform(policies.withColumn("raw", struct("*")), "raw")
    reloaded = ClaimModels.load(spark, out.model("models", models))
    scored_df = reloaded.transform(
        pre_save_df.selectExpr("raw.*", "scores AS scores_before_save"),
        "scores_before_save",
    )
    with_split_df = scored_df.join(
        matrix.select("id", "target", "split"), "id", "left"
    ).fillna("new", ["split"])
    output_cols = [
        "id",
        "target",
        "split",
        "features",
        "scores",
        "scores_before_save",
        "predictions",
    ]
    return out.table("scores", with_split_df.select(*output_cols))


def score_policies_with_saved_models(
    spark: SparkSession, data: DataLocation, output: str | None = None, *, models: str
) -> DataFrame:
    """Score raw policies using only ``models``, the output directory of an earlier job. No target is required."""
    out = JobOutput(spark, "score_policies_with_saved_models", output)
    if not (model_dir := saved_model(spark, models, "models")):
        raise FileNotFoundError(f"{models} holds no saved claim models")
    policies = drop_copies(read_input(spark, data, NEW_POLICIES), "id")
    return out.table("scores", ClaimModels.load(spark, model_dir).transform(policies))
