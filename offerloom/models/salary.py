"""Elastic-net regression of annual salary on an offer's categorical features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.salary import salary_midpoint
from offerloom.ingest.normalize import MAX_PLAUSIBLE_SALARY
from offerloom.models.tracking import record_run
from offerloom.operators.ranking import with_new_ids
from offerloom.operators.statistics import compute_regression_metrics
from offerloom.registry import job
from offerloom.session import checkpoint_frame, resolve_output_folder
from offerloom.sources.inputs import load

CATEGORIES = ["contract_type", "experience_required", "working_hours", "code_rome"]
NORMAL_EQUATIONS_UP_TO = 4_096
MAX_INDICATORS = 1 << 24


def fit_elastic_net(train: DataFrame, alpha: float, l1_ratio: float) -> PipelineModel:
    """Minimise ½·MSE + alpha·(l1_ratio·Σ|w| + ½·(1 − l1_ratio)·Σw²) over one-hot encoded categories.

    Rows with the same category values are aggregated to their mean salary and weighted by row count,
    which gives the same solution. Null and unseen values are encoded as all zeros.
    """
    groups = checkpoint_frame(
        train.groupBy(*CATEGORIES).agg(
            F.expr("avg(salary) as label"), F.expr("count(*) as weight")
        )
    )
    tokens_sql = ", ".join(f"'{name}=' || {name}" for name in CATEGORIES)
    # The constant 'any' feature gets a zero coefficient; it keeps the feature vector from being empty.
    tokenizer = SQLTransformer(
        statement=f"select *, array_compact(array('any', {tokens_sql})) values from __THIS__"
    )
    vectorizer = CountVectorizer(
        inputCol="values", outputCol="features", vocabSize=MAX_INDICATORS + 1
    )
    encoder = Pipeline(stages=[tokenizer, vectorizer]).fit(groups)
    num_features = len(encoder.stages[-1].vocabulary)
    if num_features > MAX_INDICATORS:
        raise ValueError(f"the categories have more than {MAX_INDICATORS} values")

    # Spark divides the L2 penalty, but not the L1 penalty, by the label's standard deviation. It uses
    # the population standard deviation with the normal equation solver, and the sample one otherwise.
    label_mean = groups.selectExpr("sum(weight * label) / sum(weight)").scalar()
    use_normal_solver = num_features <= NORMAL_EQUATIONS_UP_TO
    denominator = F.expr(
        "sum(weight)"
        if use_normal_solver
        else "sum(weight) - sum(pow(weight, 2)) / sum(weight)"
    )
    sum_of_squares = F.expr("sum(weight * pow(label - mean, 2))")
    label_stddev = (
        groups.withColumn("mean", label_mean)
        .agg(F.sqrt(sum_of_squares / denominator))
        .first()[0]
    )
    l1 = alpha * l1_ratio
    l2 = alpha * (1 - l1_ratio) * label_stddev
    regression = LinearRegression(
        weightCol="weight",
        predictionCol="predicted",
        regParam=l1 + l2,
        elasticNetParam=l1 / (l1 + l2) if l1 else 0.0,
        standardization=False,
        solver="normal" if use_normal_solver else "l-bfgs",
        maxIter=1_000,
        tol=1e-12,
    )
    return PipelineModel([*encoder.stages, regression.fit(encoder.transform(groups))])


@job
def salary_elastic_net(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alpha: float = 0.7,
    l1_ratio: float = 0.7,
) -> DataFrame:
    """Predict annual salary from contract type, experience, working hours and job code, and save the model.

    The model is trained on the first 75% of offers with a plausible annual salary, in load order.
    """
    plausible_salary_sql = " and ".join(
        f"{column} between 0 and {MAX_PLAUSIBLE_SALARY}"
        for column in ("salary_min", "salary_max")
    )
    offers = load(spark, data_dir, "raw_offre").filter(
        f"salary_period = 'annuel' and {plausible_salary_sql}"
    )
    dataset, row_count = with_new_ids(
        offers.select("id_offre", *CATEGORIES, salary_midpoint().alias("salary")),
        "place",
        order=["id_offre"],
    )
    dataset = dataset.selectExpr(
        "*", f"if(place <= {(3 * row_count + 3) // 4}, 'train', 'test') as split"
    )
    if not row_count:
        return dataset.selectExpr("id_offre", "split", "salary", "salary as predicted")

    model = fit_elastic_net(dataset.filter("split = 'train'"), alpha, l1_ratio)
    predictions = model.transform(dataset).select(
        "id_offre", "split", "salary", "predicted"
    )
    metrics = [
        row.asDict()
        for row in compute_regression_metrics(
            predictions, "salary", "predicted", ["split"]
        ).collect()
    ]
    path = f"{resolve_output_folder(spark, 'models', out_dir)}/salary"
    record_run(
        spark,
        path,
        model,
        parameters={"alpha": alpha, "l1_ratio": l1_ratio},
        metrics=metrics,
    )
    return predictions
