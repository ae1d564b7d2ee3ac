"""Logistic regression shared by the binary classifiers."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.workspace import checkpoint_reliably


def fit_classifier(
    examples: DataFrame, label_col: str, encoders: Sequence[Transformer]
) -> PipelineModel:
    """Fit a logistic regression on the boolean ``label_col``. ``encoders`` build ``features`` from the other columns.

    Duplicate examples are aggregated into one weighted row, so each solver iteration scans only the distinct
    examples. Each coefficient has a standard normal prior (L2 regularisation), which shrinks rare categories
    towards zero. Each class gets a pseudo-count, which keeps the fit well-defined if a class is absent.
    """
    weighted = examples.withColumns(
        {label_col: F.col(label_col).cast("double"), "weight": F.lit(1.0)}
    )
    classes = examples.sparkSession.range(2, numPartitions=1)
    pseudo_counts = classes.select(
        F.col("id").cast("double").alias(label_col), F.lit(0.5).alias("weight")
    )
    training_data = checkpoint_reliably(
        weighted.unionByName(pseudo_counts.to(weighted.schema.toNullable()).fillna(0))
        .groupBy(examples.columns)
        .agg(F.sum("weight").alias("weight"))
    )
    total_weight = training_data.agg(F.sum("weight")).first()[0]
    regression = LogisticRegression(
        labelCol=label_col,
        weightCol="weight",
        regParam=1 / total_weight,
        standardization=False,
        tol=1e-4,
        maxIter=50,
    )
    return Pipeline(stages=[*encoders, regression]).fit(training_data)


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    return model.transform(df).select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
    )
