"""Predict each product's garment class from manual labels rather than a hardcoded list of names."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.totals import normalize_product_names
from tillbook.storage.scratch import materialize

GARMENT_CLASSES = ("upper", "lower", "both", "other")

_NUM_FEATURES = 1 << 16
_SMOOTHING = 0.5


def classify_product_segment(
    sales: DataFrame, labels: DataFrame, train_cutoff: date
) -> DataFrame:
    """Predict the garment class of every named product in ``sales`` from the tokens in its name.

    ``label`` is the product's latest valid label. The model trains on labels assigned before
    ``train_cutoff`` (``split`` is ``train``); later ones (``test``) are held out for evaluation.
    Without training data, every product defaults to ``upper``.
    """
    latest_labels = materialize(_get_latest_labels(labels, train_cutoff))
    training = latest_labels.filter(F.col("split") == "train")
    observed_classes = {
        row.label for row in training.select("label").distinct().collect()
    }
    classes = [name for name in GARMENT_CLASSES if name in observed_classes] or [
        GARMENT_CLASSES[0]
    ]

    products = sales.select("product").distinct().filter(F.col("product") != "")
    if len(classes) == 1:
        predictions = products.withColumn("predicted", F.lit(classes[0]))
    else:
        examples = _with_name_tokens(training).withColumn(
            "class_no", F.array_position(F.lit(classes), F.col("label")) - 1.0
        )
        stages = [
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=_NUM_FEATURES,
                binary=True,
            ),
            NaiveBayes(labelCol="class_no", smoothing=_SMOOTHING),
        ]
        scored = (
            Pipeline(stages=stages).fit(examples).transform(_with_name_tokens(products))
        )
        predicted = F.get(F.lit(classes), F.col("prediction").cast("int"))
        predictions = scored.select("product", predicted.alias("predicted"))

    return predictions.join(latest_labels, "product", "left").select(
        "product",
        "label",
        F.coalesce("split", F.lit("unlabelled")).alias("split"),
        "predicted",
    )


def _get_latest_labels(labels: DataFrame, train_cutoff: date) -> DataFrame:
    valid_labels = normalize_product_names(
        labels.filter(F.col("garment_class").isin(*GARMENT_CLASSES))
    ).filter(F.col("product") != "")
    return valid_labels.groupBy("product").agg(
        F.max_by("garment_class", F.struct("labelled_on", "label_id")).alias("label"),
        F.when(F.max("labelled_on") < train_cutoff, "train")
        .otherwise("test")
        .alias("split"),
    )


def _with_name_tokens(products: DataFrame) -> DataFrame:
    """Tokenize names into words plus four-letter prefixes and suffixes, which tolerate abbreviations and typos."""
    padded = F.concat(
        F.lit(" "), F.regexp_replace("product", "[^a-z]+", "  "), F.lit(" ")
    )
    patterns = ("( [a-z]+ )", "( [a-z]{4})", "([a-z]{4} )")
    return products.withColumn(
        "terms",
        F.concat(
            *(F.regexp_extract_all(padded, F.lit(pattern)) for pattern in patterns)
        ),
    )
