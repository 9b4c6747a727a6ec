"""Text classifier that predicts a paper's disorder, used to categorize unlabelled articles."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.analytics.literature import with_disorder
from zonelake.catalog import EXPLOITATION
from zonelake.lake import Lake
from zonelake.models.words import build_tokenizer_stages
from zonelake.storage.scratch import materialize
from zonelake.trusted.articles import clean_scholar

log = logging.getLogger(__name__)

# Papers whose ID ends in one of these characters are held out as the test set.
HOLDOUT_SUFFIXES = ["0", "1", "2"]


def train(examples: DataFrame) -> PipelineModel | None:
    """Fit naive Bayes on the words of `title` and `abstract` to predict `disorder`.

    Training is a single pass of word counting, so it is deterministic. Returns None if there are
    no examples.
    """
    disorders = sorted(examples.agg(F.collect_set("disorder")).first()[0])
    if not disorders:
        return None
    stages = [
        SQLTransformer(
            statement="SELECT *, concat_ws(' ', title, abstract) AS text FROM __THIS__"
        ),
        *build_tokenizer_stages("text", "words"),
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=2**16, binary=True
        ),
        NaiveBayes(modelType="complement"),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=disorders),
    ]
    label = F.array_position(F.lit(disorders), F.col("disorder")) - 1
    return Pipeline(stages=stages).fit(
        examples.select("title", "abstract", label.alias("label"))
    )


def predict(model: PipelineModel | None, articles: DataFrame) -> DataFrame:
    """Add the `predicted` disorder to any articles that have a title and an abstract."""
    if model is None:
        return articles.withColumn("predicted", F.lit(None).cast("string"))
    return model.transform(articles).select(*articles.columns, "predicted")


def train_and_test(lake: Lake) -> DataFrame:
    """Train on the labelled papers, save the model, and return its held-out predictions."""
    labelled = with_disorder(
        clean_scholar(lake.feed("scholar_papers")), lake.source.vocabulary
    )
    examples = materialize(labelled.select("paper_id", "title", "abstract", "disorder"))
    is_held_out = F.right("paper_id", F.lit(1)).isin(HOLDOUT_SUFFIXES)
    model = train(examples.filter(~is_held_out))
    if model is not None:
        model.write().overwrite().save(_model_path(lake))

    predictions = predict(model, examples.filter(is_held_out))
    results = materialize(
        predictions.selectExpr("paper_id", "disorder AS actual", "predicted")
    )
    is_correct = F.col("actual").eqNullSafe(F.col("predicted")).cast("int")
    count, accuracy = results.agg(F.count("*"), F.avg(is_correct)).first()
    log.info("Accuracy on %d held-out papers: %s", count, accuracy)
    return results


def load(lake: Lake) -> PipelineModel:
    """Load the latest model saved by `train_and_test`."""
    return PipelineModel.load(_model_path(lake))


def _model_path(lake: Lake) -> str:
    return (lake.zone(EXPLOITATION) / "models/paper_disorder").uri
