"""Streaming inference on census records with a saved decision tree model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from citytally.plans.census.features import FEATURE_COLS
from citytally.plans.census.tree import score_people
from citytally.sources.feeds import CENSUS_PEOPLE
from citytally.streaming.base import AppendingJob


class CensusScoring(AppendingJob):
    """Appends a prediction for each incoming record, using the model saved at `model_path`.

    The saved model includes its label index mapping, so predictions are stable across restarts.
    """

    feed = CENSUS_PEOPLE
    fields = ["person_id", *FEATURE_COLS]
    result_schema = "person_id bigint, scored boolean, predicted string"

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(spark, folder)
        self.model = PipelineModel.load(model_path)

    def transform(self, df: DataFrame) -> DataFrame:
        return score_people(self.model, df)
