"""Score incoming listings with a price model that is retrained as listings accumulate."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from brickyield.models.price import PriceModel, commune_features
from brickyield.registry import query
from brickyield.schemas import (
    DOUBLE,
    BOOLEAN,
    INT,
    LISTING,
    MESSAGE_POSITION,
    build_schema,
)
from brickyield.selections import valid_listings
from brickyield.sources import topics
from brickyield.sources.files import Folder
from brickyield.sources.tables import read_tables
from brickyield.streaming.replay import replay_topics
from brickyield.streaming.runner import StreamJob

log = logging.getLogger(__name__)

_PREDICTION_SCHEMA = build_schema(
    predicted_price=DOUBLE, price_ratio=DOUBLE, is_alert=BOOLEAN, model_version=INT
)


class PriceScorer:
    """Scores each valid listing once, with a model trained on history and earlier increments.

    Each model is saved under the ID of the first increment it scored, which is also its
    `model_version`, so a restarted job resumes with the same model.

    Attributes:
        history: Historical listings used to train the initial model.
        alert_ratio: Alert when the asking price is below this fraction of the predicted price.
        retrain_growth: Retrain when the training data has grown by more than this fraction.
        scores: All scored listings.
    """

    def __init__(
        self,
        job: StreamJob,
        history: DataFrame,
        locations: DataFrame,
        alert_ratio: float = 0.7,
        retrain_growth: float = 0.1,
    ) -> None:
        self.job = job
        self.history = valid_listings(history).select(*LISTING.names)
        self.alert_ratio = alert_ratio
        self.retrain_growth = retrain_growth
        self.scores = job.table(
            "scores", build_schema(MESSAGE_POSITION, LISTING, _PREDICTION_SCHEMA)
        )
        self._communes = commune_features(locations)
        self._saved_models = Folder(job.spark, f"{job.folder}/models")
        self._current: tuple[int, PriceModel] | None = None
        self._n_known: int | None = None

    def run(self, messages: DataFrame) -> None:
        """Consume and score the listings topic."""
        if model_paths := self._saved_models.commits():
            self._current = max(model_paths), PriceModel.load(
                self.job.spark, model_paths[max(model_paths)]
            )
        self._n_known = None
        listings = valid_listings(topics.LISTINGS.decode(messages))
        self.job.for_each_increment(listings, self._score, topics.MESSAGE_ORDER)

    def alerts(self) -> DataFrame:
        """Return the scored listings flagged as underpriced."""
        return self.scores.read().filter("is_alert")

    def _score(self, increment: DataFrame, increment_id: int) -> None:
        version, model = self._model_for(increment_id)
        ratio = col("price") / col("predicted_price")
        score_cols = {
            "price_ratio": ratio,
            "is_alert": ratio < self.alert_ratio,
            "model_version": lit(version),
        }
        self.scores.commit(
            model.predict(increment).withColumns(score_cols), increment_id
        )
        self._n_known += increment.count()

    def _model_for(self, increment_id: int) -> tuple[int, PriceModel]:
        if self._current and self._n_known is None:
            self._n_known = self._known_before(increment_id).count()
        if self._current is None or self._is_outgrown(self._current[1]):
            model = PriceModel.fit(self._known_before(increment_id), self._communes)
            self._n_known = model.levels.n_listings
            self._saved_models.commit(increment_id, model.save)
            self._current = increment_id, model
            log.info(
                "Learned price model %d from %d listings",
                increment_id,
                model.levels.n_listings,
            )
        return self._current

    def _known_before(self, increment_id: int) -> DataFrame:
        return self.history.unionByName(
            self.scores.read(as_of=increment_id - 1).select(*LISTING.names)
        )

    def _is_outgrown(self, model: PriceModel) -> bool:
        return self._n_known > model.levels.n_listings * (1 + self.retrain_growth)


@query
def stream_price_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the price of each streamed listing and flag underpriced listings."""
    table_names = ("topic_messages", "listings", "dim_location")
    archive, history, locations = read_tables(spark, data_dir, *table_names)
    messages, job = replay_topics(archive, [topics.LISTINGS.name])
    scorer = PriceScorer(job, history, locations)
    scorer.run(messages)
    fields = ("id", "code_insee", "surface", "price")
    return scorer.scores.read().select(
        "msg_partition", "msg_offset", *fields, *_PREDICTION_SCHEMA.names
    )
