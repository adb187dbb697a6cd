"""A quality classifier trained on trusted and unlabelled documents, without negative examples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.batches import map_columns
from tripmill.llm.corpus import (
    doc_id,
    document_key,
    with_join_hint,
    to_keyed_rows,
    exclude_keys,
    text_bytes,
)
from tripmill.llm.pu_learning import PUModel, fit_positive_unlabelled
from tripmill.llm.text_features import MIN_FEATURE_SCALES, text_features
from tripmill.sources.scratch import checkpointed


class QualityModel(PUModel):
    """A logistic model over ``text_features``. ``prior`` is the estimated fraction of high-quality documents."""

    def score(self) -> Column:
        """Return an expression that computes a score from 0 to 1 from the ``features`` column."""
        terms = (
            F.col("features")[i] * weight for i, weight in enumerate(self.coefficients)
        )
        return F.coalesce(
            1 / (1 + F.exp(-sum(terms, F.lit(self.intercept)))), F.lit(0.0)
        ).alias("score")

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for the given documents, which need not be in the training set."""
        return _with_text_features(docs).select("key.doc_id", self.score())


class QualityFilter:
    """Fits a model to all documents and scores them, using the ``doc_id`` values in ``trusted`` as positives.

    Scores depend only on the full text. Feature scales, the prior and the risk are computed over all documents,
    the risk ``passes`` times. The gradient steps in between use two hash-based samples of at most
    ``sample_rows`` rows each: one of trusted documents and one of all documents.

    Null texts and texts without words score 0 and are excluded from training. If there is no trusted text to
    train on, all other texts score 0.5 and are accepted. Null ids are never trusted, trusted ids are
    deduplicated, and every row with a trusted id is a positive. Duplicate rows are each scored. Empty input
    returns no rows, and extra columns are passed through.
    """

    def __init__(
        self,
        docs: DataFrame,
        trusted: DataFrame,
        sample_rows: int = 10_000,
        passes: int = 3,
    ):
        if min(sample_rows, passes) < 1:
            raise ValueError("learning needs a sample and a pass")
        trusted_ids = with_join_hint(trusted.select(doc_id()).distinct())
        examples = _with_text_features(docs).join(
            trusted_ids, F.col("key.doc_id") == F.col("doc_id"), "left"
        )
        is_positive = F.col("doc_id").isNotNull().alias("positive")
        sampling_hash = F.xxhash64("key").alias("lot")
        self._docs = docs
        self._examples = checkpointed(
            examples.select("key", "features", is_positive, sampling_hash)
        )
        train_df = self._examples.dropna(subset="features")
        self.model = QualityModel(
            *fit_positive_unlabelled(train_df, MIN_FEATURE_SCALES, sample_rows, passes)
        )

    def scores(self) -> DataFrame:
        """Return ``doc_id`` and ``score`` for each input row."""
        return self._examples.select("key.doc_id", self.model.score())

    def accepted(self, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``threshold``, with all input columns."""
        return exclude_keys(
            to_keyed_rows(self._docs),
            self._examples.filter(self.model.score() < threshold),
        )


def _with_text_features(docs: DataFrame) -> DataFrame:
    texts = docs.select(document_key(), text_bytes())
    return map_columns(texts, text_features, ["text"], "features array<float>")
