"""Train a document quality classifier on a bounded sample and score the full corpus without a shuffle."""

from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from caseflow.llm.byte_cnn import ByteNetwork, NetworkSpec
from caseflow.llm.corpus import annotate_documents
from caseflow.llm.kernels import broadcast_model, make_text_udf
from caseflow.llm.training import sample_labelled_documents
from caseflow.llm.words import encode_utf8


@dataclass(frozen=True)
class QualityModel:
    """A trained byte-level CNN with a few thousand weights."""

    network: Broadcast

    def verdict(self, text: Column) -> Column:
        """Return a struct with ``score``, the probability that the text is high quality."""
        return make_text_udf(
            lambda texts: [self.network.value.predict(encode_utf8(texts))],
            "score double",
        )(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for every row, including duplicate rows and rows with a null id.

        Texts are never truncated, and identical texts get the same score. Null text is treated as empty, other
        columns are ignored, and empty input returns no rows.
        """
        return annotate_documents(docs, self.verdict(col("text")))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    spec: NetworkSpec = NetworkSpec(),
    max_examples: int = 8192,
    max_example_bytes: int = 32 << 20,
) -> QualityModel:
    """Train on the documents that ``labels`` (``doc_id``, ``label``) marks as high (1) or low (0) quality.

    Collects at most ``max_examples`` untruncated texts, up to ``max_example_bytes`` in total, to the driver and
    trains on all of them. If there are no labelled documents, every text scores 0.5.
    """
    sample = sample_labelled_documents(
        docs, labels, max_examples, max_example_bytes
    ).toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    network = ByteNetwork(spec)
    network.train(
        encode_utf8(sample["text"].combine_chunks()), sample["label"].to_numpy()
    )
    return QualityModel(broadcast_model(docs.sparkSession, network))
