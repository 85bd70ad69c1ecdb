"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, redact and pack.

``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage reads the previous stage's
output, and all but the last preserve the input columns. Null and empty texts pass through unchanged, rows with a
null ID skip only deduplication, and an empty table produces no sequences. Long texts are never truncated. Duplicate
rows collapse to one, and ties between duplicate documents are broken by keeping the smallest ID.

Usage: ``spark-submit corpus_pipeline.py <tables> <store>``. A rerun resumes after the last completed stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caseflow.llm.corpus import read_documents
from caseflow.llm.decontamination import decontaminate
from caseflow.llm.near_duplicates import drop_near_duplicates
from caseflow.llm.packing import pack
from caseflow.llm.pii.redaction import redact
from caseflow.llm.queries import TOKENIZER_FILE, TOXICITY_TASK
from caseflow.llm.tokenization import tokenizer_path
from caseflow.llm.toxicity import fit_toxicity
from caseflow.runtime import build_session, new_scratch_path, scratch_scope
from caseflow.sources.store import TableStore
from caseflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents that score 0.7 or higher."""
    model = fit_toxicity(docs, TOXICITY_TASK.training_labels(spark, sf_dir))
    return docs.filter(model.verdict(col("text"))["score"] < TOXICITY_TASK.threshold)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% Jaccard threshold on five-word shingles."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that match ten consecutive words of a benchmark item, or all of a shorter item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders."""
    return redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1,024 tokens."""
    return pack(docs, tokenizer_path(TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_copies),
    ("decontamination", cut_benchmark_passages),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared scratch directory."""
    return resume(spark, sf_dir, TableStore(spark, new_scratch_path(spark, "corpus")))


def resume(spark: SparkSession, sf_dir: str, store: TableStore) -> DataFrame:
    """Run the stages missing from ``store``, commit each as a table named after it, and return the final table.

    A stage's scratch tables are deleted once it commits. Raises ``ValueError`` if the store has a different source.
    """
    source_dir = store.current().notes.get("source", sf_dir)
    if source_dir != sf_dir:
        raise ValueError(
            f"the store {store.root} was made from {source_dir}, not from {sf_dir}"
        )
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if name not in store.current():
            with scratch_scope(spark), store.update() as update:
                update.replace(name, stage(spark, docs, sf_dir))
                update.notes["source"] = sf_dir
        docs = store.read(name)
    return docs


def main() -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("store", help="the folder for the result of each stage")
    args = parser.parse_args()
    store = TableStore(build_session(), args.store)
    resume(store.spark, args.tables, store)
    for name, _ in STAGES:
        print(f"{name}: {store.read(name).count():,} rows")


if __name__ == "__main__":
    main()
