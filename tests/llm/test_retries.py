"""Check that results are unchanged when tasks fail midway and are retried. All text is synthetic."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from caseflow.llm.near_duplicates import find_near_duplicates
from caseflow.llm.packing import pack
from caseflow.llm.passages import remove_repeated_passages
from caseflow.llm.queries import TOKENIZER_FILE
from caseflow.llm.tokenization import tokenizer_path
from tests.llm.support import make_documents_df, replace_words, random_words
from tests.support import to_sorted_tuples


def _fail_first_attempt(docs: DataFrame) -> DataFrame:
    """Return a DataFrame whose tasks fail on the first attempt and yield their rows in reverse order on retry."""

    def inject_failure(batches):
        batches = list(batches)
        if TaskContext.get().attemptNumber() == 0:
            yield from (batch[: len(batch) // 2] for batch in batches)
            raise ConnectionError("made-up loss of a task")
        yield from (batch[::-1] for batch in reversed(batches))

    return docs.mapInArrow(inject_failure, docs.schema)


def _pack(docs: DataFrame) -> DataFrame:
    return pack(docs, tokenizer_path(TOKENIZER_FILE))


@pytest.mark.parametrize(
    "operator", [find_near_duplicates, remove_repeated_passages, _pack]
)
def test_task_retries_do_not_change_results(spark, operator):
    docs = make_documents_df(
        spark,
        [
            (doc_id, replace_words(random_words(doc_id % 7, 150), [doc_id % 20]))
            for doc_id in range(40)
        ],
    )
    assert to_sorted_tuples(operator(_fail_first_attempt(docs))) == to_sorted_tuples(
        operator(docs)
    )
