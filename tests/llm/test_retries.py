"""Test that results are unchanged when failed tasks are retried with a different row order."""

import pytest
from pyspark import TaskContext

from fleetgrid.llm.corpus import TEXT_SCHEMA, declared
from fleetgrid.llm.jaccard_join import similarity_classes
from fleetgrid.llm.line_dedup import remove_repeated_chunks
from fleetgrid.llm.sentence_pieces import encode, load_lattice
from fleetgrid.llm.suffix_array_dedup import remove_repeated_bytes
from tests.llm.support import to_multiset, corpus, lines

OPERATORS = {
    "bytes": lambda df: remove_repeated_bytes(df, block_bytes=2000),
    "lines": lambda df: remove_repeated_chunks(df, block_bytes=2000),
    "classes": similarity_classes,
    "pieces": lambda df: encode(df, load_lattice(), giant_bytes=600, chunk_chars=100),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_deterministic_across_task_retries(spark, name):
    def reverse_and_fail_on_first_attempt(batches):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        yield from (batch[::-1] if is_first_attempt else batch for batch in batches)
        if is_first_attempt:
            raise OSError("this failure is made up for the test")

    df = declared(
        corpus(
            spark,
            [(n, "\n".join(lines(n % 7, 15) + lines(-n, n % 3))) for n in range(40)],
        )
    )
    flaky_df = df.mapInArrow(reverse_and_fail_on_first_attempt, TEXT_SCHEMA)
    assert to_multiset(OPERATORS[name](flaky_df).collect()) == to_multiset(
        OPERATORS[name](df).collect()
    )
