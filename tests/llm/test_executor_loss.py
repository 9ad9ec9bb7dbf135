"""Results must not change when executor shuffle files are lost between planning a query and reading its output."""

import random

import pytest

from siftmill.llm.backoff import backoff_scores
from siftmill.llm.decontamination import flag_contaminated
from siftmill.llm.repeats import remove_repeats
from siftmill.llm.simhash import near_duplicate_groups
from tests.llm.corpora import create_documents_df, random_text
from tests.support import collect_sorted_rows
from tests.test_executor_loss import simulate_executor_loss


def flag_quotes_of_the_first(docs):
    return flag_contaminated(docs, docs.filter("doc_id = 0").toDF("item_id", "text"))


@pytest.mark.parametrize(
    "operator",
    [remove_repeats, backoff_scores, near_duplicate_groups, flag_quotes_of_the_first],
)
def test_results_with_duplicates_are_unchanged_after_executor_loss(
    spark, many_slices, operator
):
    rng = random.Random(0)
    duplicate_text = random_text(rng, 30)
    docs = create_documents_df(
        spark,
        [(i, random_text(rng, 30) if i % 3 else duplicate_text) for i in range(150)],
    )
    result_df = operator(docs.repartition(5))
    simulate_executor_loss(spark)
    first_run_rows = collect_sorted_rows(result_df)
    simulate_executor_loss(spark)
    assert (
        first_run_rows
        == collect_sorted_rows(result_df)
        == collect_sorted_rows(operator(docs))
    )
