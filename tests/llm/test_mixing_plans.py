"""Query plan tests checking that mixing shuffles document text only once."""

import pytest

from marketscope.llm.mixing import MixConfig, mix_documents, reading_order
from tests.support import create_df


@pytest.mark.parametrize(
    "step",
    [lambda docs_df: mix_documents(docs_df, MixConfig([1])), reading_order],
    ids=["mix", "order"],
)
def test_documents_and_schedule_are_each_shuffled_once(spark, settings, step):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [(1, "one text", None), (1, "one text", ""), (2, "another text", "web")]
    result_df = step(
        create_df(spark, "doc_id bigint, text string, source string", rows)
    )
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    )
    assert sorted(
        map(tuple, result_df.select("doc_id", "text", "source").collect()), key=repr
    ) == sorted(rows, key=repr)
