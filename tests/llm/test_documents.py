"""Tests for the document DataFrame transformations shared by the operators."""

from patentloom.llm.documents import deduplicate_by_id


def test_deduplicate_by_id_is_independent_of_input_order(spark):
    rows = [(1, "text", "en", None), (1, "text", None, "en")]
    schema = "doc_id long, text string, lang string, source string"
    forward_result, reversed_result = (
        deduplicate_by_id(
            spark.createDataFrame(input_rows, schema).coalesce(1)
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert len(forward_result) == 1 and forward_result == reversed_result
