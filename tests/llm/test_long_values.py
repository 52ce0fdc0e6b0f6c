"""Long made-up values that patterns must pass in linear time and without deep recursion."""

from caixaforte.llm import line_spread, surrogates


def test_long_line_without_white_space(spark):
    docs = spark.createDataFrame([(1, "x" * 1_000_000 + "\na b c", "s")], "doc_id long, text string, source string")
    assert line_spread.lines_of(docs, "source").count() == 1


def test_long_dotted_address(spark):
    text = "x@ab" + ".c" * 50_000 + " and me@example.org"
    found = surrogates.replace_entities(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found.n_replaced >= 1 and "me@example.org" not in found.text
