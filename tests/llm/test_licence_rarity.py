"""Which words of a notice are telling depends on all documents (texts made up for the test)."""

from lotwash.llm import license_scan


def test_words_common_elsewhere_do_not_tell_a_notice(spark):
    """With 'released' and 'the' common in other texts, 'under' is what tells the notice."""
    named = ["sold under the MIT license, they said", "released under the MIT license", "the MIT license"]
    others = ["the book was released", "released: the film"] * 20
    score = lambda texts: {r["id"]: r["score"] for r in license_scan.find_licences(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    few, many = score(named), score([*named, *others, None, ""])
    assert (few[0], many[0]) == (0.8, 1.0) and few[1] == many[1] == 1.0
    assert {many[i] for i in range(3, len(many))} == {0.0}
