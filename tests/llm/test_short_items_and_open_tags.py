"""Short benchmark items inside long texts, and pages that leave end tags out (made up for the tests)."""

import random
import re
from collections import Counter

import pytest

from lotwash.llm import decontaminate, page_text


def _shingles(words):
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def _held(text, item):
    """Whether some window of the text is as similar to the item as it has to be."""
    words, wanted = (re.findall(r"\w+", x.lower()) for x in (text, item))
    windows = [words[i:i + len(wanted)] for i in range(max(1, len(words) - len(wanted) + 1))]
    return bool(wanted) and any(sum((_shingles(w) & _shingles(wanted)).values()) >= 0.8 * sum((_shingles(w) | _shingles(wanted)).values()) for w in windows if w)


def test_items_of_any_length_are_found_as_by_trying_all_windows(spark):
    rng = random.Random(3)
    word = lambda: rng.choice("one two three four five six seven eight nine ten".split())
    items = ["The answer is forty-two", "42", "forty two is", *[" ".join(word() for _ in range(n)) for n in (2, 3, 4, 5, 6, 30)], "", None]
    texts = [" ".join(word() for _ in range(n)) for n in (1, 2, 4, 5, 40, 200, 900)]
    texts += ["we know: the ANSWER is forty two, they say", "answer is", "42", texts[4] + " " + items[8] + " " + texts[4], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = {(r["id"], r["item_id"]) for r in decontaminate.find_benchmark_items(docs, benchmark).collect()}
    assert got == {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if text and item and _held(text, item)}
    assert {(7, 0), (9, 1), (10, 8)} <= got


@pytest.mark.parametrize("html,text", [
    ("<article><p>one<p class='ad'>buy<p>two<p>three</article>", "one two three"),
    ("<article><p>one<p class='ad'>buy <b>now</b><h2>two</h2>three</article><p>after", "one two three"),
    ("<article><ul><li>one<li class='promo'>buy<ul><li>more<li>and more</ul><li>two</ul>three</article>", "one two three"),
    ("<article><table><tr><td>one<td class='ad'>buy<tr><td>two</table>three</article>", "one two three"),
    ("<article>one<div class='ad'>buy<div>more</div></div>two<div class='ad'>open</article>after", "one two"),
    ("<article><p class='navy'>one</p><p class='navbar'>menu</p>two</article>", "one two"),
    ("<article><div class='ad'>buy</span></p>still</div>one</article>", "one"),
])
def test_left_out_end_tags_lose_no_text(html, text):
    assert " ".join(t for t, article, chrome in page_text.blocks(html) if article and not chrome) == text
