"""Tests for the word tokenization shared by all operators."""

from itertools import product

from boxtally.llm.corpus import has_word, split_words
from tests.llm.corpora import words_of


def test_splits_words_on_ascii_whitespace_only(spark):
    fragments = [
        "",
        "a",
        "é",
        " ",
        "\t",
        "\n",
        "\v",
        "\f",
        "\r",
        "\x1c",
        "\x85",
        "\xa0",
    ]
    texts = [None, *("".join(parts) for parts in product(fragments, repeat=3))]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, words, has_any_word in df.select(
        "text", split_words("text"), has_word("text")
    ).collect():
        assert words == words_of(text or "")
        assert has_any_word == bool(words)
