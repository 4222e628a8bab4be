"""Language identification: held-out accuracy, the automata and odd texts. The
languages are made up: words drawn from syllables of their own."""

import os
import random
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from freightflow.llm.automata import parsing_table, suffix_automaton
from freightflow.llm.languages import _STRETCH, learn_languages

SYLLABLES = {"aa": ["ba", "lo", "mir", "te", "sun"], "bb": ["lo", "te", "krä", "ug", "nsk"], "cc": ["жи", "то", "ра", "lo", "мно"]}


def text(draw, lang, words):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words)).capitalize() + "."


def greedy_phrases(sample, body):
    count = at = 0
    while at < len(body):
        size = 1
        while at + size < len(body) and body[at : at + size + 1] in sample:
            size += 1
        count, at = count + 1, at + size
    return count


def test_tables_count_greedy_phrases():
    draw = random.Random(3)
    for letters in (1, 2, 4):
        for size in (0, 1, 5, 60):
            sample = bytes(draw.choices(range(1, letters + 1), k=size))
            edges = suffix_automaton(list(sample))
            assert size == 0 or edges[:, [0, 2]].max() < 2 * size
            table = parsing_table(edges, letters + 2)
            for _ in range(20):
                body = bytes(draw.choices(range(letters + 2), k=draw.randint(0, 30)))
                state = count = 0
                for symbol in body:
                    count, state = count + (table[state, symbol] & 1), table[state, symbol] >> 1
                assert count == greedy_phrases(sample, body)


@pytest.fixture(scope="module")
def model(spark):
    draw = random.Random(4)
    rows = [(lang, text(draw, lang, draw.randint(1, 60))) for lang in [*SYLLABLES, "aa"] for _ in range(60)]
    rows += [("aa", rows[0][1])] * 50 + [(None, "lo lo"), ("aa", None), ("bb", ""), ("bb", "12 ?")]
    return learn_languages(spark.createDataFrame(rows, "lang string, text string").repartition(4), sample_letters=5000, sample_rows=50)


def test_held_out_accuracy_at_all_lengths(spark, model):
    draw = random.Random(9)
    rows = [(lang, text(draw, lang, n)) for n in (5, 40, 3000) for lang in SYLLABLES for _ in range(20 if n < 3000 else 2)]
    assert max(len(t) for _, t in rows) > 4 * _STRETCH
    got = spark.createDataFrame(rows, "truth string, text string").withColumn("found", model.predict(F.col("text"))).collect()
    assert np.mean([r.truth == r.found.lang for r in got]) > 0.97
    assert all(0 < r.found.score <= 1 for r in got if len(r.text) > 200)


def test_odd_texts(spark, model):
    odd = [None, "", " \n", "1234 !?", "漢字", "x" * 5_000_000, "\U0001f600", "İ" * 10]
    got = [r.found for r in spark.createDataFrame([(t,) for t in odd], "text string").coalesce(1).select(model.predict(F.col("text")).alias("found")).collect()]
    assert [f.lang == "und" for f in got] == [True, True, True, True, False, False, True, False]
    assert all(0 <= f.score <= 1 for f in got)


def test_one_language_and_none(spark):
    docs = spark.createDataFrame([("aa", "balo mir")], "lang string, text string")
    assert docs.select(learn_languages(docs).predict(F.col("text")).alias("f")).first().f == ("aa", 1.0)
    assert docs.select(learn_languages(docs.limit(0)).predict(F.col("text")).alias("f")).first().f == ("und", 0.0)
