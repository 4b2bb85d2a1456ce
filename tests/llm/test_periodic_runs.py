import random
from itertools import permutations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.support import documents, random_words, sha256
from tests.support import assert_same_rows, records
from tripflow.llm import periodic_runs
from tripflow.llm.periodic_runs import find_periodic_runs, search_texts
from tripflow.llm.recompression import BACKWARD, FORWARD, RunLengthGrammar
from tripflow.llm.summaries import summarize_runs

REPEATS = st.lists(
    st.tuples(st.text("abc", min_size=1, max_size=7), st.integers(1, 6)), max_size=6
)


def expected(text: str | None, min_words: int = 12) -> dict:
    words = plain.WORD.findall(text or "")
    runs = plain.periodic_runs(words, min_words)
    run_records = [dict(zip(("start", "length", "period"), run)) for run in runs]
    return {"runs": run_records, "collapsed": plain.collapsed(words, runs)}


def fibonacci_word(length: int) -> str:
    """Return a prefix of the Fibonacci word, which has a near-maximal number of overlapping runs."""
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@given(REPEATS)
@settings(deadline=None, max_examples=60)
def test_grammar_computes_exact_longest_common_extensions(repeats):
    symbols = [
        0,
        *(ord(letter) for pattern, count in repeats for letter in pattern * count),
        1,
    ]
    grammar = RunLengthGrammar(np.array(symbols))
    pairs = list(permutations(range(len(symbols)), 2))
    for step in (FORWARD, BACKWARD):
        expected_lengths = [
            len(commonprefix([symbols[i::step], symbols[j::step]])) for i, j in pairs
        ]
        assert grammar.extensions(*np.array(pairs).T, step).tolist() == expected_lengths


def test_grammar_has_bounded_depth_and_linear_size():
    for symbols in (
        np.arange(100_000) % 7,
        np.random.default_rng(1).integers(0, 3, 100_000),
    ):
        levels = RunLengthGrammar(np.concatenate([[8], symbols, [9]])).levels
        assert len(levels) < 120 and sum(
            len(level.symbols) for level in levels
        ) < 10 * len(symbols)


@given(st.lists(REPEATS, min_size=1, max_size=4), st.sampled_from([0, 2, 5, 12]))
@settings(deadline=None, max_examples=200)
def test_runs_match_brute_force(texts, min_words):
    texts = [
        " ".join("".join(pattern * count for pattern, count in repeats))
        for repeats in texts
    ]
    assert search_texts(pa.array(texts), min_words).to_pylist() == [
        expected(text, min_words) for text in texts
    ]


def test_results_are_independent_of_grid_batch_size(monkeypatch):
    texts = [
        " ".join(fibonacci_word(700)),
        " ".join(random.Random(3).choices("ab", k=900)),
    ]
    monkeypatch.setattr(periodic_runs, "GRID_POINTS", 50)
    assert search_texts(pa.array(texts), 12).to_pylist() == list(map(expected, texts))


def test_returns_one_result_per_edge_case_row(spark):
    periodic_text = "round and\x0bround\tit goes \r\n" * 4
    texts = [
        None,
        "",
        " \n",
        "a " * 11,
        " a" * 12,
        "a a\x1f" * 20,
        "é 𝒳 " * 9,
        periodic_text,
        periodic_text,
        "A a " * 3 + "a " * 6,
    ]
    rows = [*enumerate(texts), (7, periodic_text), (None, periodic_text)]
    actual = records(
        find_periodic_runs(
            documents(spark, rows, clashing=["runs", "collapsed", "start"])
        )
    )
    assert actual == [
        {"doc_id": doc_id, "text": text, "start": "start", **expected(text)}
        for doc_id, text in rows
    ]
    assert records(find_periodic_runs(documents(spark, []))) == []


def test_finds_runs_at_end_of_long_text(spark):
    prefix = random_words("opening", 250_000)
    pattern = random_words("unit", 60_000)
    text = " ".join([*prefix, *pattern, *pattern, "END", *["ha"] * 100_000])
    (actual,) = records(find_periodic_runs(documents(spark, [(1, text)])).drop("text"))
    assert [tuple(run.values()) for run in actual["runs"]] == [
        (250_000, 120_000, 60_000),
        (370_001, 100_000, 1),
    ]
    assert actual["collapsed"] == " ".join([*prefix, *pattern, "END", "ha"])


def test_plan_has_single_search_call_and_no_shuffle(spark):
    plan = (
        find_periodic_runs(documents(spark, [(1, "a")]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("search(") == 1 and "Exchange" not in plan


def test_summary_breaks_longest_run_ties_by_earliest_start(spark):
    docs_df = documents(
        spark, [(1, "x " + "a b c " * 4 + "a y " + "d " * 13), (2, None)]
    )
    periodic_summary = (
        1,
        2,
        1,
        13,
        3,
        4333,
        sha256("1,13,3\n15,13,1\n"),
        sha256("x a b c y d"),
    )
    empty_summary = (2, 0, None, None, None, None, sha256(""), sha256(""))
    assert_same_rows(
        summarize_runs(find_periodic_runs(docs_df)), [periodic_summary, empty_summary]
    )
