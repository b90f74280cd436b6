"""RAKE scoring: the worked example, edge cases, and both stop-word paths."""

from __future__ import annotations

from pyspark.sql import functions as F

from phrasemill.operators.rake import score_phrases

EXAMPLE = "Deep learning and deep neural networks. Learning is fun, deep learning!"


def stops(spark, words=("and", "is", "the", "a")):
    return spark.createDataFrame([(w,) for w in words], "word string")


def phrases(df):
    return [(r["phrase"], r["score"], r["rank"]) for r in df.orderBy("rank").collect()]


def test_worked_example(spark):
    df = spark.createDataFrame([("x", EXAMPLE)], "k string, text string")
    got = phrases(score_phrases(df, "text", ["k"], stops(spark)))
    # deep 7/3, learning 5/3, neural 3, networks 3, fun 1; scaled by 720720.
    assert got == [
        ("deep neural networks", 6006000, 1),
        ("deep learning", 2882880, 2),
        ("learning", 1201200, 3),
        ("fun", 720720, 4),
    ]


def test_rows_count_repeats_and_limit(spark):
    df = spark.createDataFrame([("x", EXAMPLE)] * 3 + [("y", EXAMPLE)], "k string, text string")
    out = score_phrases(df, "text", ["k"], stops(spark), limit=2)
    got = sorted((r["k"], r["rows"], r["phrase"]) for r in out.collect())
    assert got == [("x", 3, "deep learning"), ("x", 3, "deep neural networks"),
                   ("y", 1, "deep learning"), ("y", 1, "deep neural networks")]


def test_texts_without_candidates(spark):
    df = spark.createDataFrame([("a", None), ("b", ""), ("c", "the and a"), ("d", " - . , ")], "k string, text string")
    assert score_phrases(df, "text", ["k"], stops(spark)).count() == 0


def test_breaks_and_separators(spark):
    text = "Alpha\tbeta|gamma (delta) e-mail - x\fy\x0bz  w"
    df = spark.createDataFrame([("k", text)], "k string, text string")
    got = {r["phrase"] for r in score_phrases(df, "text", ["k"], stops(spark)).collect()}
    assert got == {"alpha", "beta", "gamma", "delta", "e-mail", "x y z  w"}


def test_a_long_stop_list_changes_nothing_for_words_it_does_not_add(spark):
    df = spark.createDataFrame([("x", EXAMPLE), ("y", "The cat and the hat. A cat")], "k string, text string")
    few = sorted(map(tuple, score_phrases(df, "text", ["k"], stops(spark)).collect()))
    many = stops(spark).select("word").union(spark.range(25000).selectExpr("concat('unused', id)"))
    assert sorted(map(tuple, score_phrases(df, "text", ["k"], many).collect())) == few


def test_keys_with_nulls_in_different_places_stay_apart(spark):
    df = spark.createDataFrame([("a", None, "red fox"), (None, "a", "red fox")], "k string, m string, text string")
    got = {(r.k, r.m, r.phrase, r.rows) for r in score_phrases(df, "text", ["k", "m"], stops(spark)).collect()}
    assert got == {("a", None, "red fox", 1), (None, "a", "red fox", 1)}


def test_rank_is_total_and_dense(spark):
    # x and y tie at one point each; the tie is broken by phrase text.
    df = spark.createDataFrame([("k", "x. y. z w. z. y")], "k string, text string")
    got = phrases(score_phrases(df, "text", ["k"], stops(spark)))
    assert [p for p, _, _ in got] == ["z w", "z", "x", "y"]
    assert [r for _, _, r in got] == [1, 2, 3, 4]


def test_plan_has_one_exchange_and_no_python(spark):
    df = spark.createDataFrame([("x", EXAMPLE)], "k string, text string")
    plan = score_phrases(df, "text", ["k"], stops(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan
    below = plan[plan.index("Exchange"):]
    assert "partial_count" in below  # copies of a text are combined before rows move
    assert plan.count("Sort ") == 2 and "Window" not in plan  # only texts are sorted, never their words


def test_only_the_best_phrases_of_a_text_move(spark):
    df = spark.createDataFrame([("x", EXAMPLE)], "k string, text string")
    plan = score_phrases(df, "text", ["k"], stops(spark), limit=5)._jdf.queryExecution().executedPlan().toString()
    assert "regexp_replace" not in plan[:plan.index("Exchange")]


def test_repeats_in_a_long_text(spark):
    # Made-up text: 2,000 times the same two phrases, and as many that occur once.
    text = "red fox. red. " * 2000 + " ".join(f"w{i} fox." for i in range(2000))
    got = phrases(score_phrases(spark.createDataFrame([("x", text)], "k string, text string"), "text", ["k"], stops(spark)))
    red, fox = 6000 * 720720 // 4000, 2 * 720720
    assert len(got) == 2002
    assert got[0] == ("w0 fox", 2 * 720720 + fox, 1)
    assert got[-2:] == [("red fox", red + fox, 2001), ("red", red, 2002)]
