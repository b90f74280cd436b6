"""RAKE key-phrase extraction as DataFrame operations.

RAKE (Rose, Engel, Cramer and Cowley, "Automatic Keyword Extraction from
Individual Documents", 2010) splits a text into candidate phrases at
punctuation and stop words, scores each word by degree over frequency, and
scores a phrase by the sum of its word scores.

The rule used here:

1. Lower-case the text. Each of . ! ? , ; : ( ) [ ] " | tab CR LF is a break.
2. Split the rest on runs of space, form feed and vertical tab. A stop word or
   a lone '-' token is a break.
3. Token runs between breaks, joined by one space, are the candidates.
4. Over all candidates of the text, repeats included, freq(w) counts the
   occurrences of token w and deg(w) sums the token counts of the candidates
   holding them.
5. word score = floor(deg * 720720 / freq), an exact BIGINT (720720 is
   lcm(1..16)); phrase score = sum of its tokens' word scores.
6. One row per distinct candidate, ranked by score descending, then phrase
   ascending by code point.

Plan shape: a text is scored inside its own row. Sorting the text's words
brings equal ones together, so that their statistics are sums over neighbours,
and no row per word is ever shuffled, sorted or held by a task. Equal texts are
combined into one row with a count, by a 128-bit content id and first where
they are read, so a common text moves once per task. That is the only exchange.
With a limit, a text is scored before it moves, and only its best phrases do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_SCORE_SCALE = 720720  # lcm(1..16): word scores stay exact integers

# Characters that end a phrase, as a regex character class.
_BREAK_CHARS = r'[.!?,;:()\[\]"|\t\r\n]'
# Separators between tokens inside a phrase run.
_TOKEN_SEPARATORS = r"[ \f\x0B]+"
# The marker that stands for a break while splitting; it cannot occur in a
# token, since '|' is itself a break character.
_MARK = "|"

_ID = ["_t1", "_t2"]


def _tokens(text: Column) -> Column:
    spaced = F.regexp_replace(F.lower(text), _BREAK_CHARS, f" {_MARK} ")
    return F.split(spaced, _TOKEN_SEPARATORS)


def _phrases_from_marked(tokens: Column) -> Column:
    runs = F.split(F.array_join(tokens, " "), r"\|")
    return F.filter(F.transform(runs, lambda p: F.trim(p)), lambda p: p != "")


def candidate_phrases(text: Column, stop_words: list[str]) -> Column:
    """Array of the candidate phrases of `text`, repeats included, in text order."""
    stops = sorted(set(stop_words))
    marked = F.transform(
        _tokens(text),
        lambda t: F.when(t.isin(stops) | (t == "-"), F.lit(_MARK)).otherwise(t),
    )
    return _phrases_from_marked(marked)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often `use` names it."""
    return F.transform(F.array(value), use)[0]


def _each_run(items: Column, field: str, value: Callable[[Column], Column]) -> Column:
    """`value` of each run of structs with equal values of `field` in a sorted array."""

    def cut(items: Column) -> Column:
        first = F.transform(items, lambda x, i: F.when((i == 0) | (x[field] != F.get(items, i - 1)[field]), i))
        return _with(F.array_compact(first), lambda at: F.transform(at, lambda start, k: _with(
            F.slice(items, start + 1, F.coalesce(F.get(at, k + 1), F.size(items)) - start), value)))

    return _with(items, cut)


def _total(items: Column, field: str) -> Column:
    return F.aggregate(items, F.lit(0).cast("bigint"), lambda total, x: total + x[field])


def ranked_phrases(text: Column, stop_words: list[str]) -> Column:
    """Array of (phrase, score) of the distinct candidates of `text`, best first."""

    def word_scores(run: Column) -> Column:
        score = F.call_function("div", _total(run, "n") * WORD_SCORE_SCALE, F.size(run).cast("bigint"))
        return _with(score, lambda s: F.transform(run, lambda x: F.struct(x["at"].alias("at"), s.alias("score"))))

    def ranked(phrases: Column) -> Column:
        words = F.flatten(F.transform(phrases, lambda p, at: _with(F.split(p, " "), lambda tokens: F.transform(
            tokens, lambda t: F.struct(t.alias("word"), at.alias("at"), F.size(tokens).alias("n"))))))
        scores = F.sort_array(F.flatten(_each_run(F.sort_array(words), "word", word_scores)))
        scored = _each_run(scores, "at", lambda run: F.struct(
            (-_total(run, "score")).alias("minus"), F.get(phrases, run[0]["at"]).alias("phrase")))
        # Repeats of a phrase have one score and so are neighbours.
        best = _with(F.sort_array(scored), lambda all_: F.filter(
            all_, lambda x, i: (i == 0) | (x["phrase"] != F.get(all_, i - 1)["phrase"])))
        return F.transform(best, lambda x: F.struct(x["phrase"].alias("phrase"), (-x["minus"]).alias("score")))

    return _with(candidate_phrases(text, stop_words), ranked)


def score_phrases(
    df: DataFrame,
    text_col: str,
    keys: list[str],
    stop_words: DataFrame,
    limit: int | Column | None = None,
) -> DataFrame:
    """RAKE phrases of every distinct (keys, text) of `df`.

    Returns one row per distinct candidate phrase of each distinct
    (keys, text): the key columns, `rows` (how many rows of `df` have that
    keys and text), `phrase`, `score` (BIGINT, scaled by 720720) and `rank`
    (from 1). Null texts and texts without candidates give no rows. `limit`
    keeps ranks up to a number, or up to a per-row Column over the keys
    (null keeps all).
    """
    # The stop list is a vocabulary file, whose size does not follow the data.
    stops = [r["word"] for r in stop_words.select("word").collect()]
    data = df.select(*keys, F.col(text_col).alias("_text")).where(F.col("_text").isNotNull())
    ident = [*keys, "_text", *[F.col(k).isNull() for k in keys]]
    if limit is None:
        # A whole phrase list is longer than its text, so the text moves.
        moved = F.col("_text")
        found = ranked_phrases(F.col("_moved"), stops)
    else:
        cap = limit if isinstance(limit, Column) else F.lit(limit)
        moved = F.slice(ranked_phrases(F.col("_text"), stops), 1, F.coalesce(cap, F.lit(2**31 - 1)))
        found = F.col("_moved")
    texts = (
        data.select(*keys, F.xxhash64(*ident).alias("_t1"), F.xxhash64(*reversed(ident)).alias("_t2"), moved.alias("_moved"))
        .groupBy(*_ID)
        .agg(*[F.first(c).alias(c) for c in [*keys, "_moved"]], F.count(F.lit(1)).alias("rows"))
    )
    phrases = texts.select(*keys, "rows", F.posexplode(found).alias("_at", "_found"))
    return phrases.select(*keys, "rows", "_found.phrase", "_found.score", (F.col("_at") + 1).alias("rank"))
