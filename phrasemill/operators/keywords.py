"""Word occurrences of listings, the input of every ranking.

Two families of jobs read listings:

* the unweighted jobs join title, description and group name into one text,
  keep its five best phrases and count every word of them per raw city;
* the weighted jobs score each field on its own (all title and group-name
  phrases, the five best description phrases), keep only words of letters
  and numbers longer than two characters, and weight each occurrence by its
  field, per normalised city key.

Occurrences are returned in compressed form: one row per word of each kept
phrase of each distinct (city, text), with `n` the number of listing rows
that share that city and text. Summing `n` (times the weight) gives exact
counts without ever expanding repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.functions.text import concat_text, keep_word, normalize_city, normalize_word
from phrasemill.operators.rake import score_phrases

# Weight of one word occurrence by the field it came from.
FIELD_WEIGHTS: dict[str, float] = {"event_name": 2.0, "group_name": 1.5, "description": 1.0}
# Fields without a title/group weight keep only this many best phrases.
DESCRIPTION_TOP_K = 5
UNWEIGHTED_TOP_K = 5


def concat_texts(listings: DataFrame) -> DataFrame:
    """event_id, city and the joined text of every listing row."""
    return listings.select(
        "event_id",
        "city",
        concat_text("event_name", "description", "group_name").alias("text"),
    )


def field_texts(listings: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One (event_id, city, field, text) row per listing row and analysed field."""
    fields = fields or list(FIELD_WEIGHTS)
    return listings.select("event_id", "city", *fields).unpivot(
        ["event_id", "city"], fields, "field", "text"
    )


def fill_missing(listings: DataFrame) -> DataFrame:
    """Every null STRING value becomes one space; other columns are unchanged."""
    strings = [f.name for f in listings.schema.fields if f.dataType.simpleString() == "string"]
    return listings.na.fill(" ", subset=strings)


def split_words(phrase: str = "phrase"):
    return F.explode(F.split(F.col(phrase), " "))


def unweighted_occurrences(
    listings: DataFrame,
    stop_words: DataFrame,
    top_k: int = UNWEIGHTED_TOP_K,
    fill: bool = False,
) -> DataFrame:
    """(city, word, n): words of the best phrases of each listing's joined text.

    Null cities are dropped and cities are kept verbatim; with ``fill=True``
    nulls first become ' ' and the three fields are joined with one space
    each, as the single-machine counting job does.
    """
    if fill:
        filled = fill_missing(listings)
        base = filled.select(
            "city",
            F.concat(F.col("event_name"), F.lit(" "), F.col("description"), F.lit(" "), F.col("group_name")).alias("text"),
        )
    else:
        base = listings.where(F.col("city").isNotNull()).select(
            "city", concat_text("event_name", "description", "group_name").alias("text")
        )
    phrases = score_phrases(base, "text", ["city"], stop_words, limit=top_k)
    return phrases.select("city", split_words().alias("word"), F.col("rows").alias("n"))


def _weight_of(field: str = "field", weights: dict[str, float] = FIELD_WEIGHTS):
    expr = None
    for name, w in weights.items():
        expr = (F.when(F.col(field) == name, F.lit(float(w))) if expr is None
                else expr.when(F.col(field) == name, F.lit(float(w))))
    return expr


def field_words(
    rows: DataFrame,
    keys: list[str],
    stop_words: DataFrame,
    fields: list[str] | None = None,
    top_k: dict[str, int] | None = None,
) -> DataFrame:
    """(keys, field, word, n): filtered words of each field's phrases, for every value of the key columns.

    Only the description keeps just its best phrases by default. Words must
    pass the letters-and-numbers filter. n: rows with the same keys and text.
    """
    fields = fields or list(FIELD_WEIGHTS)
    top_k = {"description": DESCRIPTION_TOP_K} if top_k is None else top_k
    texts = rows.select(*keys, *fields).unpivot(keys, fields, "field", "text")
    limit = None
    for name, k in top_k.items():
        limit = (F.when(F.col("field") == name, F.lit(k)) if limit is None
                 else limit.when(F.col("field") == name, F.lit(k)))
    phrases = score_phrases(texts, "text", [*keys, "field"], stop_words, limit=limit)
    words = phrases.select(*keys, "field", split_words().alias("word"), F.col("rows").alias("n"))
    return words.where(keep_word("word")).withColumn("word", normalize_word("word"))


def weighted_occurrences(
    listings: DataFrame,
    stop_words: DataFrame,
    weights: dict[str, float] | None = None,
    top_k: dict[str, int] | None = None,
    retrim: bool = False,
) -> DataFrame:
    """(city, field, word, n, weight): the filtered words of each city key with their field's weight."""
    weights = weights or FIELD_WEIGHTS
    keyed = listings.where(F.col("city").isNotNull()).select(normalize_city("city", retrim=retrim).alias("city"), *weights)
    words = field_words(keyed, ["city"], stop_words, list(weights), top_k)
    return words.select("city", "field", "word", "n", _weight_of("field", weights).alias("weight"))


def expand(occurrences: DataFrame, cols: list[str]) -> DataFrame:
    """One row per occurrence: each compressed row repeated `n` times."""
    return occurrences.select(*cols, F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))).alias("_one")).drop("_one")
