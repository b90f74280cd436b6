"""The key phrases of every text ever seen, extracted once.

Texts are addressed by their content, so a text that comes again, in any field
or crawl, is found in the store and not scored again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.operators.rake import score_phrases
from phrasemill.sources.versions import BatchLog
from phrasemill.sources.workspace import materialize, run_folder

TEXT_ID = ["t1", "t2"]
TEXTS = "t1 bigint, t2 bigint, text string"
PHRASES = "t1 bigint, t2 bigint, phrase string, score bigint, rank int"


def with_text_id(rows: DataFrame) -> DataFrame:
    """Adds the 128-bit id of the column `text`."""
    return rows.select("*", F.xxhash64("text").alias("t1"), F.xxhash64(F.lit(1), F.reverse("text"), "text").alias("t2"))


class PhraseStore:
    """Texts and their phrases under a folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.log = spark, BatchLog(spark, path)

    def texts(self) -> DataFrame:
        return self.log.read("texts", TEXTS)

    def phrases(self) -> DataFrame:
        """(t1, t2, phrase, score, rank) of every stored text."""
        return self.log.read("phrases", PHRASES)

    def add(self, texts: DataFrame, stop_words: DataFrame) -> int:
        """Scores the texts (column `text`) that the store lacks and returns how many those were."""
        new = with_text_id(texts.where("text is not null").select("text")).dropDuplicates(TEXT_ID)
        new = materialize(new.join(self.texts(), TEXT_ID, "left_anti").select(*TEXT_ID, "text"), run_folder(self.spark, "new-texts"))
        count = new.count()
        if count:
            found = score_phrases(new, "text", TEXT_ID, stop_words)
            phrases = found.select(*TEXT_ID, "phrase", "score", F.col("rank").cast("int").alias("rank"))
            self.log.add(uuid.uuid4().hex, {"texts": new, "phrases": phrases})
        return count


def weekly_texts(texts: DataFrame, store: PhraseStore) -> DataFrame:
    """(week, texts, new_texts, new_phrases) from rows (week, text) whose texts the store has.

    A text is new in its first week by the calendar.
    """
    seen = with_text_id(texts.where("text is not null")).select("week", *TEXT_ID).distinct()
    first = seen.groupBy(*TEXT_ID).agg(F.min("week").alias("first"))
    sizes = store.phrases().groupBy(*TEXT_ID).agg(F.count(F.lit(1)).alias("n"))
    new = first.join(sizes, TEXT_ID, "left").groupBy(F.col("first").alias("week")).agg(
        F.count(F.lit(1)).alias("new_texts"), F.coalesce(F.sum("n"), F.lit(0)).alias("new_phrases"))
    found = seen.groupBy("week").agg(F.count(F.lit(1)).alias("texts")).join(new, "week", "left")
    return found.select("week", "texts", F.coalesce("new_texts", F.lit(0)).cast("bigint").alias("new_texts"),
                        F.coalesce("new_phrases", F.lit(0)).cast("bigint").alias("new_phrases"))
