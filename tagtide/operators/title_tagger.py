"""Predict a technology tag from the words of a title.

The model is a noisy-OR: each word is independent evidence for the few tags that it co-occurs with
far more often than chance. The model is a table of informative words, trained by counting and
applied with a join, so neither the vocabulary nor the model has to fit in memory.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.reuse import with_pushdown_barrier
from tagtide.functions.text import tag_to_word, distinct_words
from tagtide.operators.skew import salted_join
from tagtide.operators.tags import collect_tag_names
from tagtide.sources.scratch import materialize, to_local_relation

WILSON_Z_SCORE = 3.0
MIN_WEIGHT = 0.02
NAME_WEIGHT = 1.5

# Sentinel word appended to every title; its counts give each tag's base rate.
_ALL_TITLES_KEY = ""


class TitleTagger(NamedTuple):
    """Noisy-OR title classifier.

    ``evidence`` is ``(word, tag, weight)``; ``base_rates`` is a local relation of ``(tag, rate)``.
    """

    evidence: DataFrame
    base_rates: DataFrame

    @classmethod
    def learn(cls, corpus: DataFrame, popular: DataFrame) -> "TitleTagger":
        """Train on co-occurrences of title words with the tags in the local relation ``popular``.

        Articles are deduplicated first; otherwise every word of a repeated title would look like
        strong evidence. A tag's own name is evidence for it even with few supporting articles.
        """
        tag_names = collect_tag_names(popular)
        labels = F.filter(
            F.array_distinct("clean_tags"), lambda tag: tag.isin(tag_names)
        )
        words = F.array_append(
            distinct_words(F.coalesce("title", F.lit(""))), _ALL_TITLES_KEY
        )
        # The null tag counts all titles with the word, so a word's window is at most 101 rows.
        counts = materialize(
            corpus.select(
                "title",
                with_pushdown_barrier(F.array_append(labels, F.lit(None))).alias(
                    "labels"
                ),
            )
            .distinct()
            .select(F.explode(words).alias("word"), "labels")
            .select("word", F.explode("labels").alias("tag"))
            .groupBy("word", "tag")
            .count()
            .withColumn("titles", F.max("count").over(Window.partitionBy("word")))
            .filter(F.col("tag").isNotNull())
        )
        rate = (F.col("count") / (F.col("titles") + 1)).alias("rate")
        tag_totals = counts.filter(F.col("word") == _ALL_TITLES_KEY)
        base_rates = to_local_relation(tag_totals.select("tag", rate), len(tag_names))
        lower_bound = _wilson_lower_bound(F.col("count"), F.col("titles"))
        weight = F.log1p(-F.col("rate")) - F.log1p(-lower_bound)
        informative_words = counts.join(F.broadcast(base_rates), "tag").filter(
            weight >= MIN_WEIGHT
        )
        most_common_tag = base_rates.orderBy(F.desc("rate"), "tag").limit(1)
        evidence = (
            informative_words.select("word", "tag", weight.alias("weight"))
            .union(
                base_rates.select(tag_to_word(F.col("tag")), "tag", F.lit(NAME_WEIGHT))
            )
            .union(most_common_tag.select(F.lit(_ALL_TITLES_KEY), "tag", F.lit(0.0)))
        )
        # Decimal sums are order-independent, so identical titles get identical predictions.
        decimal_evidence = evidence.withColumn(
            "weight", F.col("weight").cast("decimal(8, 6)")
        )
        return cls(materialize(decimal_evidence), base_rates)

    def predict(self, stories: DataFrame) -> DataFrame:
        """Return ``(title, stories, tag, confidence)`` for each distinct title containing a word.

        A title without informative words falls back to the most common tag, at its base rate.
        """
        titles = materialize(
            stories.groupBy("title")
            .agg(F.count("*").alias("stories"))
            .withColumn("words", with_pushdown_barrier(distinct_words(F.col("title"))))
            .filter(F.array_size("words") > 0)
            .withColumn("title_id", F.monotonically_increasing_id())
        )
        words = titles.select(
            "title_id",
            F.explode(F.array_append("words", _ALL_TITLES_KEY)).alias("word"),
        )
        error_probability = (1 - F.col("rate")) * F.exp(-F.col("weight").cast("double"))
        predictions = (
            salted_join(words, self.evidence, ["word"])
            .groupBy("title_id", "tag")
            .agg(F.sum("weight").alias("weight"))
            .join(F.broadcast(self.base_rates), "tag")
            .groupBy("title_id")
            .agg(F.min(F.struct(error_probability.alias("doubt"), "tag")).alias("best"))
        )
        confidence = (1 - F.col("best.doubt")).alias("confidence")
        return titles.join(predictions, "title_id").select(
            "title", "stories", "best.tag", confidence
        )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval, which discounts rare words."""
    z = WILSON_Z_SCORE
    margin = z * F.sqrt(successes * (1 - successes / trials) + z**2 / 4)
    return (successes + z**2 / 2 - margin) / (trials + z**2)
