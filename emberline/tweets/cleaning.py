"""Tweet text normalization and stop word removal."""

import re
from dataclasses import dataclass

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from emberline.functions.text import SPACE, WORD
from emberline.plans.layout import evaluate_once

SENTIMENTS = ("positive", "negative", "neutral")

# Stop word lists, longest first. Words under three letters are already removed by the length filter.
FULL_STOP_WORDS = """
    myself our you your him his she her its they them their what which who this that these those are was were been
    being have has had does did will would could should may might the and but for with about not
""".split()
SHORT_STOP_WORDS = """
    our you your him his she her its they them this that these those are was were been have has had does did will
    would could should the and but for with not
""".split()
MINIMAL_STOP_WORDS = "you him she her they this that are was were have has does the and but for with not".split()


@dataclass(frozen=True)
class CleaningRules:
    """Lowercases text and removes URLs, mentions, hashtags, characters outside a-z, short words and stop words.

    The rules form a single SQL expression so that they can be saved with a model, preventing training-serving skew.
    """

    stop_words: tuple[str, ...] = tuple(FULL_STOP_WORDS)
    min_length: int = 3
    drop_www_links: bool = True

    def expression(self) -> str:
        """Return a SQL expression that cleans the ``text`` column. Nulls become empty strings."""
        url_regex = rf"(?:{'http|www' if self.drop_www_links else 'http'})[^{SPACE}]+"
        noise_regex = rf"[@#][{WORD}]+|[^a-z{SPACE}]"
        cleaned = f"regexp_replace(regexp_replace(lower(coalesce(text, '')), r'{url_regex}', ''), r'{noise_regex}', '')"
        tokens = f"regexp_extract_all({cleaned}, '[a-z]{{{self.min_length:d},}}', 0)"
        # Tokens only contain a-z, so other stop words can be skipped. The rest are safe to quote as SQL literals.
        stop_words_sql = ", ".join(
            f"'{word}'"
            for word in ("", *self.stop_words)
            if re.fullmatch("[a-z]*", word)
        )
        return (
            f"array_join(filter({tokens}, word -> word NOT IN ({stop_words_sql})), ' ')"
        )

    def stage(self, output_col: str) -> SQLTransformer:
        """Return a pipeline stage that applies the rules to the ``text`` column."""
        return SQLTransformer(
            statement=f"SELECT *, {self.expression()} AS {output_col} FROM __THIS__"
        )


DEFAULT_RULES = CleaningRules()


def preprocess_tweets(
    tweets: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``text_clean`` and drop tweets that are empty after cleaning."""
    return evaluate_once(tweets, text_clean=expr(rules.expression())).filter(
        col("text_clean") != ""
    )


def filter_labelled(tweets: DataFrame) -> DataFrame:
    """Return the tweets whose ``sentiment`` exactly matches one of the three labels."""
    return tweets.filter(col("sentiment").isin(*SENTIMENTS))
