"""A unigram model with add-one smoothing, used as a baseline for richer language models."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, log10

from stratafit.llm.batches import split_lowercase_words
from stratafit.llm.tallies import MAX_FREQUENT_KEYS, count_keys, sum_over_keys
from stratafit.session import stored

# End-of-text token. Words are never empty, so it cannot collide with one.
END = ""


@dataclass(frozen=True)
class UnigramModel:
    """Training token ``counts``: ASCII-lowercased words, plus one end-of-text token per text."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "UnigramModel":
        """Count the tokens in every row of ``docs``. A null text contributes only an end token."""
        counts = stored(count_keys(docs, _iter_tokens, "string"))
        n_tokens, n_distinct = counts.agg(F.sum("n"), count("*")).first()
        return cls(counts, n_tokens or 0, n_distinct)

    def score(self, docs: DataFrame, n_frequent: int = MAX_FREQUENT_KEYS) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` and ``log10_probability`` for each ``doc_id``.

        Out-of-vocabulary words share one extra vocabulary entry. Rows with the same id, including
        a null id, are aggregated as one document.
        """
        denominator = self.n_tokens + self.n_distinct + 1

        def add_token_scores(tokens: DataFrame) -> DataFrame:
            n = coalesce("n", lit(0))
            score_cols = {
                "n_tokens": lit(1.0),
                "n_known": (n > 0).cast("double"),
                "log10_probability": log10((n + 1) / denominator),
            }
            return (
                tokens.join(self.counts, "key", "left")
                .withColumns(score_cols)
                .drop("n")
            )

        sums = sum_over_keys(
            docs, _iter_tokens, self.counts, add_token_scores, n_frequent
        )
        return sums.withColumns(
            {name: sums[name].cast("long") for name in ("n_tokens", "n_known")}
        )


def _iter_tokens(block: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    words, sizes = split_lowercase_words(block)
    yield words.cast(pa.string()), sizes
    yield pa.repeat(END, len(block)), np.ones(len(block), int)
