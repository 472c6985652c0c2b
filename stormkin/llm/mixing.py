"""Corpus resampling by raking, to match target token shares on several margins at once.

Tokens are summed per *cell*, a combination of margin values such as source, language and topic.
Iterative proportional fitting (Deming and Stephan, 1940) rescales the cells to each margin in turn
until all targets are met. A cell's sampling rate is its fitted token count divided by its actual
token count. The documents are scanned twice and need no shuffle.
"""

import logging
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from stormkin.llm.frames import with_text_columns
from stormkin.llm.words import Words
from stormkin.side_tables import side_table

log = logging.getLogger(__name__)

MAX_STRATA = 1_000_000
MAX_ITERATIONS = 1000
TOLERANCE = 1e-6

# Without this cap, infeasible targets would make the weights of cells at capacity grow without bound.
_MAX_WEIGHT = 1e12


@dataclass(frozen=True)
class TemperedTarget:
    """Target shares proportional to token counts raised to ``exponent``: 1 is unchanged, 0 is uniform."""

    exponent: float


Target = Mapping[Hashable, float] | TemperedTarget


@dataclass(frozen=True)
class Mixture:
    """Fitted ``cells`` with their ``tokens`` and sampling ``rate``, and the largest ``gap`` to a target share."""

    margins: list[str]
    cells: DataFrame
    gap: float


def rake(
    capacities: np.ndarray, codes: Sequence[np.ndarray], targets: Sequence[np.ndarray]
) -> tuple[np.ndarray, float]:
    """Return each cell's fitted share, capped at its capacity, and the largest remaining gap to a target.

    For each margin, ``codes`` holds each cell's encoded value and ``targets`` holds each value's share.
    """
    weights = capacities / (capacities.sum() or 1)

    def compute_marginal(margin_codes: np.ndarray, target: np.ndarray) -> np.ndarray:
        return np.bincount(margin_codes, np.minimum(weights, capacities), len(target))

    for _ in range(MAX_ITERATIONS):
        for margin_codes, target in zip(codes, targets):
            actual = compute_marginal(margin_codes, target)
            factors = np.divide(
                target, actual, out=np.zeros(len(target)), where=actual > 0
            )
            weights = np.minimum(weights * factors[margin_codes], _MAX_WEIGHT)
        gap = max(
            np.abs(compute_marginal(*pair) - pair[1]).max(initial=0)
            for pair in zip(codes, targets)
        )
        if gap <= TOLERANCE:
            break
    return np.minimum(weights, capacities), float(gap)


def _weights(target: Target, values: pa.Array, token_counts: np.ndarray) -> np.ndarray:
    if isinstance(target, TemperedTarget):
        return np.maximum(token_counts, 1) ** target.exponent
    weights = np.array(
        [target.get(value, 0.0) for value in values.to_pylist()], dtype=float
    )
    if not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("target weights must be finite and not negative")
    return weights


def _compute_capped_shares(weights: np.ndarray, capacities: np.ndarray) -> np.ndarray:
    """Return shares proportional to the weights, redistributing any excess over capacity to the other values."""
    is_capped = np.zeros(len(weights), dtype=bool)
    while True:
        scale = (1 - capacities[is_capped].sum()) / (weights[~is_capped].sum() or 1)
        shares = np.where(is_capped, capacities, scale * weights)
        if (shares <= capacities).all():
            return shares
        is_capped |= shares > capacities


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    tokens_col: str = "n_tokens",
    size: float = 0.5,
    max_rate: float = 1.0,
    max_cells: int = MAX_STRATA,
) -> Mixture:
    """Fit per-cell sampling rates to ``targets``, which maps each column to the weights of its values.

    The expected sample size is ``size`` times the corpus token count. Rates are capped at ``max_rate``,
    so by default no document is repeated. If a value has too few tokens for its share, the shortfall is
    redistributed to the others. Raking runs on the driver, so more than ``max_cells`` cells is an error.

    Null is treated as a regular value, and values without a weight get a zero share. Null and negative
    token counts are treated as 0, cells without tokens get rate 0, and empty input produces no cells.
    If the targets conflict, for example when a language has only one source, the last margin takes
    precedence, ``gap`` reports the largest deviation of the others, and a warning is logged.
    """
    if not (targets and size > 0 and 0 < max_rate < np.inf):
        raise ValueError(
            "name at least one margin, and give a positive size and max_rate"
        )
    doc_tokens = greatest(col(tokens_col).cast("long"), lit(0))
    cell_totals_df = docs.groupBy(struct(*targets).alias("cell")).agg(
        F.sum(doc_tokens).alias("tokens")
    )
    cells = cell_totals_df.orderBy("cell").limit(max_cells + 1).toArrow()
    if len(cells) > max_cells:
        raise ValueError(f"the margins form more than {max_cells} cells")

    cell_tokens = cells["tokens"].to_numpy().astype(float)
    token_budget = size * max(cell_tokens.sum(), 1)
    codes, target_shares = [], []
    for target, column in zip(
        targets.values(), cells["cell"].combine_chunks().flatten()
    ):
        encoded = column.dictionary_encode("encode")
        codes.append(encoded.indices.to_numpy())
        available_tokens = np.bincount(codes[-1], cell_tokens, len(encoded.dictionary))
        weights = _weights(target, encoded.dictionary, available_tokens)
        target_shares.append(
            _compute_capped_shares(weights, max_rate * available_tokens / token_budget)
        )
    shares, gap = rake(max_rate * cell_tokens / token_budget, codes, target_shares)
    if gap > TOLERANCE:
        log.warning("the target shares cannot all be met; the largest gap is %.3g", gap)
    rates = cells.append_column(
        "rate",
        [np.minimum(shares * token_budget / np.maximum(cell_tokens, 1), max_rate)],
    )
    return Mixture(list(targets), docs.sparkSession.createDataFrame(rates), gap)


def sample_mixture(
    docs: DataFrame, mixture: Mixture, id_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's fitted sampling ``rate`` and its number of sampled ``copies``.

    A rate of 0.3 gives one copy with probability 0.3, and 2.3 gives two additional copies. Sampling uses
    a hash of the id and seed, so it is deterministic across runs and task retries. Rows with the same
    id, including null, get the same random value. Cells not seen during fitting get rate 0. All rows
    are preserved, and existing columns with these names are overwritten.
    """
    join_keys = [
        col("cell")[name].alias(f"margin_{index}")
        for index, name in enumerate(mixture.margins)
    ]
    rates_df = side_table(mixture.cells.select(*join_keys, "rate"))
    key_pairs = zip(mixture.margins, rates_df.columns)
    join_cond = [col("row")[name].eqNullSafe(col(key)) for name, key in key_pairs]
    rows_df = docs.drop("rate", "copies").select(struct("*").alias("row"))
    rate = coalesce("rate", lit(0.0))
    random_value = (
        shiftrightunsigned(xxhash64(col("row")[id_col], lit(seed)), 11) / 2.0**53
    )
    copies = floor(rate) + (random_value < rate % 1).cast("long")
    return rows_df.join(rates_df, join_cond, "left").select(
        "row.*", rate.alias("rate"), copies.alias("copies")
    )


def explode_copies(sampled_df: DataFrame) -> DataFrame:
    """Emit each row from :func:`sample_mixture` once per sampled copy, dropping ``rate`` and ``copies``."""
    once_per_copy = explode(array_repeat(lit(0), col("copies").cast("int")))
    return sampled_df.withColumn("copies", once_per_copy).drop("rate", "copies")


def with_words_and_topic(
    docs: DataFrame, text_col: str = "text", num_topics: int = 8
) -> DataFrame:
    """Add proxy token counts and topic labels to a corpus that has neither.

    ``n_tokens`` counts whitespace-separated words. ``topic`` hashes the text's keyword (its most frequent
    word of at least eight bytes) into one of ``num_topics`` buckets, and is null if there is no such word.
    """

    def extract_features(texts: pa.Array) -> pa.RecordBatch:
        words = Words.between_blanks(texts)
        topic = pa.array(words.keywords() % num_topics, pa.int32())
        return pa.record_batch({"n_tokens": np.diff(words.offsets), "topic": topic})

    return with_text_columns(
        docs, text_col, extract_features, "n_tokens long, topic int"
    )
