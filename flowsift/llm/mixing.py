"""Sample a corpus to target shares by iterative proportional fitting (raking), using only the DataFrame API.

Documents are aggregated into cells, one per combination of source, language and topic. The cells' sampling
probabilities are scaled to each marginal in turn until they converge, and each document is then sampled with its
cell's probability. Cells and marginals are never collected to the driver, so this scales to millions of sources.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    md5,
    posexplode,
    to_json,
    try_divide,
    unhex,
    when,
)

from flowsift.functions.randomness import random_fraction
from flowsift.llm.joins import join_numeric_lookup, join_salted, unique_column_name
from flowsift.schema import SEED
from flowsift.session import materialize_as_parquet

log = logging.getLogger(__name__)

# Up to this many cells are raked with window functions in one task, saving a shuffle per step with identical results.
SINGLE_TASK_CELLS = 200_000
_SWEEPS_PER_CHECK = 5


@dataclass(frozen=True)
class Marginal:
    """The target share of sampled tokens for each value of a column.

    Values in ``shares`` get their explicit share. All others, including null, split the remainder in proportion to
    their token count raised to ``exponent``: 1 preserves their proportions and 0 makes them uniform. Shares of values
    with no tokens are redistributed to the other values.
    """

    column: Column | str
    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError("shares must not be negative or add up to more than 1")


@dataclass(frozen=True)
class Mix:
    """Corpus mixing configuration.

    ``budget`` is the fraction of tokens to keep. Raking has converged once a sweep over all marginals changes no
    probability by more than ``tolerance``.
    """

    marginals: Sequence[Marginal]
    tokens: Column | str
    budget: float
    tolerance: float = 1e-3
    max_sweeps: int = 50
    seed: int = SEED

    def values(self) -> Column:
        """Return an array of the document's value for each marginal."""
        return array(
            *(_to_column(marginal.column).cast("string") for marginal in self.marginals)
        )

    def lot(self, doc_id: str) -> Column:
        """Return a seeded random number from 0 to 1. A document is sampled if this is below its probability."""
        return random_fraction("mix", doc_id, seed=self.seed)


def mix_documents(docs: DataFrame, mix: Mix, doc_id: str = "doc_id") -> DataFrame:
    """Add ``probability`` and a ``sampled`` flag to every row, replacing existing columns with those names.

    Sampling is without replacement, so a value with too few tokens for its share is kept in full and misses its
    target. If marginals conflict, the last takes precedence. Null is treated as a regular value. Null or negative
    token counts are treated as 0, and those documents are sampled with their cell's probability. The random draw
    depends only on ``doc_id`` and the seed, so it is the same for duplicate ids and across task retries. Empty input
    returns an empty result.
    """
    probability_col = unique_column_name("chance", docs)
    columns = {
        "probability": col(probability_col),
        "sampled": mix.lot(doc_id) < col(probability_col),
    }
    return (
        _with_sampling_probability(docs, mix, doc_id, probability_col)
        .withColumns(columns)
        .drop(probability_col)
    )


def sample_documents(docs: DataFrame, mix: Mix, doc_id: str = "doc_id") -> DataFrame:
    """Return the rows that ``mix_documents`` marks as sampled, with only their original columns."""
    probability_col = unique_column_name("chance", docs)
    return (
        _with_sampling_probability(docs, mix, doc_id, probability_col)
        .filter(mix.lot(doc_id) < col(probability_col))
        .drop(probability_col)
    )


def rake(
    docs: DataFrame, mix: Mix, single_task_cells: int = SINGLE_TASK_CELLS
) -> DataFrame:
    """Fit sampling probabilities and return one row per cell with its ``cell`` key, ``tokens`` and ``probability``.

    ``values`` lists the cell's value for each marginal, and ``wanted`` each value's token target across all cells.
    """
    tokens = greatest(_to_column(mix.tokens).cast("double"), lit(0.0))
    cell_totals = docs.groupBy(mix.values().alias("values")).agg(
        F.sum(tokens).alias("tokens")
    )
    initial_columns = {
        "cell": _hash_key(col("values")),
        "probability": lit(min(float(mix.budget), 1.0)),
    }
    cells = materialize_as_parquet(
        cell_totals.withColumns(initial_columns), "mix-cells"
    )
    cell_count, total_tokens = cells.agg(count("*"), F.sum("tokens")).first()
    if not total_tokens:
        return cells.withColumn("wanted", array_repeat(lit(0.0), len(mix.marginals)))
    targets = [
        _compute_token_targets(cells, axis, marginal, mix.budget * total_tokens)
        for axis, marginal in enumerate(mix.marginals)
    ]
    for axis, target_tokens in enumerate(targets):
        margin_key = _hash_key(array(col("values")[axis]))
        cells = join_numeric_lookup(
            cells.withColumn(f"margin_{axis}", margin_key),
            target_tokens,
            f"margin_{axis}",
            "cell",
            "left",
        )

    scale_fn = _scale_by_window if cell_count <= single_task_cells else _scale_by_join
    for sweep in range(1, mix.max_sweeps + 1):
        cells = cells.withColumn("before", col("probability"))
        for axis in range(len(targets)):
            cells = scale_fn(cells, f"margin_{axis}", col(f"wanted_{axis}"))
        if sweep % _SWEEPS_PER_CHECK == 0 or sweep == mix.max_sweeps:
            cells = materialize_as_parquet(cells, "mix-cells")
            if cells.filter(
                F.abs(col("probability") - col("before")) > mix.tolerance
            ).isEmpty():
                break
    else:
        log.warning("raking had not settled after %d sweeps", mix.max_sweeps)
    target_tokens = array(
        *(coalesce(f"wanted_{axis}", lit(0.0)) for axis in range(len(targets)))
    )
    return cells.select(
        "cell", "values", "tokens", "probability", target_tokens.alias("wanted")
    )


def marginal_fit(cells: DataFrame) -> DataFrame:
    """Compare the output of ``rake`` with its targets to reveal underrepresented values and conflicting marginals.

    Returns one row per ``marginal`` (its index in the mix) and ``value``, including null, with the ``tokens`` in the
    corpus, the target ``wanted_tokens`` and the ``expected_tokens`` in a sample.
    """
    by_value = cells.select(
        "*", posexplode("values").alias("marginal", "value")
    ).groupBy("marginal", "value")
    return by_value.agg(
        F.sum("tokens").alias("tokens"),
        F.max(col("wanted")[col("marginal")]).alias("wanted_tokens"),
        F.sum(col("tokens") * col("probability")).alias("expected_tokens"),
    )


def _with_sampling_probability(
    docs: DataFrame, mix: Mix, doc_id: str, probability_col: str
) -> DataFrame:
    join_key = unique_column_name("cell", docs)
    cells = rake(docs, mix).select(
        col("cell").alias(join_key), col("probability").alias(probability_col)
    )
    return join_numeric_lookup(
        docs.withColumn(join_key, _hash_key(mix.values())), cells, join_key, doc_id
    ).drop(join_key)


def _compute_token_targets(
    cells: DataFrame, axis: int, marginal: Marginal, budget_tokens: float
) -> DataFrame:
    """Return the join key and target token count for each value of a marginal."""
    value = col("values")[axis]
    explicit_share = coalesce(
        *(
            when(col("value") == name, float(share))
            for name, share in marginal.shares.items()
        ),
        lit(None).cast("double"),
    )
    value_totals = (
        cells.filter("tokens > 0")
        .groupBy(value.alias("value"))
        .agg(F.sum("tokens").alias("tokens"))
    )
    value_totals = value_totals.withColumns(
        {
            "stated": explicit_share,
            "size": when(explicit_share.isNull(), F.pow("tokens", marginal.exponent)),
        }
    )
    explicit_total, weight_total = value_totals.agg(
        F.sum("stated"), F.sum("size")
    ).first()
    remainder = max(1 - sum(marginal.shares.values()), 0.0) if weight_total else 0.0
    share = coalesce("stated", remainder * col("size") / (weight_total or 1.0)) / (
        (explicit_total or 0.0) + remainder or 1.0
    )
    targets = value_totals.select(_hash_key(array("value")), share * budget_tokens)
    return materialize_as_parquet(
        targets.toDF(f"margin_{axis}", f"wanted_{axis}"), "mix-targets"
    )


def _scale_by_window(cells: DataFrame, margin: str, wanted: Column) -> DataFrame:
    expected = F.sum(col("tokens") * col("probability")).over(
        Window.partitionBy(margin)
    )
    return cells.coalesce(1).withColumn(
        "probability", _scale_probability(wanted, expected)
    )


def _scale_by_join(cells: DataFrame, margin: str, wanted: Column) -> DataFrame:
    margin_totals = cells.groupBy(margin).agg(
        F.sum(col("tokens") * col("probability")).alias("expected")
    )
    scaled = join_salted(cells, margin_totals, margin, "cell").withColumn(
        "probability", _scale_probability(wanted, col("expected"))
    )
    return materialize_as_parquet(scaled.drop("expected"), "mix-cells")


def _scale_probability(wanted: Column, expected: Column) -> Column:
    return least(
        col("probability") * coalesce(try_divide(wanted, expected), lit(1.0)), lit(1.0)
    )


def _hash_key(values: Column) -> Column:
    """Hash a string array of any length, which may contain nulls, to a 16-byte join key."""
    return coalesce(unhex(md5(to_json(values))), lit(b""))


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column
