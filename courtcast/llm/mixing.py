"""Sample a corpus to match target token proportions along several dimensions at once.

Documents are aggregated into cells, one per combination of values such as source, language and topic. Iterative
proportional fitting, or raking (Deming and Stephan), adjusts each cell's weight until all marginals match their
targets. Each document is then sampled with its cell's probability. Only DataFrame operations are used.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions.sql import uniform
from courtcast.llm.frames import (
    checkpoint_and_release_shuffle,
    unwrap_columns,
    wrap_columns,
)
from courtcast.scaling.lookup import join_lookup_on_keys

TOLERANCE = 1e-4
MAX_SWEEPS = 200

_SWEEPS_PER_JOB = 4
_CELLS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Marginal:
    """Target token proportions for the values of `column`, which should be categorical rather than an id.

    `weights` maps values to relative weights; omitted values get zero. Without `weights`, a value's share is
    proportional to its token count raised to `exponent`: 1 preserves the corpus distribution and 0 makes it uniform.
    """

    column: str
    weights: Mapping[object, float] | None = None
    exponent: float = 1.0

    def share(self, value: Column, tokens: Column) -> Column:
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        matches = (
            F.when(value.eqNullSafe(category), float(weight))
            for category, weight in self.weights.items()
        )
        return F.coalesce(*matches, F.lit(0.0))


def build_mixing_plan(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    token_fraction: float,
    tolerance: float = TOLERANCE,
    max_sweeps: int = MAX_SWEEPS,
) -> DataFrame:
    """Return each `cell` with its `values`, `tokens` (the sum of `n_tokens`) and document sampling `probability`.

    The token budget is `token_fraction` of all tokens. Sampling is without replacement, so a value too rare to meet its
    target is kept in full and the shortfall is redistributed. Raking converges when every marginal's error is at most
    `tolerance` times the budget. If the targets conflict, a warning is issued and the first marginal takes precedence.
    """
    if not marginals or not 0 < token_fraction <= 1:
        raise ValueError(
            "Mixing needs a marginal and a token fraction above 0 and at most 1"
        )
    value_columns = [f"value_{i}" for i in range(len(marginals))]
    values = (
        F.col(marginal.column).alias(name)
        for marginal, name in zip(marginals, value_columns)
    )
    token_sum = F.sum(F.greatest("n_tokens", F.lit(0))).alias("tokens")
    cells = checkpoint_and_release_shuffle(
        docs.groupBy(_cell_key(marginals).alias("cell"), *values).agg(token_sum)
    )
    num_cells, total_tokens = cells.selectExpr(
        "count(*)", "coalesce(sum(tokens), 0)"
    ).first()
    num_partitions = max(1, math.ceil(num_cells / _CELLS_PER_TASK))
    token_budget = token_fraction * total_tokens
    weighted_cells = cells.withColumn("weight", F.lit(float(token_fraction)))
    for marginal, name in zip(marginals, value_columns):
        targets = _compute_token_targets(
            cells.coalesce(num_partitions), marginal, name, token_budget
        )
        weighted_cells = join_lookup_on_keys(
            weighted_cells.withColumn("key", _null_safe_key(name)), targets, ["key"]
        ).drop("key")

    max_error = math.inf
    for _ in range(0, max_sweeps, _SWEEPS_PER_JOB):
        weighted_cells = weighted_cells.coalesce(num_partitions)
        for name in value_columns[::-1] * _SWEEPS_PER_JOB:
            factor = F.coalesce(
                F.try_divide(f"{name}_target", _expected_tokens(name)), F.lit(1.0)
            )
            weighted_cells = weighted_cells.withColumn(
                "weight", F.col("weight") * factor
            )
        errors = [
            F.abs(F.col(f"{name}_target") - _expected_tokens(name))
            for name in value_columns
        ]
        weighted_cells = checkpoint_and_release_shuffle(
            weighted_cells.withColumn("gap", F.array_max(F.array(*errors)))
        )
        previous_error = max_error
        max_error = (
            weighted_cells.coalesce(num_partitions).select(F.max("gap")).first()[0] or 0
        )
        if max_error <= tolerance * token_budget or math.isclose(
            max_error, previous_error, rel_tol=tolerance
        ):
            break
    if max_error > tolerance * token_budget:
        warnings.warn(
            f"The mixing targets cannot all be met: one is off by {max_error / token_budget:.2%}",
            stacklevel=2,
        )
    values = F.struct(
        *(F.col(name).alias(m.column) for m, name in zip(marginals, value_columns))
    )
    return weighted_cells.select(
        "cell",
        values.alias("values"),
        "tokens",
        _sampling_probability().alias("probability"),
    )


def mix_documents(
    docs: DataFrame, marginals: Sequence[Marginal], token_fraction: float, seed: int = 0
) -> DataFrame:
    """Sample rows (`doc_id`, `n_tokens` and the marginal columns) using `build_mixing_plan`, and add `probability`.

    Sampling hashes the seed, id, cell and token count, so it is deterministic across reruns and task retries and needs
    no tie-breaking. Duplicate rows are kept or dropped together. Null is treated as a regular value, including in ids.
    Rows with null or negative token counts contribute zero tokens and use their cell's probability. Long texts are
    never split. Empty input produces empty output. An existing `probability` column is overwritten; other columns pass
    through.
    """
    plan = build_mixing_plan(docs, marginals, token_fraction).select(
        "cell", "probability"
    )
    docs_with_probability = join_lookup_on_keys(
        wrap_columns(docs, cell=_cell_key(marginals)), plan, ["cell"]
    )
    uniform_sql = uniform(f"{int(seed)}L", "row.doc_id", "cell", "row.n_tokens")
    return unwrap_columns(
        docs_with_probability.filter(f"{uniform_sql} < probability"), "probability"
    )


def mix_texts(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    token_fraction: float,
    num_topics: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Run `mix_documents` with token counts and topics derived from `text`. Input columns are returned unchanged.

    Text is tokenized on ASCII whitespace; null text has no tokens. The `topic` marginal assigns each text to one of
    `num_topics` buckets by its minimum word hash, so texts with similar vocabulary are more likely to share a topic.
    """
    input_columns = {
        name: F.col(name)
        for name in ("doc_id", *(m.column for m in marginals))
        if name != "topic"
    }
    words = F.array_remove(
        F.split(F.translate(F.coalesce("text", F.lit("")), "\t\n\v\f\r", " " * 5), " "),
        "",
    )
    enriched_docs = wrap_columns(docs, words=words, **input_columns).selectExpr(
        "row AS document",
        *input_columns,
        "size(words) AS n_tokens",
        f"pmod(array_min(transform(words, word -> xxhash64(word))), {num_topics}) AS topic",
    )
    return mix_documents(enriched_docs, marginals, token_fraction, seed).select(
        "document.*"
    )


def _null_safe_key(*columns: str) -> Column:
    """Hash the columns into a null-safe join key."""
    return F.xxhash64(
        *(part for name in columns for part in (F.isnull(name), F.col(name)))
    )


def _cell_key(marginals: Sequence[Marginal]) -> Column:
    return _null_safe_key(*(marginal.column for marginal in marginals))


def _sampling_probability() -> Column:
    return F.least("weight", F.lit(1.0))


def _expected_tokens(value_column: str) -> Column:
    return F.sum(F.col("tokens") * _sampling_probability()).over(
        Window.partitionBy(value_column)
    )


def _compute_token_targets(
    cells: DataFrame, marginal: Marginal, value_column: str, token_budget: float
) -> DataFrame:
    """Allocate the token budget across values by weighted water-filling, capping each at its available tokens."""
    value_totals = cells.groupBy(value_column).agg(F.sum("tokens").alias("tokens"))
    value_totals = value_totals.withColumn(
        "share",
        F.greatest(marginal.share(F.col(value_column), F.col("tokens")), F.lit(0.0)),
    )
    level = 0.0
    while True:
        is_capped = F.col("share") * level >= F.col("tokens")
        remaining_budget = F.lit(token_budget) - F.sum(
            F.when(is_capped, F.col("tokens")).otherwise(0)
        )
        next_level = value_totals.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("share"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            target = F.least("tokens", F.col("share") * level)
            return checkpoint_and_release_shuffle(
                value_totals.select(
                    _null_safe_key(value_column).alias("key"),
                    target.alias(f"{value_column}_target"),
                )
            )
        level = next_level
