"""Error analysis by fleet segment, to show which vehicles a model misclassifies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    format_string,
    lit,
    size,
    when,
)

from wearcast.functions.columns import known
from wearcast.functions.decisions import Costs
from wearcast.operators.confusion import confusion_counts
from wearcast.operators.joins import lookup
from wearcast.operators.quantiles import QUARTILES, quantile, value_ranks
from wearcast.operators.ranking import ranking_metrics

MISSING = "missing"


def with_quartile(
    df: DataFrame, by: Sequence[str], input_col: str, output_col: str
) -> DataFrame:
    """Bucket ``input_col`` into ``q1`` to ``q4`` using each group's exact quartiles.

    A value equal to a quartile boundary falls in the lower bucket.
    """
    values = df.select(*by, known(input_col).alias("value")).dropna(subset="value")
    edges = array(*map(quantile, QUARTILES.values())).alias(output_col)
    n_edges_below = size(F.filter(output_col, lambda edge: edge < col(input_col)))
    quartile = when(
        known(input_col).isNotNull(), format_string("q%d", n_edges_below + 1)
    )
    group_edges = value_ranks(values, by).groupBy(*by).agg(edges)
    return lookup(df, group_edges, by, "left").withColumn(output_col, quartile)


def segment_errors(
    scored: DataFrame,
    by: Sequence[str],
    dimensions: Sequence[str],
    threshold: float,
    costs: Costs,
) -> DataFrame:
    """Compute confusion counts, cost, mean score and ROC-AUC per group, dimension and segment.

    ``dimensions`` names the columns whose values define the segments. Nulls map to ``MISSING``.
    """
    segments = {
        name: coalesce(col(name).cast("string"), lit(MISSING)) for name in dimensions
    }
    rows = scored.withColumns(segments).unpivot(
        [*by, "y_true", "y_proba"], list(dimensions), "dimension", "segment"
    )
    keys = [*by, "dimension", "segment"]
    counts = confusion_counts(rows, keys, threshold).withColumn("cost", costs.total())
    means = rows.groupBy(*keys).agg(avg("y_proba").alias("mean_probability"))
    return counts.join(means, keys).join(
        ranking_metrics(rows, keys).select(*keys, "roc_auc"), keys
    )
