"""Model monitoring: feature drift detection and Shapley explanations of theme scores."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bit_count,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    expr,
    getbit,
    lit,
    log,
    posexplode,
    sequence,
    sort_array,
    struct,
    trunc,
    when,
    zip_with,
)

from themetide.functions.numeric import round_for_comparison
from themetide.operators.features import FEATURES, scoring_features, training_set
from themetide.operators.model import SurgeModel
from themetide.operators.ordering import with_running_total
from themetide.sources.scratch import materialize


def feature_drift(
    training_df: DataFrame, is_baseline: Column, n_bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) against the baseline rows for each feature and month.

    Bin edges are the exact baseline quantiles. A pseudocount of 0.5 per bin keeps the PSI finite when a bin is empty.
    The result is empty if there are no baseline rows.
    """
    month = trunc("trade_date", "month").alias("month_start")
    features = materialize(
        training_df.select(month, is_baseline.alias("is_baseline"), *FEATURES)
    )
    n_baseline = features.where("is_baseline").count()
    values = features.unpivot(
        ["month_start", "is_baseline"], FEATURES, "feature", "exact"
    )
    values = values.withColumn("value", round_for_comparison("exact"))

    value_counts = values.where("is_baseline").groupBy("feature", "value").count()
    cumulative_counts = with_running_total(
        value_counts, "reached", col("count"), ["value"], ["feature"]
    )
    quantiles = [
        F.min(when(col("reached") * n_bins >= k * n_baseline, col("value")))
        for k in range(1, n_bins)
    ]
    bin_edges = materialize(
        cumulative_counts.groupBy("feature").agg(array(*quantiles).alias("cuts"))
    )
    binned = values.join(broadcast(bin_edges), "feature")
    binned = binned.withColumn(
        "bin", F.size(F.filter("cuts", lambda edge: edge < col("value")))
    )

    bin_shares = array(
        *(
            (count_if(col("bin") == k) + 0.5) / (count("*") + n_bins / 2)
            for k in range(n_bins)
        )
    )
    baseline_shares = (
        binned.where("is_baseline").groupBy("feature").agg(bin_shares.alias("usual"))
    )
    psi_terms = zip_with(
        "shares",
        "usual",
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    return (
        binned.groupBy("feature", "month_start")
        .agg(
            count("*").alias("n_rows"),
            avg("exact").alias("mean_value"),
            bin_shares.alias("shares"),
        )
        .join(broadcast(baseline_shares), "feature")
        .withColumn(
            "drift", aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)
        )
        .drop("shares", "usual")
    )


def compute_shapley_values(signals: DataFrame, model: SurgeModel) -> DataFrame:
    """Compute exact Shapley values for each theme's surge probability, using the training means as the baseline.

    Each theme is scored on all 64 feature coalitions, encoded as bitmasks. Feature ``i`` takes the theme's value if
    bit ``i`` is set and the baseline value otherwise.
    """
    feature_means = (
        training_set(signals, model.settings).agg(*map(avg, FEATURES)).fillna(0).first()
    )
    n_features = len(FEATURES)
    coalitions = sequence(lit(0), lit(2**n_features - 1))
    masked_features = {
        name: when(getbit("mix", lit(bit)) == 1, col(name)).otherwise(
            feature_means[bit]
        )
        for bit, name in enumerate(FEATURES)
    }
    themes = scoring_features(signals, model.settings).withColumn(
        "own", array(*FEATURES)
    )
    scored = model.score(
        themes.withColumn("mix", explode(coalitions)).withColumns(masked_features)
    )
    probs_by_coalition = sort_array(collect_list(struct("mix", "surge_prob")))[
        "surge_prob"
    ]
    probs = col("chances")
    weights = lit(
        [1 / n_features / math.comb(n_features - 1, size) for size in range(n_features)]
    )

    def add_marginal_contribution(acc: Column, mask: Column) -> Column:
        return acc + weights[bit_count(mask)] * (
            probs[mask + expr("shiftleft(1, bit)")] - probs[mask]
        )

    coalitions_without_feature = F.filter(
        coalitions, lambda mask: getbit(mask, "bit") == 0
    )
    return (
        scored.groupBy("cluster_id", "own")
        .agg(probs_by_coalition.alias("chances"))
        .select("*", posexplode("own").alias("bit", "feature_value"))
        .select(
            "cluster_id",
            lit(FEATURES)[col("bit")].alias("feature"),
            "feature_value",
            lit(list(feature_means))[col("bit")].alias("typical_value"),
            probs[0].alias("base_prob"),
            element_at(probs, -1).alias("surge_prob"),
            aggregate(
                coalitions_without_feature, lit(0.0), add_marginal_contribution
            ).alias("contribution"),
        )
    )
