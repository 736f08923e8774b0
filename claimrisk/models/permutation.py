"""Permutation importance (Breiman, 2001): the drop in model performance when one feature is randomly permuted."""

import numpy as np
from pyspark.sql import DataFrame

from claimrisk.functions.sql import (
    aggregate,
    to_double_array,
    with_columns,
    literal_list,
    project,
)
from claimrisk.models import SEED
from claimrisk.models.batches import apply_array_udf
from claimrisk.models.storage import Model
from claimrisk.models.trees import with_model_inputs
from claimrisk.operators import metrics
from claimrisk.operators.ordering import with_row_number
from claimrisk.sources.workspace import stage


def compute_permutation_auc(
    df: DataFrame, model: Model, num_repeats: int = 5, seed: int = SEED
) -> DataFrame:
    """Return the baseline and permuted ROC AUCs per feature. They are null unless both classes are present."""
    scored_df = _shuffled_margins(
        with_model_inputs(df, model), model, num_repeats, seed
    )
    auc_df = metrics.compute_auc(
        metrics.threshold_counts(scored_df, "margin", ["index", "shuffle"]),
        ["index", "shuffle"],
    )
    feature_auc_df = aggregate(
        auc_df,
        ["index"],
        areas="sort_array(collect_list(struct(shuffle, roc_auc))).roc_auc",
    )
    importance_df = project(
        feature_auc_df,
        "index",
        feature=f"array({literal_list(model.features)})[index]",
        baseline_auc="areas[0]",
        shuffled_aucs=f"if(areas[0] IS NULL, NULL, slice(areas, 2, {num_repeats}))",
        auc_drop=f"aggregate(areas, 0D, (total, area) -> total + (areas[0] - area)) / {num_repeats}",
    )
    # The unpartitioned window is safe because there is only one row per feature.
    return with_columns(
        importance_df,
        importance_rank="row_number() OVER (ORDER BY auc_drop DESC, index)",
    ).drop("index")


def _shuffled_margins(
    df: DataFrame, model: Model, num_repeats: int, seed: int
) -> DataFrame:
    """Return each row's ``margin`` for every permutation (``shuffle``) and feature ``index``.

    Each permutation orders the providers by a different hash. Rows in permutation 0 are joined to every permutation on
    row number to get their replacement values, so permutation 0 is the unpermuted baseline.
    """
    num_features = len(model.features)
    df = stage(project(df, "Provider", "label", inputs=to_double_array(model.features)))
    hashed_df = with_columns(
        with_columns(df, shuffle=f"explode(sequence(0, {num_repeats}))"),
        lot=f"xxhash64({seed}, shuffle, Provider)",
    )
    numbered_df = with_row_number(hashed_df, ["lot", "Provider"], ["shuffle"])
    original_cols, permuted_cols = (
        {f"{prefix}_{index}": f"inputs[{index}]" for index in range(num_features)}
        for prefix in ("own", "lent")
    )
    baseline_df = project(
        numbered_df.filter("shuffle = 0"), "place", "label", **original_cols
    )
    paired_df = baseline_df.join(
        project(numbered_df, "place", "shuffle", **permuted_cols), "place"
    )

    def predict_margins(values: np.ndarray) -> np.ndarray:
        feature_masks = np.eye(num_features, dtype=bool)[:, :, None]
        return np.array(
            [
                model.margins(
                    np.where(mask, values[num_features:], values[:num_features])
                )
                for mask in feature_masks
            ]
        )

    scored_df = paired_df.select(
        "label",
        "shuffle",
        apply_array_udf(predict_margins, [*original_cols, *permuted_cols]).alias(
            "margins"
        ),
    )
    return scored_df.selectExpr(
        "label", "shuffle", "posexplode(margins) AS (index, margin)"
    )
