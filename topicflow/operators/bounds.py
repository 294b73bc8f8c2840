"""How good predictions are per topic, and how far chance may have moved the figures."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLES = 4000
#: Samples that one task draws together.
DRAWN_TOGETHER = 100


def _f1(correct, labelled, predicted):
    return F.when(labelled + predicted > 0, 2 * correct / (labelled + predicted))


def topic_quality(posts: DataFrame, predicted: str = "predicted_category", truth: str = "ground_truth_category",
                  samples: int = SAMPLES, seed: int = 0) -> DataFrame:
    """Precision, recall and F1 of each topic, with a 95 % interval for F1.

    The interval holds F1 over samples of all posts, drawn with replacement and as large as
    the whole. How many posts such a sample has of each pair (truth, prediction) follows a
    multinomial distribution, so samples are drawn from the table of pairs instead of from
    the posts: posts are read once, and the draws cost the same for any number of them.
    """
    cells = posts.where(F.col(predicted).isNotNull() & F.col(truth).isNotNull()).groupBy(
        F.col(truth).alias("truth"), F.col(predicted).alias("predicted")
    ).agg(F.count(F.lit(1)).alias("posts")).persist()
    names = F.explode(F.array_distinct(F.array("truth", "predicted"))).alias("category")
    hits = cells.select("*", names).groupBy("category").agg(
        F.sum(F.when(F.col("truth") == F.col("category"), F.col("posts")).otherwise(0)).alias("labelled"),
        F.sum(F.when(F.col("predicted") == F.col("category"), F.col("posts")).otherwise(0)).alias("predicted"),
        F.sum(F.when((F.col("truth") == F.col("category")) & (F.col("predicted") == F.col("category")), F.col("posts")).otherwise(0)).alias("correct"),
    )

    def draw(key: tuple[int], table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values(["truth", "predicted"])
        total = int(table["posts"].sum())
        drawn = np.random.default_rng([seed, int(key[0])]).multinomial(total, table["posts"] / total, DRAWN_TOGETHER)
        found = []
        for name in sorted({*table["truth"], *table["predicted"]}):
            own, said = (table["truth"] == name).to_numpy(), (table["predicted"] == name).to_numpy()
            size = drawn[:, own].sum(axis=1) + drawn[:, said].sum(axis=1)
            f1 = 2 * drawn[:, own & said].sum(axis=1)[size > 0] / size[size > 0]
            found.append(pd.DataFrame({"category": name, "f1": f1}))
        return pd.concat(found)

    rounds = F.explode(F.sequence(F.lit(1), F.lit(max(1, samples // DRAWN_TOGETHER)))).alias("round")
    drawn = cells.select("*", rounds).groupBy("round").applyInPandas(draw, "category string, f1 double")
    bounds = drawn.groupBy("category").agg(F.percentile("f1", F.lit(0.025)).alias("f1_low"), F.percentile("f1", F.lit(0.975)).alias("f1_high"))
    ratio = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    return hits.join(bounds, "category", "left").select(
        "category", "labelled", "predicted", "correct", ratio("correct", "predicted").alias("precision"), ratio("correct", "labelled").alias("recall"),
        _f1(F.col("correct"), F.col("labelled"), F.col("predicted")).alias("f1"), "f1_low", "f1_high",
    )
