"""Community-to-topic taxonomy: weak labels and topic names.

A post inherits its community's topic. Matching is exact (case and white space
matter); anything unmapped, and NULL, falls to the default topic `oth` (3).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.session import broadcast_if_small

# Topic ids and names, and the default for unmapped communities.
CATEGORY_NAMES = {0: "sport", 1: "ent", 2: "pol", 3: "oth"}
DEFAULT_CATEGORY_ID = 3
DEFAULT_CATEGORY = "oth"

# The default taxonomy: community, topic id, topic name.
DEFAULT_TAXONOMY = [
    ("GymMemes", 0, "sport"),
    ("soccermemes", 0, "sport"),
    ("footballmemes", 0, "sport"),
    ("Nbamemes", 0, "sport"),
    ("Animemes", 1, "ent"),
    ("moviememes", 1, "ent"),
    ("tvmemes", 1, "ent"),
    ("musicmemes", 1, "ent"),
    ("gamingmemes", 1, "ent"),
    ("PoliticalCompassMemes", 2, "pol"),
    ("TheRightCantMeme", 2, "pol"),
    ("PoliticalHumour", 2, "pol"),
    ("PoliticalMemes", 2, "pol"),
    ("RelationshipMemes", 3, "oth"),
    ("PhilosophyMemes", 3, "oth"),
    ("CollegeMemes", 3, "oth"),
    ("HistoryMemes", 3, "oth"),
    ("AnimalMemes", 3, "oth"),
    ("ScienceHumour", 3, "oth"),
]

# A taxonomy beyond this many communities is joined without a broadcast hint.
MAX_BROADCAST_COMMUNITIES = 100_000


def default_taxonomy(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(DEFAULT_TAXONOMY, "subreddit string, category_id int, category string")


def category_name(category_id) -> Column:
    """Topic id to name; an id outside the known ones, or NULL, gives the default name."""
    c = F.col(category_id) if isinstance(category_id, str) else category_id
    names = F.create_map(*[x for k, v in sorted(CATEGORY_NAMES.items()) for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(names, c.cast("int")), F.lit(DEFAULT_CATEGORY))


def attach_label(df: DataFrame, taxonomy: DataFrame, community: str = "subreddit") -> DataFrame:
    """Add `category_id` (int), `label` (double) and `category` (name) from the community.

    A left join against the taxonomy, broadcast after its size is checked.
    """
    lookup = broadcast_if_small(
        taxonomy.select(F.col("subreddit").alias("_community"), F.col("category_id").alias("_cid")),
        MAX_BROADCAST_COMMUNITIES,
    )
    joined = df.join(lookup, df[community] == lookup["_community"], "left")
    cid = F.coalesce(F.col("_cid"), F.lit(DEFAULT_CATEGORY_ID)).cast("int")
    return (
        joined.withColumn("category_id", cid)
        .withColumn("label", cid.cast("double"))
        .withColumn("category", category_name(cid))
        .drop("_community", "_cid")
    )


def in_taxonomy(df: DataFrame, taxonomy: DataFrame, community: str = "subreddit") -> DataFrame:
    """Rows whose community is in the taxonomy (exact), with its `category_id` and `category`."""
    lookup = broadcast_if_small(
        taxonomy.select(
            F.col("subreddit").alias("_community"),
            F.col("category_id").alias("category_id"),
            F.col("category").alias("category"),
        ),
        MAX_BROADCAST_COMMUNITIES,
    )
    return df.join(lookup, df[community] == lookup["_community"], "inner").drop("_community")


def communities_by_category(taxonomy: DataFrame) -> DataFrame:
    """One row per topic: its distinct communities sorted by code point and joined by '+'."""
    return taxonomy.groupBy("category_id").agg(
        F.first(category_name("category_id")).alias("category"),
        F.array_join(F.array_sort(F.collect_set("subreddit")), "+").alias("communities"),
        F.countDistinct("subreddit").alias("n_communities"),
    )
