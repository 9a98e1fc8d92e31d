"""Top-N craftsman recommendations for each customer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    every,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    mode,
    sequence,
    when,
)

from starloom.functions.calendar import date_literal
from starloom.functions.text import category
from starloom.models import DEFAULT_CUTOFF
from starloom.operators.joins import lookup_join
from starloom.operators.ranking import add_row_number_and_lag, top_per_group
from starloom.plans.star import read_star
from starloom.session import checkpoint

# Each customer's preferences are smoothed with this many purchases by an average customer.
PRIOR_PURCHASES = 5
# Name of the global popularity ranking; per-category rankings are named "craft: <category>".
_OVERALL = "overall"
_RANKS_PER_ROW = 10_000


def _rank_by_popularity(craftsmen: DataFrame) -> DataFrame:
    """Return each craftsman's ``position`` and purchase ``share``, in their primary category and overall."""
    entries = craftsmen.select(
        explode("charts").alias("chart"), "craftsman_id", "purchases"
    )
    totals = entries.groupBy("chart").agg(F.sum("purchases").alias("chart_purchases"))
    ranked = lookup_join(
        add_row_number_and_lag(entries, ["chart"], [desc("purchases"), "craftsman_id"]),
        totals,
        "chart",
    )
    return ranked.withColumn("share", col("purchases") / col("chart_purchases"))


def _get_candidate_ranks(
    purchases: DataFrame, craftsmen: DataFrame, top: int
) -> DataFrame:
    """Return the positions in each ranking that are guaranteed to cover a customer's best new craftsmen.

    These are the first ``top`` positions plus one for each purchase from that ranking. For customers
    who have ordered from many craftsmen, the positions are chunked and rebalanced to avoid skew.
    """
    ranking_purchases = purchases.join(craftsmen, "craftsman_id").select(
        "customer_id", explode("charts").alias("chart")
    )
    preferences = ranking_purchases.groupBy("customer_id", "chart").agg(
        when(col("chart") == _OVERALL, 0).otherwise(count("*")).alias("liking"),
        (count("*") + top).alias("depth"),
    )
    chunks = preferences.withColumn(
        "start", explode(sequence(lit(1), "depth", lit(_RANKS_PER_ROW)))
    )
    end = least(col("start") + (_RANKS_PER_ROW - 1), "depth")
    return chunks.hint("rebalance").withColumn(
        "position", explode(sequence("start", end))
    )


def recommend_craftsmen(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    top: int = 5,
) -> DataFrame:
    """Recommend the top-scoring craftsmen that each customer had not ordered from before the cutoff.

    A *purchase* is a distinct (customer, craftsman, category), so repeat orders cannot inflate
    popularity. A craftsman's *primary category* is the one in which they have the most purchases. The
    score is the customer's purchase count in that category times the craftsman's share of it, plus a
    prior based on overall share. The ranking within a category is the same for every customer, so
    reading the top of a few rankings gives the exact top scores without a cross join.
    """
    history = read_star(spark, input_dir, output_dir).where(
        col("order_created_date") < date_literal(cutoff)
    )
    purchases = (
        history.sales().select("customer_id", "craftsman_id", category()).distinct()
    )
    purchases = checkpoint(
        purchases.join(history.customers, "customer_id", "left_semi")
    )
    category_ranking = concat(lit("craft: "), mode("product_type", deterministic=True))
    rankings = array(category_ranking, lit(_OVERALL)).alias("charts")
    craftsmen = checkpoint(
        purchases.groupBy("craftsman_id").agg(rankings, count("*").alias("purchases"))
    )

    prior = PRIOR_PURCHASES / (craftsmen.agg(F.sum("purchases")).first()[0] or 1)
    candidates = _get_candidate_ranks(purchases, craftsmen, top).join(
        checkpoint(_rank_by_popularity(craftsmen)), ["chart", "position"]
    )
    candidates = candidates.select(
        "customer_id",
        "craftsman_id",
        expr(f"liking * share + purchases * {prior}D AS score"),
    )
    seen = purchases.select("customer_id", "craftsman_id", lit(None).alias("score"))
    pairs = candidates.union(seen).groupBy("customer_id", "craftsman_id")
    unseen = pairs.agg(
        F.max("score").alias("score"), every(isnotnull("score")).alias("is_new")
    ).where("is_new")
    recommendations = top_per_group(
        unseen, ["customer_id"], [desc("score"), "craftsman_id"], keep=top
    )
    return recommendations.select("customer_id", "position", "craftsman_id", "score")
