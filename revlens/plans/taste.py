"""What reviewers like: recommendations, fair restaurant ratings and turning points."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.operators.graph import Links
from revlens.operators.numbering import numbered
from revlens.plans.inputs import Curated, curated_sql
from revlens.session import work_dir


def user_ratings(reviews: DataFrame) -> DataFrame:
    """(user_id, business_id, rating): the mean stars that a user gave a restaurant."""
    return (reviews.where("user_id is not null and r_stars is not null").groupBy("user_id", "business_id")
            .agg(F.avg("r_stars").alias("rating")))


def restaurant_recommendations(reviews: DataFrame, k: int = 10, rank: int = 10, penalty: float = 0.1, rounds: int = 10,
                               seed: int = 17) -> DataFrame:
    """The ``k`` restaurants with the highest predicted stars for each reviewer, among those not reviewed yet.

    Stars are predicted by matrix factorisation. A reviewer with n restaurants
    needs at most the best k + n, from which those reviewed are taken out.
    Reviewers are served in classes of similar n, so that the busiest do not make
    the lists of all longer, and pairs of all users and restaurants are never stored.
    """
    work_dir(reviews.sparkSession)
    ratings = user_ratings(reviews)
    users, places = numbered(ratings, "user_id", "user").checkpoint(), numbered(ratings, "business_id", "item").checkpoint()
    known = ratings.join(users, "user_id").join(places, "business_id").select("user", "item", "rating").checkpoint()
    schema = "user_id string, rank int, business_id string, score double"
    if known.isEmpty():
        return reviews.sparkSession.createDataFrame([], schema)
    model = ALS(rank=rank, regParam=penalty, maxIter=rounds, seed=seed, userCol="user", itemCol="item", ratingCol="rating").fit(known)
    seen = (reviews.select("user_id", "business_id").distinct().join(users, "user_id").join(places, "business_id")
            .select("user", "item")).checkpoint()
    busy = seen.groupBy("user").agg(F.ceil(F.log2(F.count(F.lit(1)).cast("double"))).cast("int").alias("size")).checkpoint()
    found = None
    for r in busy.select("size").distinct().orderBy("size").collect():
        best = model.recommendForUserSubset(busy.where(F.col("size") == r["size"]).select("user"), k + 2 ** r["size"])
        lists = best.select("user", F.inline("recommendations"))
        found = lists if found is None else found.unionByName(lists)
    fresh = found.join(seen, ["user", "item"], "left_anti").join(places, "item").withColumn("score", F.col("rating").cast("double"))
    order = Window.partitionBy("user").orderBy(F.desc("score"), "business_id")
    return (fresh.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(users, "user")
            .select("user_id", "rank", "business_id", "score"))


def fair_restaurant_stars(reviews: DataFrame, penalty: float = 1.0, tolerance: float = 1e-5, max_rounds: int = 1000) -> DataFrame:
    """Restaurant ratings corrected for harsh and kind reviewers, estimated together from all ratings.

    Minimises the squared errors of mean + user + restaurant, with a penalty on
    the squared user and restaurant values. Users and restaurants are set to
    their best values in turn until no restaurant moves by more than ``tolerance``.
    """
    work_dir(reviews.sparkSession)
    ratings = user_ratings(reviews).checkpoint()
    mean = ratings.agg(F.avg("rating")).first()[0]
    if mean is None:
        return ratings.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_users"), F.avg("rating").alias("mean_stars"),
                                                  F.avg("rating").alias("fair_stars"))
    rest = ratings.select("user_id", "business_id", (F.col("rating") - F.lit(mean)).alias("rest"))
    links = Links(rest, "user_id", "business_id")

    def totals(nodes: DataFrame, key: str, name: str) -> DataFrame:
        """What a node's best value needs besides its neighbours' values: the sum and number of its ratings."""
        return (rest.groupBy(key).agg(F.sum("rest").alias("total"), (F.count(F.lit(1)) + penalty).alias("weight"))
                .join(nodes, key).select(name, "total", "weight").checkpoint().hint("shuffle_hash"))

    people, sites = totals(links.left, "user_id", "left"), totals(links.right, "business_id", "right")
    best = ((F.col("total") - F.col("value")) / F.col("weight")).alias("value")
    # Restaurants start at 0, so users start at the best values for that.
    users = people.select("left", (F.col("total") / F.col("weight")).alias("value"))
    old = sites.select("right", F.lit(0.0).alias("old"))
    for _ in range(max_rounds):
        for i in range(4):
            places = links.right_sums(users).join(sites, "right").select("right", "parts", best)
            if i == 3:
                # The last of the four rounds moves least, so the whole stretch bounds it.
                places = places.checkpoint()
            users = links.left_sums(places).join(people, "left").select("left", best)
        if places.join(old, "right").agg(F.max(F.abs(F.col("value") - F.col("old")))).first()[0] < tolerance:
            break
        old = places.select("right", F.col("value").alias("old"))
    links.release()
    places = places.join(links.right, "right").select("business_id", "value")
    means = ratings.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_users"), F.avg("rating").alias("mean_stars"))
    return means.join(places, "business_id").select("business_id", "n_users", "mean_stars", (F.lit(mean) + F.col("value")).alias("fair_stars"))


def rating_turning_points(reviews: DataFrame, min_reviews: int = 20) -> DataFrame:
    """The day on which each restaurant's mean stars changed most clearly; reviews are summed by day first."""
    days = (reviews.where("r_date is not null and r_stars is not null").groupBy("business_id", "r_date")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("r_stars").alias("stars")))
    every = Window.partitionBy("business_id")
    before = every.orderBy("r_date").rowsBetween(Window.unboundedPreceding, -1)
    n1, s1 = F.coalesce(F.sum("n").over(before), F.lit(0)), F.coalesce(F.sum("stars").over(before), F.lit(0))
    cut = days.select("business_id", F.col("r_date").alias("turned_on"), n1.alias("n_before"), s1.alias("_s1"),
                      (F.sum("n").over(every) - n1).alias("n_after"), (F.sum("stars").over(every) - s1).alias("_s2"))
    cut = cut.where((F.col("n_before") >= min_reviews) & (F.col("n_after") >= min_reviews)).withColumns(
        {"mean_before": F.col("_s1") / F.col("n_before"), "mean_after": F.col("_s2") / F.col("n_after")})
    gap = F.col("mean_after") - F.col("mean_before")
    strength = F.round(F.col("n_before") * F.col("n_after") / (F.col("n_before") + F.col("n_after")) * gap * gap, 6)
    first = Window.partitionBy("business_id").orderBy(F.desc("strength"), "turned_on")
    return (cut.withColumn("strength", strength).withColumn("_nth", F.row_number().over(first))
            .where("_nth = 1 and strength > 0")
            .select("business_id", "turned_on", "n_before", "mean_before", "n_after", "mean_after", "strength"))


RATING_TURNING_POINTS_SQL = curated_sql("""
, rated AS (SELECT business_id, r_date, r_stars FROM reviews WHERE r_date IS NOT NULL AND r_stars IS NOT NULL),
splits AS (
  SELECT d.business_id, d.r_date AS turned_on,
         count(*) FILTER (r.r_date < d.r_date) AS n_before, avg(r.r_stars) FILTER (r.r_date < d.r_date) AS mean_before,
         count(*) FILTER (r.r_date >= d.r_date) AS n_after, avg(r.r_stars) FILTER (r.r_date >= d.r_date) AS mean_after
  FROM (SELECT DISTINCT business_id, r_date FROM rated) d JOIN rated r USING (business_id) GROUP BY 1, 2
), scored AS (
  SELECT *, round(n_before * n_after / (n_before + n_after) * pow(mean_after - mean_before, 2), 6) AS strength
  FROM splits WHERE n_before >= 20 AND n_after >= 20
)
SELECT * FROM scored WHERE strength > 0
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY strength DESC, turned_on) = 1
""")


# -- runners -------------------------------------------------------------------
def restaurant_recommendations_at(spark: SparkSession, root: str) -> DataFrame:
    return restaurant_recommendations(Curated(spark, root).reviews)


def fair_restaurant_stars_at(spark: SparkSession, root: str) -> DataFrame:
    return fair_restaurant_stars(Curated(spark, root).reviews)


def rating_turning_points_at(spark: SparkSession, root: str) -> DataFrame:
    return rating_turning_points(Curated(spark, root).reviews)
