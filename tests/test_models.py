"""Model jobs meet their quality targets on held-out rows (sf0.01)."""

from pyspark.sql import functions as F

from reviewhouse import jobs
from reviewhouse.operators.dedup import first_row_per_key


def _early():
    return F.col("date") < F.lit("2020-01-01").cast("timestamp")


def test_star_classifier_beats_constant(spark, sf01):
    rated = jobs.latest_review_versions(spark, sf01).where("stars IS NOT NULL")
    truth = rated.where(~_early()).select("review_id", "stars")
    pred = jobs.review_star_classifier(spark, sf01)
    assert pred.count() == truth.count()
    mode = (rated.where(_early() & F.col("text").isNotNull()).groupBy("stars").count()
            .orderBy(F.desc("count"), "stars").first()[0])
    acc, mae, c_acc, c_mae = pred.join(truth, "review_id").agg(
        F.avg((F.col("predicted_stars") == F.col("stars")).cast("double")),
        F.avg(F.abs(F.col("predicted_stars") - F.col("stars"))),
        F.avg((F.col("stars") == mode).cast("double")), F.avg(F.abs(F.col("stars") - mode))).first()
    assert acc >= c_acc + 0.10
    assert mae <= 0.8 * c_mae


def test_recommender_beats_mean(spark, sf01):
    dated = jobs.latest_review_versions(spark, sf01).where("stars IS NOT NULL AND date IS NOT NULL")
    mu = dated.where(_early()).agg(F.avg("stars")).first()[0]
    pred = jobs.user_business_recommender(spark, sf01).join(dated.select("review_id", "stars"), "review_id")
    rmse, base = pred.agg(F.sqrt(F.avg(F.pow(F.col("predicted_stars") - F.col("stars"), 2))),
                          F.sqrt(F.avg(F.pow(F.lit(mu) - F.col("stars"), 2)))).first()
    assert rmse <= 0.95 * base


def test_regression_beats_mean(spark, sf01):
    business = spark.read.parquet(f"{sf01}/business.parquet")
    labels = first_row_per_key(business.select("business_id", "stars", "review_count"), ["business_id"],
                               ["stars", "review_count"])
    ids = sorted(r[0] for r in labels.select("business_id").collect())
    first_test = ids[len(ids) - int(round(0.2 * len(ids)))]
    pred = jobs.business_rating_regression(spark, sf01)
    assert {r[0] for r in pred.select("business_id").collect()} == {i for i in ids if i >= first_test}
    mean = labels.where(F.col("business_id") < first_test).agg(F.avg("stars")).first()[0]
    rmse, base = pred.join(labels, "business_id").where("stars IS NOT NULL").agg(
        F.sqrt(F.avg(F.pow(F.col("predicted_stars") - F.col("stars"), 2))),
        F.sqrt(F.avg(F.pow(F.lit(mean) - F.col("stars"), 2)))).first()
    assert rmse <= 0.7 * base


def test_topics_label_every_review_with_text(spark, sf001):
    out = jobs.review_topic_clusters(spark, sf001)
    texts = jobs.latest_review_versions(spark, sf001).where("text IS NOT NULL").count()
    assert out.count() == texts
    assert out.where("topic < 1 OR topic > 8").count() == 0
    per_business = out.groupBy("business_id").agg(F.countDistinct("business_topic").alias("n"))
    assert per_business.where("n <> 1").count() == 0
