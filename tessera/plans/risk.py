"""No-show risk: learn from the attendance register which confirmed bookings miss classes.

Each attendance row belongs to the confirmed booking of the same e-mail and course whose start
date lies at most ``window_days`` before the class. That range join is bucketed: bookings are
keyed by a ``window_days``-wide period of their start date and every class looks in the two
periods it can fall in, so a client with many bookings on one course is never joined against
all of them. A booking is labelled as missed when at least one linked class is not marked
present. A logistic regression (Spark ML) over course, calendar and client-history features is
fitted on a deterministic hash split of the labelled bookings, checked on the held-out part,
and then scores every confirmed booking.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import month_start
from tessera.operators.ranking import dense_position
from tessera.plans.reconciliation import RULES, StatusRules, confirmed_bookings
from tessera.sources import load

WINDOW_DAYS = 28
HOLDOUT_SHARE = 0.2


def link_classes(bookings: DataFrame, attendance: DataFrame, window_days: int = WINDOW_DAYS, rules: StatusRules = RULES) -> DataFrame:
    """Per confirmed booking: linked class rows and absences (bucketed range join)."""
    b = confirmed_bookings(bookings, rules).select(
        "booking_id", "course", F.coalesce(F.col("email"), F.lit("")).alias("_ek"), "start_date",
        F.floor(F.unix_date("start_date") / window_days).alias("_bucket"),
    )
    day = F.unix_date("class_date")
    a = attendance.select(
        "course", F.col("email").alias("_ek"), "class_date", (F.col("present") == rules.present).alias("_present"),
        F.array_distinct(F.array(F.floor(day / window_days), F.floor((day - (window_days - 1)) / window_days))).alias("_buckets"),
    ).select("*", F.explode("_buckets").alias("_bucket")).drop("_buckets")
    joined = b.join(a, ["_ek", "course", "_bucket"]).filter(
        (F.col("class_date") >= F.col("start_date")) & (F.col("class_date") < F.date_add("start_date", window_days))
    )
    per = joined.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("classes"), F.count_if(~F.coalesce(F.col("_present"), F.lit(False))).alias("absences")
    )
    return per


def booking_features(bookings: DataFrame, payments: DataFrame, rules: StatusRules = RULES) -> DataFrame:
    """Confirmed bookings with model features that exist before the course starts."""
    conf = confirmed_bookings(bookings, rules).withColumns(
        {"_ek": F.coalesce(F.col("email"), F.lit("")), "_order": F.struct("start_date", "booking_id")}
    )
    # Earlier bookings of the same client: a position within the client's bookings that stays
    # spread over many tasks even for an account holding a large share of all bookings.
    conf = dense_position(conf, ["_ek"], "_order", "_nth").drop("_order").withColumn("_mk", month_start(F.col("start_date")))
    # A payment of the same client and month counts only if it came before the course began.
    first = payments.filter(F.col("status") == rules.succeeded).groupBy(
        F.coalesce(F.col("email"), F.lit("")).alias("_ek"), month_start(F.col("paid_on")).alias("_mk")
    ).agg(F.min("paid_on").alias("_first"))
    return (
        conf.join(first, ["_ek", "_mk"], "left")
        .withColumn("paid", (F.col("_first") < F.col("start_date")).cast("double")).drop("_ek", "_mk", "_first")
        .withColumns(
            {
                "paid": F.coalesce(F.col("paid"), F.lit(0.0)),
                "month_no": F.month("start_date").cast("double"),
                "weekday": F.dayofweek("start_date").cast("double"),
                "price_d": F.col("price").cast("double"),
                "prior_bookings": (F.col("_nth") - 1).cast("double"),
                "no_email": F.col("email").isNull().cast("double"),
            }
        )
    )


def no_show_scores(bookings: DataFrame, payments: DataFrame, attendance: DataFrame, rules: StatusRules = RULES) -> DataFrame:
    """Every confirmed booking with observed absences (when linked) and a predicted risk."""
    feats = booking_features(bookings, payments, rules).join(link_classes(bookings, attendance, rules=rules), "booking_id", "left")
    feats = feats.withColumns(
        {
            "missed": F.when(F.col("classes") > 0, (F.col("absences") > 0).cast("double")),
            "split": F.when(F.col("classes").isNull() | (F.col("classes") == 0), F.lit("unlabelled"))
            .when((F.abs(F.xxhash64("booking_id")) % 100) < int(HOLDOUT_SHARE * 100), F.lit("holdout"))
            .otherwise(F.lit("train")),
        }
    )
    indexer = StringIndexer(inputCol="course", outputCol="course_ix", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["course_ix"], outputCols=["course_vec"], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["course_vec", "month_no", "weekday", "price_d", "prior_bookings", "paid", "no_email"], outputCol="features"
    )
    model_lr = LogisticRegression(featuresCol="features", labelCol="missed", maxIter=50, regParam=0.01)
    train = feats.filter(F.col("split") == "train")
    model = Pipeline(stages=[indexer, encoder, assembler, model_lr]).fit(train)
    scored = model.transform(feats)
    return scored.select(
        "booking_id", "course", "email", "start_date",
        F.coalesce(F.col("classes"), F.lit(0)).alias("classes"),
        F.coalesce(F.col("absences"), F.lit(0)).alias("absences"),
        "missed",
        vector_to_array("probability")[1].alias("risk"),
        "split",
    )


def holdout_quality(scores: DataFrame) -> DataFrame:
    """Held-out log-loss of the model next to a constant base-rate predictor."""
    held = scores.filter(F.col("split") == "holdout")
    base = scores.filter(F.col("split") == "train").agg(F.avg("missed").alias("p"))
    eps = 1e-9

    def logloss(p):
        return -(F.col("missed") * F.log(F.greatest(p, F.lit(eps))) + (1 - F.col("missed")) * F.log(F.greatest(1 - p, F.lit(eps))))

    return held.crossJoin(base).agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.avg(logloss(F.col("risk"))).alias("model_logloss"),
        F.avg(logloss(F.col("p"))).alias("base_rate_logloss"),
    )


def run_no_show_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return no_show_scores(load(spark, root, "bookings"), load(spark, root, "payments"), load(spark, root, "attendance"))
