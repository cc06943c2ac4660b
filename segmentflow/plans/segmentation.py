"""Segmentation jobs: the feature extract, imputation, scaling, encoding, k-means fitting
and scoring, model persistence and segment profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentflow.functions.text import ALLOWED_CATEGORIES, usable_double
from segmentflow.functions.time import utc_date, utc_timestamp
from segmentflow.operators import features as fe
from segmentflow.operators import profiling as pf
from segmentflow.operators import segments as sg
from segmentflow.session import new_run_dir
from segmentflow.sources.files import scan_matrix, write_matrix, write_parquet, write_predictions
from segmentflow.sources.tables import CRM_RECORDS, USER_PROFILES, read_table

AS_OF = fe.DEFAULT_AS_OF
# Records updated from this time on are new to the saved model.
TRAINED_UPTO = "2026-03-24T00:00:00"
DRIFT_DAYS = ("2026-03-01", "2026-03-30")
# Stand-in model: one centroid per category, numbered in this order.
STAND_IN_CATEGORIES = tuple(sorted(ALLOWED_CATEGORIES))


def base_rows(spark: SparkSession, root: str) -> DataFrame:
    """Active users joined to their CRM records."""
    return fe.active_user_features(read_table(spark, root, USER_PROFILES), read_table(spark, root, CRM_RECORDS))


def dated_rows(spark: SparkSession, root: str) -> DataFrame:
    """The base rows with their ``record_id`` and when their profile and record were last updated."""
    users = read_table(spark, root, USER_PROFILES).withColumnRenamed("updated_at", "profile_updated_at")
    crm = read_table(spark, root, CRM_RECORDS).withColumnRenamed("updated_at", "record_updated_at")
    return fe.active_user_features(users, crm, keep=("record_id", "profile_updated_at", "record_updated_at"))


def _prepared(spark: SparkSession, root: str, rows: DataFrame | None = None) -> tuple[DataFrame, fe.FeatureStats]:
    """The rows with their recency, joined and written once for all later passes, and their statistics."""
    rows = base_rows(spark, root) if rows is None else rows
    base = spark.read.parquet(write_parquet(fe.with_recency(rows, AS_OF), new_run_dir(spark, "feature_rows")))
    return base, fe.fit_feature_stats(base, as_of=AS_OF)


def ml_data_prep(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the feature extract as Parquet, log its row count and schema, return it."""
    out = out or new_run_dir(spark, "ml_data_prep")
    write_parquet(base_rows(spark, root), f"{out}/extract")
    extract = spark.read.parquet(f"{out}/extract")
    log = spark.createDataFrame(
        [(extract.count(), extract.schema.simpleString())], "rows bigint, schema string"
    )
    log.write.mode("errorifexists").json(f"{out}/log")
    return extract


def impute_features(spark: SparkSession, root: str) -> DataFrame:
    """Base rows with missing numbers set to the mean and missing text to the mode."""
    base, stats = _prepared(spark, root)
    cols = ["user_id", "age", "total_spend", "recency", "gender", "product_category"]
    return fe.impute(base.select(*cols), stats)


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Population z-scores of age, spend and recency per base row."""
    base, stats = _prepared(spark, root)
    return fe.standardize(base, stats)


def one_hot_categories(spark: SparkSession, root: str) -> DataFrame:
    """One indicator row per base row, field and level (null is a level of its own)."""
    base, stats = _prepared(spark, root)
    return fe.one_hot_long(base, stats)


def _stand_in_centroids(z: DataFrame) -> tuple[list[list[float]], list[int]]:
    rows = (
        z.filter(F.col("product_category").isin(list(STAND_IN_CATEGORIES)))
        .groupBy("product_category")
        .agg(F.avg("age_z").alias("a"), F.avg("spend_z").alias("s"), F.avg("recency_z").alias("r"))
        .collect()
    )
    by_cat = {r["product_category"]: [r["a"], r["s"], r["r"]] for r in rows}
    segments = [i for i, c in enumerate(STAND_IN_CATEGORIES) if c in by_cat]
    return [by_cat[STAND_IN_CATEGORIES[i]] for i in segments], segments


def assigned_rows(spark: SparkSession, root: str, keep: tuple[str, ...] = ("user_id",), rows: DataFrame | None = None) -> DataFrame:
    """Base rows labelled by the stand-in model (category centroids of the z-scores)."""
    base, stats = _prepared(spark, root, rows)
    z = fe.standardize(base, stats, keep=tuple(dict.fromkeys(("user_id", "product_category", *keep))))
    centroids, segments = _stand_in_centroids(z)
    vectors = z.withColumn("features", F.array("age_z", "spend_z", "recency_z"))
    return sg.assign(vectors, centroids, keep=keep, segments=segments)


def assign_segments(spark: SparkSession, root: str) -> DataFrame:
    """Each base row's nearest stand-in centroid and its distance."""
    return assigned_rows(spark, root)


def segment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size, distinct users and mean raw age and spend per assigned segment."""
    labelled = assigned_rows(spark, root, keep=("user_id", "age", "total_spend"))
    return labelled.groupBy("segment").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("user_id").alias("users"),
        F.avg(usable_double(F.col("age").cast("double"))).alias("avg_age"),
        F.avg(usable_double("total_spend")).alias("avg_spend"),
    )


def _fit(spark: SparkSession, root: str, out: str, extract: DataFrame | None = None):
    if extract is None:
        base, stats = _prepared(spark, root)
    else:
        base = fe.with_recency(extract, AS_OF)
        stats = fe.fit_feature_stats(base, as_of=AS_OF)
    vectors = fe.feature_vector(base, stats)
    write_parquet(vectors, f"{out}/features")
    vectors = spark.read.parquet(f"{out}/features")
    model, _ = sg.fit_kmeans(vectors, k=sg.DEFAULT_K, seed=sg.DEFAULT_SEED)
    sg.save_model(model, stats, spark, f"{out}/model")
    return vectors, model


def fit_segments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit five segments on scaled numbers and one-hot categories; save the model and
    its feature statistics, reload them, and return segment, size and centroid."""
    out = out or new_run_dir(spark, "fit_segments")
    _fit(spark, root, out)
    model, _ = sg.load_model(spark, f"{out}/model")
    return model.to_frame(spark)


def segment_count_choice(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Segmentations with two to ten segments side by side, to choose their number by how well they are separated."""
    out = out or new_run_dir(spark, "segment_count_choice")
    base, stats = _prepared(spark, root)
    write_parquet(fe.feature_vector(base, stats), f"{out}/features")
    return sg.compare_segment_counts(spark.read.parquet(f"{out}/features"), range(2, 11), spark)


def persist_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Save a fitted model with its statistics, reload it, and score with both: returns
    per segment the rows labelled before and after reloading and whether they agree."""
    out = out or new_run_dir(spark, "persist_model")
    vectors, model = _fit(spark, root, out)
    reloaded, _ = sg.load_model(spark, f"{out}/model")
    before = sg.assign(vectors, model.centroids, keep=("user_id", "features")).withColumnRenamed("segment", "before")
    after = sg.assign(before, reloaded.centroids, keep=("user_id", "before"))
    return after.groupBy("segment").agg(
        F.count(F.lit(1)).alias("rows"), F.bool_and(F.col("before") == F.col("segment")).alias("labels_equal")
    )


def segment_users_daily(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The daily job: write the feature extract, train five segments on it, save and reload
    the model, score every base row and write the predictions as JSON lines.  Each stage
    reads what the previous one wrote; a failed stage raises and stops the job."""
    out = out or new_run_dir(spark, "segment_users_daily")
    extract = ml_data_prep(spark, root, f"{out}/prep")
    vectors, _ = _fit(spark, root, out, extract)
    model, _ = sg.load_model(spark, f"{out}/model")
    scored = sg.assign(vectors, model.centroids, keep=("user_id",))
    write_parquet(scored, f"{out}/scores")
    scored = spark.read.parquet(f"{out}/scores")
    write_predictions(scored, f"{out}/predictions")
    return scored


def score_new_data(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train and save a model on the older records, then score the newer ones with the saved
    model and its saved feature statistics; the predictions are written and read back."""
    out = out or new_run_dir(spark, "score_new_data")
    write_parquet(dated_rows(spark, root), f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    new = F.col("record_updated_at") >= utc_timestamp(TRAINED_UPTO)
    known = fe.with_recency(rows.where(~new), AS_OF)
    stats = fe.fit_feature_stats(known, as_of=AS_OF)
    write_parquet(fe.feature_vector(known, stats), f"{out}/features")
    model, _ = sg.fit_kmeans(spark.read.parquet(f"{out}/features"))
    sg.save_model(model, stats, spark, f"{out}/model")
    write_parquet(sg.score_rows(rows.where(new), f"{out}/model", keep=("record_id", "user_id")), f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def daily_predictions(spark: SparkSession, root: str, out: str) -> DataFrame:
    """``day``, ``user_id`` and ``segment`` of the daily runs of a month, kept in a folder for each day.

    A run sees the rows updated by the end of its day."""
    updated = F.greatest("profile_updated_at", "record_updated_at")
    rows = dated_rows(spark, root).withColumn("available", utc_date(updated))
    assigned = assigned_rows(spark, root, keep=("user_id", "available"), rows=rows)
    write_parquet(sg.daily_segments(assigned, *DRIFT_DAYS), out, partition_by=["day"])
    return spark.read.schema("user_id bigint, segment int, day date").parquet(out)


def segment_drift(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Share of users whose segment changed since the day before, for each daily run of a month."""
    daily = daily_predictions(spark, root, out or new_run_dir(spark, "segment_drift"))
    first, last = (F.lit(day).cast("date") for day in DRIFT_DAYS)
    return sg.segment_drift(daily, spark.range(1).select(F.explode(F.sequence(F.date_add(first, 1), last)).alias("day")))


def feature_matrix_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the z-scores as a headerless CSV matrix and read it back by position."""
    out = out or new_run_dir(spark, "feature_matrix_export")
    base, stats = _prepared(spark, root)
    write_matrix(fe.standardize(base, stats, keep=()), ["age_z", "spend_z", "recency_z"], out)
    return scan_matrix(spark, out, 3)


def category_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, users and spend per cleaned category of the active-user rows."""
    return pf.category_spend(base_rows(spark, root))


# --- reference SQL (DuckDB dialect) stating what the exact jobs above return ------------

ACTIVE_USER_EXTRACT_SQL = """
SELECT u.user_id, u.age, u.gender, c.total_spend, c.last_purchase_date, c.product_category
FROM user_profiles u JOIN crm_records c ON u.user_id = c.user_id
WHERE u.is_active
"""

SPEND_PER_CATEGORY_SQL = f"""
WITH base AS ({ACTIVE_USER_EXTRACT_SQL})
SELECT CASE lower(trim(product_category))
         WHEN 'electronics' THEN 'Electronics' WHEN 'books' THEN 'Books'
         WHEN 'clothing' THEN 'Clothing' WHEN 'home & kitchen' THEN 'Home & Kitchen' ELSE 'Other' END AS category,
       COUNT(*) AS rows, COUNT(DISTINCT user_id) AS users,
       SUM(CASE WHEN NOT isnan(total_spend) THEN total_spend END) AS spend
FROM base GROUP BY 1
"""
