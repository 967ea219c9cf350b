"""Jobs that train, evaluate, rebalance and explain the bond-quality classifier."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bondline.operators import evaluation as ev
from bondline.operators import explain as ex
from bondline.operators import model as mo
from bondline.operators import profiling as pr
from bondline.operators import sampling as sa
from bondline.operators.neighbours import exact_knn
from bondline.operators.permutation import permutation_test
from bondline.plans.feature_jobs import feature_rows, find_cases, ordered_split, row_at, split_sets, training_rows
from bondline.session import warehouse_dir
from bondline.settings import BAND_HI, BAND_LO, DEFAULT_WINDOW, MODEL_FEATURES, QUALITY_LIMIT, VALIDATION_CUTOFF
from bondline.sources.store import commit, commit_and_read, content_identity, dataset_folder, mark_done, read_marker

KEYS = ["site", "bucket"]
FEATURES = list(MODEL_FEATURES)
QUALITY_MODEL = mo.BoostingParams(trees=50, depth=2, min_leaf=5, step=0.1, seed=32)
SAMPLING_SEED = 42
#: Bond limits that predictions are held against.
PREDICTION_LIMITS = (7, 9, 11, 13)

# Weights of the linear stand-in attributions used to exercise the attribution reports.
STAND_IN_WEIGHTS = {
    "storage_minutes": -0.0005,
    "pct_unrefined": 0.02,
    "viscosity": 0.8,
    "average_emboss": 0.05,
    "minutes_since_clean": -0.001,
}


def model_folder(spark: SparkSession, root: str) -> str:
    return dataset_folder(warehouse_dir(spark), root) + "/model"


def quality_sets(spark: SparkSession, root: str, tables=None) -> DataFrame:
    """Feature rows with ``set_name`` train, test or validation (checkpointed)."""
    return split_sets(feature_rows(spark, root, tables)).checkpoint()


def fit_quality_model(sets: DataFrame, seed: int = SAMPLING_SEED):
    """Undersamples the training set's larger class and fits the boosted trees."""
    train = sets.where(F.col("set_name") == "train")
    balanced = sa.undersample(train, KEYS, seed)
    return mo.fit(balanced, FEATURES, QUALITY_MODEL)


def quality_model(spark: SparkSession, root: str, sets: DataFrame) -> PipelineModel:
    """The quality model of the present input and settings: fitted and saved once, then loaded.

    A marker names the saved model only when it is complete, so a stopped save is never loaded.
    """
    settings = hashlib.sha1(f"{FEATURES} {QUALITY_MODEL} {SAMPLING_SEED}".encode()).hexdigest()[:8]
    folder = f"{model_folder(spark, root)}/quality-{content_identity(spark, root)}-{settings}"
    marker = folder + "/model.done"
    if read_marker(spark, marker) is None:
        path = f"{folder}/model-{uuid.uuid4().hex}"
        fit_quality_model(sets).save(path)
        mark_done(spark, marker, path)
    return PipelineModel.load(read_marker(spark, marker).strip())


def scored_sets(spark: SparkSession, root: str, tables=None) -> DataFrame:
    """Test and validation rows with ``prediction`` and ``p_good``, as stored beside the model."""
    sets = quality_sets(spark, root, tables)
    scored = mo.score(quality_model(spark, root, sets), sets.where(F.col("set_name").isin("test", "validation")))
    columns = [*KEYS, "set_name", "target", "label", "prediction", "p_good"]
    return commit_and_read(scored.select(*columns), model_folder(spark, root) + "/scored_rows", ("set_name",))


def quality_model_report(scored: DataFrame) -> DataFrame:
    """Per scored set (test, validation): rows, accuracy, ROC areas and confusion rates."""
    by = ["set_name"]
    acc = ev.accuracy(scored, "label", "prediction", by)
    hard = ev.roc_area(scored, "prediction", "label", by).withColumnRenamed("auc", "auc_hard")
    soft = ev.roc_area(scored, "p_good", "label", by).withColumnRenamed("auc", "auc_score")
    rates = ev.confusion_rates(pr.exclude_band(scored, "target", BAND_LO, BAND_HI), "label", "prediction", by)
    out = acc.join(hard, by, "left").join(soft, by, "left").join(rates, by, "left")
    return out.select("set_name", "rows", "accuracy", "auc_hard", "auc_score", "tn_rate", "fp_rate", "fn_rate", "tp_rate")


def quality_model_report_job(spark: SparkSession, root: str, tables=None) -> DataFrame:
    """Trains on development rows and reports test and validation metrics; the model, the scored
    rows and the report are stored."""
    return commit_and_read(quality_model_report(scored_sets(spark, root, tables)), model_folder(spark, root) + "/report")


def prediction_errors_job(spark: SparkSession, root: str) -> DataFrame:
    """Validation predictions beside label and target, with deviation = label - prediction."""
    scored = scored_sets(spark, root).where(F.col("set_name") == "validation")
    return scored.select(*KEYS, "target", "label", "prediction",
                         (F.col("label") - F.col("prediction")).cast("int").alias("deviation"))


def limits_by_prediction(scored: DataFrame, limits=PREDICTION_LIMITS) -> DataFrame:
    """Per set, predicted class and bond limit: tests, and how many of them lie at or below the limit."""
    counted = scored.where("target IS NOT NULL").select(
        "set_name", "prediction", "target", F.explode(F.array(*(F.lit(float(x)) for x in limits))).alias("limit")
    )
    tests = counted.groupBy("set_name", "prediction", "limit").agg(
        F.count(F.lit(1)).alias("tests"), F.count_if(F.col("target") <= F.col("limit")).alias("at_or_below")
    )
    return tests.withColumn("share", F.col("at_or_below") / F.col("tests"))


def limits_by_prediction_job(spark: SparkSession, root: str) -> DataFrame:
    """How predicted good and bad bonds lie against the limits 7, 9, 11 and 13."""
    return limits_by_prediction(scored_sets(spark, root))


def predicted_limit_bands(scored: DataFrame, limits=PREDICTION_LIMITS) -> DataFrame:
    """Per set, month and band of measured strength: tests, and how many were predicted bad and good.

    Bands run from limit to limit. Tests at a limit belong to the band above it below the quality limit, and to
    the band under it from there on, so that every band holds good or bad tests only. Empty bands have rows.
    """
    names = [f"below_{limits[0]}", *(f"{a}_to_{b}" for a, b in zip(limits, limits[1:])), f"above_{limits[-1]}"]
    passed = [F.col("target") >= x if x < QUALITY_LIMIT else F.col("target") > x for x in limits]
    band = sum((p.cast("int") for p in passed), F.lit(0))
    tests = scored.where("target IS NOT NULL").select(
        "set_name", F.trunc(F.to_date("bucket"), "month").alias("month"), band.alias("place"), "prediction"
    )
    per_month = tests.groupBy("set_name", "month").agg(
        F.array(*(F.struct(
            F.lit(name).alias("band"),
            F.count_if(F.col("place") == i).alias("rows"),
            F.count_if((F.col("place") == i) & (F.col("prediction") == 0)).alias("predicted_bad"),
            F.count_if((F.col("place") == i) & (F.col("prediction") == 1)).alias("predicted_good"),
        ) for i, name in enumerate(names))).alias("bands")
    )
    return per_month.select("set_name", "month", F.inline("bands"))


def predicted_limit_bands_job(spark: SparkSession, root: str) -> DataFrame:
    """The classifier's calls against measured strength over time."""
    return predicted_limit_bands(scored_sets(spark, root))


def confusion_to_date(scored: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Confusion shares over all tests before each day from ``first`` to ``last``, borderline tests left out.

    Tests are counted per day, and the running sums go over days only.
    """
    clear = pr.exclude_band(scored, "target", BAND_LO, BAND_HI)
    cells = {f"_{label}{call}": F.count_if((F.col("label") == label) & (F.col("prediction") == call)) for label in (0, 1) for call in (0, 1)}
    by_day = clear.groupBy(F.greatest(F.date_add(F.to_date("bucket"), 1), F.lit(first)).alias("before_day")).agg(*(c.alias(n) for n, c in cells.items()))
    days = scored.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("before_day"))
    upto = Window.orderBy("before_day")
    sums = days.join(by_day, "before_day", "left").select("before_day", *(F.coalesce(F.sum(n).over(upto), F.lit(0)).alias(n) for n in cells))
    bad, good = F.col("_00") + F.col("_01"), F.col("_10") + F.col("_11")
    shares = {"tn_rate": ("_00", bad), "fp_rate": ("_01", bad), "fn_rate": ("_10", good), "tp_rate": ("_11", good)}
    return sums.select("before_day", bad.alias("bad_rows"), good.alias("good_rows"), *(F.bround(F.try_divide(n, total), 2).alias(c) for c, (n, total) in shares.items()))


def confusion_to_date_job(spark: SparkSession, root: str) -> DataFrame:
    """How long the classifier stays reliable over the validation period."""
    day = dt.timedelta(days=1)
    scored = scored_sets(spark, root).where(F.col("set_name") == "validation")
    return confusion_to_date(scored, VALIDATION_CUTOFF.date() + day, DEFAULT_WINDOW.end.date() + day)


def model_trees(spark: SparkSession, root: str, model: PipelineModel) -> list[tuple[float, mo.TreeNode]]:
    """The model's trees with their weights, saved anew to be read with their row counts."""
    return mo.read_trees(spark, model, commit(spark.range(0), model_folder(spark, root) + "/trees_marker") + "_trees")


def model_attributions_job(spark: SparkSession, root: str) -> DataFrame:
    """Path-dependent tree Shapley contributions (log-odds) per development row and feature."""
    sets = quality_sets(spark, root)
    model = quality_model(spark, root, sets)
    contrib, base = mo.shapley_columns(model_trees(spark, root, model), FEATURES)
    dev = sets.where(F.col("set_name").isin("train", "test"))
    wide = dev.select(*KEYS, *FEATURES, *[c.alias(f"_c_{f}") for c, f in zip(contrib, FEATURES)])
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"),
                               F.col(f"_c_{f}").alias("contribution")) for f in FEATURES])
    return wide.select(*KEYS, F.explode(pairs).alias("_p")).select(
        *KEYS, "_p.feature", "_p.value", "_p.contribution", F.lit(base).alias("base_value")
    )


def rebalanced(train: DataFrame, seed: int = SAMPLING_SEED) -> dict[str, DataFrame]:
    """The training rows as each way of rebalancing leaves them."""
    tie = ["bucket", "site"]
    return {
        "none": train,
        "oversample": sa.oversample(train, KEYS, seed),
        "smote": sa.smote(train, KEYS, FEATURES, seed, tie=tie),
        "tomek_majority": sa.remove_tomek_links(train, KEYS, FEATURES, tie=tie),
        "undersample_majority": sa.undersample(train, KEYS, seed),
        "undersample_not_majority": sa.undersample(train, KEYS, seed, strategy="not majority"),
    }


def resampling_comparison(sets: DataFrame, params: mo.BoostingParams = QUALITY_MODEL) -> DataFrame:
    """What each way of rebalancing the training rows does to the classifier on later tests, which stay as they are.

    One row per method and scored set, with the classes' counts in the method's training rows.
    """
    train = sets.where("set_name = 'train'").select(*KEYS, "label", *FEATURES).checkpoint()
    later = sets.where("set_name != 'train'").select("set_name", "label", *FEATURES)
    scored = []
    for method, rows in rebalanced(train).items():
        rows = rows.select("label", *FEATURES).checkpoint()
        counts = sa.class_counts(rows)
        found = mo.score(mo.fit(rows, FEATURES, params), later)
        scored.append(found.select(
            F.lit(method).alias("method"), "set_name", F.lit(counts.get(0, 0)).cast("long").alias("train_bad"),
            F.lit(counts.get(1, 0)).cast("long").alias("train_good"), "label", "prediction", "p_good",
        ))
    stacked = reduce(DataFrame.unionByName, scored).checkpoint()
    by = ["method", "set_name", "train_bad", "train_good"]
    out = ev.accuracy(stacked, by=by)
    for name, score in (("auc_hard", "prediction"), ("auc_score", "p_good")):
        out = out.join(ev.roc_area(stacked, score, by=by).withColumnRenamed("auc", name), by, "left")
    return out.select(*by, "rows", "accuracy", "auc_hard", "auc_score")


def resampling_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    """Which way of rebalancing serves the quality model best."""
    return resampling_comparison(quality_sets(spark, root))


def permutation_significance_job(spark: SparkSession, root: str, replicates: int = 1000) -> DataFrame:
    """Share of label-shuffled refits whose test ROC area reaches the real one."""
    sets = quality_sets(spark, root)
    train = sets.where(F.col("set_name") == "train")
    test = sets.where(F.col("set_name") == "test")
    return permutation_test(train, test, KEYS, FEATURES, replicates=replicates, trees=100, depth=2, min_leaf=5, step=0.1)


def select_features_job(spark: SparkSession, root: str, max_features: int = 6) -> DataFrame:
    """Boosted-tree importance per feature; keep those at or above the mean, at most the cap."""
    train = training_rows(spark, root)
    model = mo.fit(train, FEATURES, QUALITY_MODEL)
    ranked = sorted(mo.importances(model, FEATURES), key=lambda kv: (-kv[1], kv[0]))
    mean = sum(v for _, v in ranked) / len(ranked)
    cap = min(max_features, len(FEATURES))
    chosen = {f for f, v in ranked if v >= mean and v > 0}
    chosen = {f for f, _ in [kv for kv in ranked if kv[0] in chosen][:cap]}
    rows = [(f, float(v), f in chosen) for f, v in mo.importances(model, FEATURES)]
    return spark.createDataFrame(rows, "feature string, importance double, selected boolean")


def oversample_job(spark: SparkSession, root: str, seed: int = SAMPLING_SEED) -> DataFrame:
    """Training rows with the smaller class redrawn with replacement up to the larger count."""
    train = training_rows(spark, root).select(*KEYS, "label")
    return sa.oversample(train, KEYS, seed).select(*KEYS, "label", "draw")


def undersample_job(spark: SparkSession, root: str, seed: int = SAMPLING_SEED) -> DataFrame:
    """Training rows with the larger class cut at random to the smaller class's count."""
    train = training_rows(spark, root).select(*KEYS, "label")
    return sa.undersample(train, KEYS, seed)


def smote_job(spark: SparkSession, root: str, seed: int = SAMPLING_SEED) -> DataFrame:
    """Training rows plus synthetic smaller-class rows towards same-class nearest neighbours."""
    train = training_rows(spark, root).select(*KEYS, "label", *FEATURES).checkpoint()
    return sa.smote(train, KEYS, FEATURES, seed, tie=["bucket", "site"]).select(*KEYS, "label", "synthetic", *FEATURES)


def remove_tomek_links_job(spark: SparkSession, root: str) -> DataFrame:
    """Training rows without the larger-class member of each Tomek link."""
    train = training_rows(spark, root).select(*KEYS, "label", *FEATURES).checkpoint()
    return sa.remove_tomek_links(train, KEYS, FEATURES, tie=["bucket", "site"]).select(*KEYS, "label")


def shuffle_target_job(spark: SparkSession, root: str, seed: int = SAMPLING_SEED) -> DataFrame:
    """Development rows with labels permuted at random, class counts kept."""
    dev = feature_rows(spark, root).where(F.col("split") == "development").select(*KEYS, "label")
    return sa.shuffle_labels(dev, KEYS, seed).select(*KEYS, "label", "shuffled_label")


def feature_quartiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Quartile bins of the five features over training rows: edges, frequency, mean, spread."""
    return ex.feature_quartiles(training_rows(spark, root), FEATURES)


def local_surrogate_job(spark: SparkSession, root: str, samples: int = 5000) -> DataFrame:
    """Local linear explanations of the analysts' cases and the fixed-position training row."""
    sets = quality_sets(spark, root)
    model = quality_model(spark, root, sets)
    train = sets.where(F.col("set_name") == "train")
    ordered = ordered_split(sets.drop("set_name")).where(F.col("set_name") == "train")
    cases = find_cases(ordered).select(*KEYS).unionByName(row_at(ordered).select(*KEYS)).distinct()
    rows = train.join(cases, KEYS, "left_semi")
    return ex.local_surrogate(model, rows, train, FEATURES, samples=samples)


def approx_neighbour_join_job(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest same-label training rows of every training row (exact grid search)."""
    train = training_rows(spark, root).select(*KEYS, "label", *FEATURES).checkpoint()
    nn = exact_knn(train, KEYS, FEATURES, 5, group=["label"], tie=["bucket", "site"])
    return nn.select(*KEYS, F.col("rank").cast("int").alias("rank"), F.col("n_site").alias("neighbour_site"),
                     F.col("n_bucket").alias("neighbour_bucket"), "distance")


def stand_in_attributions(spark: SparkSession, root: str) -> DataFrame:
    dev = feature_rows(spark, root).where(F.col("split") == "development")
    return ex.linear_attributions(dev, KEYS, STAND_IN_WEIGHTS)


def attribution_importance_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute contribution per feature, ranked, over a linear stand-in attribution table."""
    return ex.attribution_importance(stand_in_attributions(spark, root)).select("feature", "mean_abs", F.col("rank").cast("int"))


def attribution_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Contribution spread per feature and value quartile over the stand-in attributions."""
    return ex.attribution_summary(stand_in_attributions(spark, root)).select(
        "feature", F.col("bin").cast("int"), "rows", "mean_contribution", "min_contribution", "max_contribution")


def attribution_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    """Per row, base value to output by contributions of falling magnitude (stand-in attributions)."""
    return ex.attribution_breakdown(stand_in_attributions(spark, root)).select(
        *KEYS, F.col("step").cast("int"), "feature", "contribution", "cumulative")


def attribution_dependence_job(spark: SparkSession, root: str) -> DataFrame:
    """Storage-time contribution against storage time and unrefined share (stand-in attributions)."""
    return ex.attribution_dependence(stand_in_attributions(spark, root), "storage_minutes", "pct_unrefined").select(
        *KEYS, "storage_minutes", "storage_contribution", "pct_unrefined")
