"""The baseline detector and the roadmap models (multi-class, random forest), plus
score-drift monitoring of the deployed detector."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.ml.evaluate import confusion, roc_auc
from flowlens.ml.prepare import random_split, sanitize_features
from flowlens.ml.runs import new_run_id, record_run
from flowlens.ml.train import fit_logistic
from flowlens.plans.etl import _curated
from flowlens.plans.training import (actual_class, content_key, materialized_warehouse_rows, score_live_flows_job, scored_test_split,
                                     train_attack_classifier_job)
from flowlens.plans.warehouse import Warehouse, build_feature_table_job, publish_feature_table
from flowlens.schemas import BASELINE_FEATURES, DETECTOR_FEATURES
from flowlens.session import run_folder
from flowlens.sources.tables import read_live_flows, table_path


def train_baseline_job(spark: SparkSession, events: DataFrame, runs_path: str,
                       seed: int = 42, c: float = 1.0, max_iter: int = 200) -> tuple:
    """Fit the unweighted, unscaled five-feature baseline on a seeded 70/30 random
    split of the feature table and return (run_id, train_rows, test_rows, roc_auc).

    Labels other than 1 count as 0. The hold-out AUC is 0.0 when it holds a single class.
    """
    keyed = events.withColumn("content", content_key(events, ("row_id",))).withColumn("label", actual_class())
    rows = sanitize_features(keyed, BASELINE_FEATURES, keep=["row_id", "label", "content"])
    split = random_split(rows, "content", 0.3, seed).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = {r["part"]: int(r["n"]) for r in
             split.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    model = fit_logistic(split.where(F.col("part") == "train"), BASELINE_FEATURES, "label",
                         c=c, max_iter=max_iter)
    held = split.where(F.col("part") == "test").withColumn("probability", model.probability())
    auc = roc_auc(held, one_class_value=0.0)
    run_id = new_run_id()
    record_run(spark, runs_path, run_id, "attack_detection_baseline", "logistic_regression_baseline",
               {"model": "LogisticRegression", "features": ",".join(BASELINE_FEATURES),
                "max_iter": max_iter, "split": "random 70/30", "seed": seed},
               {"roc_auc": auc}, None)
    split.unpersist()
    return run_id, sizes.get("train", 0), sizes.get("test", 0), auc


def train_baseline_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, publish it as ``curated_events``, train the baseline."""
    root = run_folder(spark, "baseline")
    table = build_feature_table_job(spark, table_path(data_dir, "train_flows"),
                                    table_path(data_dir, "test_flows"), f"{root}/feature_table")
    warehouse = Warehouse("flowlens_" + root.rsplit("-", 1)[-1], f"{root}/tables")
    events = publish_feature_table(spark, table, warehouse)
    result = train_baseline_job(spark, events, f"{root}/runs")
    return spark.createDataFrame([result], "run_id string, train_rows bigint, test_rows bigint, "
                                           "roc_auc double")


def class_name_column() -> F.Column:
    """Multi-class target: attack_type with '', 'unknown' and 'Normal' read as
    'normal' and the spelling 'Backdoors' as 'Backdoor'."""
    t = F.col("attack_type")
    return (F.when(t.isin("", "unknown", "Normal"), F.lit("normal"))
            .when(t == "Backdoors", F.lit("Backdoor")).otherwise(t))


def forest(trees: int, depth: int) -> RandomForestClassifier:
    """A random forest of features ``_x`` and label ``_y``.

    Each row's place in every tree is kept from level to level. Otherwise each level would send all
    rows down all trees from the top again.
    """
    return RandomForestClassifier(featuresCol="_x", labelCol="_y", numTrees=trees, maxDepth=depth, seed=42, cacheNodeIds=True)


def train_multiclass_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-class random forest over normal and the attack categories, fitted on
    the train split and evaluated per class on the test split.

    Trees need no feature scaling and cope with the skewed, non-linear category
    boundaries better than a linear model; training is distributed by MLlib.
    """
    curated = _curated(spark, data_dir).where(F.col("label").isin(0, 1))
    rows = sanitize_features(curated.withColumn("class_name", class_name_column()),
                             DETECTOR_FEATURES, keep=["dataset_split", "class_name"])
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    indexer = StringIndexer(inputCol="class_name", outputCol="_y", handleInvalid="keep").fit(
        rows.where(F.col("dataset_split") == "train"))
    assembler = VectorAssembler(inputCols=DETECTOR_FEATURES, outputCol="_x")
    train = assembler.transform(indexer.transform(rows.where(F.col("dataset_split") == "train")))
    test = assembler.transform(indexer.transform(rows.where(F.col("dataset_split") == "test")))
    model = forest(50, 12).fit(train)
    rows.unpersist()
    labels = indexer.labels
    predicted = model.transform(test).select("class_name", F.col("prediction").cast("int").alias("p"))
    names = F.element_at(F.array(*[F.lit(x) for x in labels] + [F.lit("<unseen>")]), F.col("p") + 1)
    pairs = predicted.select("class_name", names.alias("predicted"))
    support = pairs.groupBy("class_name").agg(F.count(F.lit(1)).alias("support"),
                                              F.count_if(F.col("predicted") == F.col("class_name"))
                                              .cast("long").alias("tp"))
    predicted_counts = pairs.groupBy(F.col("predicted").alias("class_name")).agg(
        F.count(F.lit(1)).alias("predicted_rows"))
    joined = support.join(predicted_counts, "class_name", "left").na.fill(0, ["predicted_rows"])
    precision = F.when(F.col("predicted_rows") > 0, F.col("tp") / F.col("predicted_rows")).otherwise(0.0)
    recall = F.col("tp") / F.col("support")
    out = joined.select("class_name", "support", precision.alias("precision"), recall.alias("recall"))
    return out.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                       2 * F.col("precision") * F.col("recall")
                                       / (F.col("precision") + F.col("recall"))).otherwise(0.0))


def train_tree_classifier(spark: SparkSession, data_dir: str, trees: int = 50) -> DataFrame:
    """Random-forest detector against the logistic detector, both scored on the test split.

    One row per model: test rows, accuracy, class-1 precision, recall, F1 and AUC.
    """
    flows = materialized_warehouse_rows(spark, data_dir)
    root = run_folder(spark, "tree")
    logistic = train_attack_classifier_job(spark, flows, f"{root}/models", f"{root}/runs")
    test_scored = scored_test_split(spark, logistic, flows).persist(StorageLevel.MEMORY_AND_DISK)
    results = [("logistic_regression",) + _metrics(test_scored)]
    test_scored.unpersist()
    train = sanitize_features(flows.where(F.col("dataset_split") == "train").withColumn("label", actual_class()),
                              DETECTOR_FEATURES, keep=["label"])
    assembler = VectorAssembler(inputCols=DETECTOR_FEATURES, outputCol="_x")
    model = forest(trees, 10).fit(assembler.transform(train.withColumn("_y", F.col("label").cast("double"))))
    test = sanitize_features(flows.where(F.col("dataset_split") == "test").withColumn("label", actual_class()),
                             DETECTOR_FEATURES, keep=["label"])
    scored = (model.transform(assembler.transform(test))
              .select("label", vector_to_array("probability")[1].alias("probability"),
                      F.col("prediction").cast("int").alias("prediction"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    results.append(("random_forest",) + _metrics(scored))
    scored.unpersist()
    return spark.createDataFrame(results, "model string, test_rows bigint, accuracy double, "
                                          "precision double, recall double, f1 double, auc double")


def _metrics(scored: DataFrame) -> tuple:
    conf = confusion(scored)
    return (conf.rows, conf.accuracy, conf.precision, conf.recall, conf.f1,
            roc_auc(scored, one_class_value=float("nan")))


SCORE_BINS = 10


def score_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distribution of live attack probabilities against the validation scores.

    Per UTC day of stime: records scored, mean probability, share predicted as
    attack, and the population stability index of the probability over ten equal
    bins against the detector's validation rows.
    """
    flows = materialized_warehouse_rows(spark, data_dir)
    root = run_folder(spark, "score-drift")
    run = train_attack_classifier_job(spark, flows, f"{root}/models", f"{root}/runs")
    reference = run.scored.where(F.col("part") == "validation").select("probability")
    live = score_live_flows_job(spark, read_live_flows(spark, data_dir), run.model_dir, f"{root}/scores").withColumn(
        "day", F.to_date("stime"))
    bucket = F.least(F.floor(F.col("probability") * SCORE_BINS), F.lit(SCORE_BINS - 1)).cast("int")
    ref_bins = reference.groupBy(bucket.alias("bin")).agg(F.count(F.lit(1)).alias("b_n"))
    ref_total = F.sum("b_n").over(_all())
    ref_share = ref_bins.select("bin", (F.col("b_n") / ref_total).alias("b_s"))
    day_bins = live.groupBy("day", bucket.alias("bin")).agg(F.count(F.lit(1)).alias("c_n"))
    day_share = day_bins.select("day", "bin",
                                (F.col("c_n") / F.sum("c_n").over(_all("day"))).alias("c_s"))
    grid = day_share.select("day").distinct().select(
        "day", F.explode(F.sequence(F.lit(0), F.lit(SCORE_BINS - 1))).alias("bin"))
    shares = (grid.join(day_share, ["day", "bin"], "left").join(F.broadcast(ref_share), "bin", "left")
              .where(F.col("c_s").isNotNull() | F.col("b_s").isNotNull())
              .select("day", F.greatest(F.coalesce("c_s", F.lit(0.0)), F.lit(1e-4)).alias("c"),
                      F.greatest(F.coalesce("b_s", F.lit(0.0)), F.lit(1e-4)).alias("b")))
    psi = shares.groupBy("day").agg(F.sum((F.col("c") - F.col("b")) * F.log(F.col("c") / F.col("b")))
                                    .alias("psi"))
    summary = live.groupBy("day").agg(F.count(F.lit(1)).alias("records"),
                                      F.avg("probability").alias("mean_probability"),
                                      F.avg(F.col("prediction").cast("double")).alias("alert_share"))
    return summary.join(psi, "day").orderBy("day")


def _all(*cols):
    from pyspark.sql import Window

    return Window.partitionBy(*cols)


def random_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_id, label and part ('test' for exactly ceil(0.3 n) rows, seed 42) of the
    feature table."""
    root = run_folder(spark, "random-split")
    table = build_feature_table_job(spark, table_path(data_dir, "train_flows"),
                                    table_path(data_dir, "test_flows"), f"{root}/feature_table")
    keyed = table.select("row_id", "label", content_key(table, ("row_id",)).alias("content"))
    return random_split(keyed, "content", 0.3, 42).drop("content")
