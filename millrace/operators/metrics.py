"""Evaluation metrics over scored tables.

Every metric takes a DataFrame of scores or predictions, not a model, so any scorer can be
evaluated. Curves are exact over distinct scores. Running sums over falling scores are computed
without a single-task window: the per-score counts are bucketed by score range (bucket edges
from approximate quantiles), running sums are taken inside each bucket in parallel, and each
bucket's offset comes from a table with one row per bucket, which is joined back by broadcast.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# ---------------------------------------------------------------- binary curves

def _scored_rows(scored: DataFrame, score: str, label: str) -> DataFrame:
    return scored.where(F.col(label).isin(0, 1) & F.col(score).isNotNull())


def score_counts(scored: DataFrame, score: str, label: str, num_buckets: int = 0) -> DataFrame:
    """Exact running counts at every distinct score, in falling score order.

    Output columns: ``bucket, point`` (1 for the highest score), ``threshold``, ``pos``, ``neg``
    (rows at this score), ``tp``, ``fp`` (rows scoring at least this much), ``P``, ``N`` and
    ``D``, the number of distinct scores.
    Labels other than 0 and 1 are left out.
    """
    spark = scored.sparkSession
    rows = _scored_rows(scored, score, label).select(
        F.col(score).cast("double").alias("threshold"), F.col(label).cast("int").alias("y"))
    per_score = rows.groupBy("threshold").agg(
        F.sum("y").cast("bigint").alias("pos"), F.sum(1 - F.col("y")).cast("bigint").alias("neg"))

    if num_buckets <= 0:
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = _bucket_edges(rows, "threshold", num_buckets)
    if len(edges) > 2:
        bucketed = Bucketizer(splits=edges, inputCol="threshold", outputCol="bucket",
                              handleInvalid="keep").transform(per_score)
    else:
        bucketed = per_score.withColumn("bucket", F.lit(0.0))

    # One row per bucket: its counts, and the counts of every higher-scoring bucket.
    higher = Window.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding,
                                                                     Window.unboundedFollowing)
    offsets = (bucketed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_scores"),
                                               F.sum("pos").alias("b_pos"), F.sum("neg").alias("b_neg"))
               .select("bucket",
                       F.coalesce(F.sum("n_scores").over(higher), F.lit(0)).alias("points_before"),
                       F.coalesce(F.sum("b_pos").over(higher), F.lit(0)).alias("pos_before"),
                       F.coalesce(F.sum("b_neg").over(higher), F.lit(0)).alias("neg_before"),
                       F.sum("b_pos").over(everything).alias("P"),
                       F.sum("b_neg").over(everything).alias("N"),
                       F.sum("n_scores").over(everything).alias("D")))

    within = Window.partitionBy("bucket").orderBy(F.col("threshold").desc())
    running = Window.partitionBy("bucket").orderBy(F.col("threshold").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = bucketed.select(
        "bucket", "threshold", "pos", "neg",
        F.row_number().over(within).alias("local_point"),
        F.sum("pos").over(running).alias("local_tp"),
        F.sum("neg").over(running).alias("local_fp"))
    return local.join(F.broadcast(offsets), "bucket").select(
        "bucket",
        (F.col("points_before") + F.col("local_point")).cast("bigint").alias("point"),
        "threshold", "pos", "neg",
        (F.col("pos_before") + F.col("local_tp")).cast("bigint").alias("tp"),
        (F.col("neg_before") + F.col("local_fp")).cast("bigint").alias("fp"),
        F.col("P").cast("bigint").alias("P"), F.col("N").cast("bigint").alias("N"),
        F.col("D").cast("bigint").alias("D"))


def _bucket_edges(df: DataFrame, col: str, num_buckets: int) -> list[float]:
    """Strictly rising bucket edges from approximate quantiles, open at both ends."""
    probs = [i / num_buckets for i in range(1, num_buckets)]
    qs = df.approxQuantile(col, probs, 1.0 / (10 * num_buckets)) if probs else []
    inner = sorted({float(q) for q in qs})
    return [float("-inf")] + inner + [float("inf")]


def _rate(count: Column, total: Column) -> Column:
    return F.when(total > 0, count / total).otherwise(F.lit(0.0))


def _with_end_points(points: DataFrame, last_point: Column) -> DataFrame:
    """Add (0, 0) before a curve and (1, 1) after it, in the same pass over the curve.

    ``points`` has ``point, threshold, fpr, tpr`` with points numbered from 1; the row numbered 1
    also emits point 0 and point ``last_point + 1`` (both with a null threshold).
    """
    none = F.lit(None).cast("double")
    me = F.struct(F.col("point").cast("bigint").alias("point"), F.col("threshold").alias("threshold"),
                  F.col("fpr").alias("fpr"), F.col("tpr").alias("tpr"))
    start = F.struct(F.lit(0).cast("bigint").alias("point"), none.alias("threshold"),
                     F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    end = F.struct((last_point + 1).cast("bigint").alias("point"), none.alias("threshold"),
                   F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr"))
    rows = F.when(F.col("point") == 1, F.array(start, me, end)).otherwise(F.array(me))
    return points.select(F.inline(rows))


def _end_points(scored: DataFrame) -> DataFrame:
    """The curve of a table without any score."""
    return scored.sparkSession.createDataFrame([(0, None, 0.0, 0.0), (1, None, 1.0, 1.0)],
                                               "point bigint, threshold double, fpr double, tpr double")


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """``point, threshold, fpr, tpr``: (0, 0), one point per distinct score, then (1, 1)."""
    if _scored_rows(scored, score, label).isEmpty():
        return _end_points(scored)
    return roc_of_counts(score_counts(scored, score, label))


def roc_of_counts(counts: DataFrame) -> DataFrame:
    """:func:`roc_curve` from the rows of :func:`score_counts`, of which there is at least one."""
    inner = counts.select("point", "threshold", "D", _rate(F.col("fp"), F.col("N")).alias("fpr"),
                          _rate(F.col("tp"), F.col("P")).alias("tpr"))
    return _with_end_points(inner, F.col("D"))


def area_under_roc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """``positives, negatives, auc``: trapezoid area of the exact ROC curve (ties count half)."""
    return area_of_counts(score_counts(scored, score, label))


def area_of_counts(counts: DataFrame) -> DataFrame:
    """:func:`area_under_roc` from the rows of :func:`score_counts`."""
    # Each distinct score moves fpr by neg/N and tpr from (tp - pos)/P to tp/P.
    piece = F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0)
    return counts.agg(F.first("P").alias("positives"), F.first("N").alias("negatives"),
                      F.sum(piece).alias("_area")).select(
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_area") / F.col("positives") / F.col("negatives"))
        .otherwise(F.lit(0.0)).alias("auc"))


def fmeasure_by_threshold(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """``threshold, precision, recall, f1`` for 'score >= threshold' at every distinct score."""
    return fmeasure_of_counts(score_counts(scored, score, label))


def fmeasure_of_counts(counts: DataFrame) -> DataFrame:
    """:func:`fmeasure_by_threshold` from the rows of :func:`score_counts`."""
    return counts.select(
        "threshold",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        _rate(F.col("tp"), F.col("P")).alias("recall"),
        (2.0 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("P"))).alias("f1"))


def best_threshold(f1_by_threshold: DataFrame) -> DataFrame:
    """``threshold, f1`` with the largest f1; the highest threshold wins a tie."""
    return (f1_by_threshold.orderBy(F.col("f1").desc(), F.col("threshold").desc())
            .limit(1).select("threshold", "f1"))


def approx_roc_curve(scored: DataFrame, score: str = "score", label: str = "label",
                     max_runs: int = 1000) -> DataFrame:
    """ROC curve with the distinct scores grouped into at most ``max_runs`` consecutive runs.

    Each run is one point: threshold = its highest score, rates counted down to its lowest
    score, so every inner point lies exactly on the exact curve.
    """
    if _scored_rows(scored, score, label).isEmpty():
        return _end_points(scored)
    c = score_counts(scored, score, label)
    d = F.col("D")
    runs_total = F.least(d, F.lit(max_runs))
    runs = (c.withColumn("run", F.floor((F.col("point") - 1) * runs_total / d))
            .groupBy("run")
            .agg(F.max("threshold").alias("threshold"), F.max("tp").alias("tp"),
                 F.max("fp").alias("fp"), F.first("P").alias("P"), F.first("N").alias("N"),
                 F.first(runs_total).alias("R")))
    inner = runs.select((F.col("run") + 1).cast("bigint").alias("point"), "threshold", "R",
                        _rate(F.col("fp"), F.col("N")).alias("fpr"),
                        _rate(F.col("tp"), F.col("P")).alias("tpr"))
    return _with_end_points(inner, F.col("R"))


def trapezoid_area(curve: DataFrame) -> DataFrame:
    """``auc``: trapezoid area under a curve ``point, fpr, tpr`` (consecutive points by number)."""
    prev = Window.orderBy("point")
    steps = curve.select(
        (F.col("fpr") - F.lag("fpr").over(prev)).alias("dx"),
        ((F.col("tpr") + F.lag("tpr").over(prev)) / 2.0).alias("y"))
    return steps.agg(F.coalesce(F.sum(F.col("dx") * F.col("y")), F.lit(0.0)).alias("auc"))


def approx_area_under_roc(scored: DataFrame, score: str = "score", label: str = "label",
                          max_runs: int = 1000) -> DataFrame:
    """``auc`` of the down-sampled curve (at most ``max_runs`` + 2 points: a single-task window
    over them is cheap); 0 without any score, as for the exact curve."""
    if _scored_rows(scored, score, label).isEmpty():
        return scored.sparkSession.createDataFrame([(0.0,)], "auc double")
    return trapezoid_area(approx_roc_curve(scored, score, label, max_runs))


# ---------------------------------------------------------------- classification

def apply_threshold(scored: DataFrame, probability: str = "probability", threshold: float = 0.5,
                    out: str = "prediction") -> DataFrame:
    """Add ``prediction`` = 1.0 when the probability is at least ``threshold``, else 0.0."""
    return scored.withColumn(out, F.when(F.col(probability) >= F.lit(threshold), 1.0).otherwise(0.0))


def accuracy_error(predicted: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``rows, correct, accuracy, test_error`` of a predicted label column; rates of no rows are null."""
    ok = F.coalesce(F.col(label) == F.col(prediction), F.lit(False))
    return predicted.agg(F.count(F.lit(1)).alias("rows"),
                         F.count_if(ok).alias("correct")).select(
        "rows", "correct", F.try_divide("correct", "rows").alias("accuracy"),
        (1.0 - F.try_divide("correct", "rows")).alias("test_error"))


def weighted_f1(predicted: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``weighted_f1, weighted_precision, weighted_recall``: per-class scores weighted by true
    class frequency. Only the confusion table (classes x classes rows) is joined."""
    conf = predicted.groupBy(F.col(label).alias("t"), F.col(prediction).alias("p")).agg(
        F.count(F.lit(1)).alias("n"))
    actual = conf.groupBy(F.col("t").alias("c")).agg(F.sum("n").alias("actual"))
    guessed = conf.groupBy(F.col("p").alias("c")).agg(F.sum("n").alias("guessed"))
    hits = conf.where(F.col("t") == F.col("p")).select(F.col("t").alias("c"), F.col("n").alias("tp"))
    per_class = (actual.join(hits, "c", "left").join(guessed, "c", "left")
                 .select("actual", F.coalesce("tp", F.lit(0)).alias("tp"),
                         F.coalesce("guessed", F.lit(0)).alias("guessed")))
    precision = F.when(F.col("guessed") > 0, F.col("tp") / F.col("guessed")).otherwise(0.0)
    recall = F.col("tp") / F.col("actual")
    scores = per_class.select("actual", precision.alias("pr"), recall.alias("re"))
    f1 = F.when(F.col("pr") + F.col("re") > 0,
                2 * F.col("pr") * F.col("re") / (F.col("pr") + F.col("re"))).otherwise(0.0)
    total = F.sum("actual")
    return scores.agg(
        (F.sum(F.col("actual") * f1) / total).alias("weighted_f1"),
        (F.sum(F.col("actual") * F.col("pr")) / total).alias("weighted_precision"),
        (F.sum(F.col("actual") * F.col("re")) / total).alias("weighted_recall"))


# ---------------------------------------------------------------- regression and clustering

def rmse(predicted: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """``rows, rmse``: root-mean-square error and the number of rows it covers."""
    err = F.pow(F.col(label).cast("double") - F.col(prediction).cast("double"), 2)
    return predicted.agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err)).alias("rmse"))


def silhouette(points: DataFrame, features: str = "features", cluster: str = "cluster") -> DataFrame:
    """``silhouette``: mean silhouette with squared Euclidean distance, in one pass over points.

    Mean squared distance from x to cluster K is ``|x|^2 - 2 x.S_K / n_K + Q_K / n_K`` with
    ``S_K`` the sum of K's points and ``Q_K`` the sum of their squared norms, so only per-cluster
    sums are needed: they are gathered on the driver (clusters x dimensions numbers) and applied
    to each point as literals. A point alone in its cluster scores 0.
    """
    sq = F.aggregate(F.col(features), F.lit(0.0), lambda acc, v: acc + v * v)
    stats = (points.select(F.col(cluster).alias("c"), F.posexplode(features).alias("d", "v"))
             .groupBy("c", "d").agg(F.sum("v").alias("s")).collect())
    counts = {r["c"]: (r["n"], r["q"]) for r in
              points.groupBy(F.col(cluster).alias("c")).agg(F.count(F.lit(1)).alias("n"),
                                                            F.sum(sq).alias("q")).collect()}
    if len(counts) < 2:
        raise ValueError("silhouette needs at least two clusters")
    sums: dict = {}
    for r in stats:
        sums.setdefault(r["c"], {})[r["d"]] = r["s"]
    x = F.col(features)
    mean_d = {}
    for c, (n, q) in counts.items():
        s_vec = F.array(*[F.lit(float(sums[c].get(i, 0.0))) for i in range(len(sums[c]))])
        dot = F.aggregate(F.zip_with(x, s_vec, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        mean_d[c] = F.col("_sq") - 2.0 * dot / n + F.lit(float(q) / n)
    own_n = F.lit(None).cast("bigint")
    own_mean = F.lit(None).cast("double")
    for c, (n, _) in counts.items():
        own_n = F.when(F.col(cluster) == F.lit(c), F.lit(n)).otherwise(own_n)
        own_mean = F.when(F.col(cluster) == F.lit(c), mean_d[c]).otherwise(own_mean)
    others = F.least(*[F.when(F.col(cluster) != F.lit(c), mean_d[c]) for c in counts])
    a = own_mean * own_n / (own_n - 1)
    s = (F.when(own_n <= 1, F.lit(0.0))
         .when(F.greatest(a, F.col("_b")) <= 0, F.lit(0.0))
         .otherwise((F.col("_b") - a) / F.greatest(a, F.col("_b"))))
    return (points.select(features, cluster, sq.alias("_sq"))
            .withColumn("_b", others).agg(F.avg(s).alias("silhouette")))


# ---------------------------------------------------------------- selection

def best_by_score(results: DataFrame, score: str = "score", order: str = "candidate") -> DataFrame:
    """The row with the highest ``score``; the lowest ``order`` value wins a tie."""
    return results.orderBy(F.col(score).desc(), F.col(order).asc()).limit(1)
