"""Learned models over the NAV table: category filling and NAV anomaly scores."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, NGram, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navlake.functions.dates import parse_quote_date
from navlake.functions.prices import usable_nav
from navlake.operators.timeseries import daily_nav


def scheme_labels(table: DataFrame) -> DataFrame:
    """Per code (not 0) with a category: its most frequent category, ties to the smallest."""
    counts = (
        table.where((F.col("Scheme_Code") != 0) & F.col("Scheme_Category").isNotNull())
        .groupBy("Scheme_Code", "Scheme_Category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.groupBy("Scheme_Code").agg(
        F.min_by("Scheme_Category", F.struct(-F.col("n"), F.col("Scheme_Category"))).alias("label")
    )


def scheme_documents(table: DataFrame) -> DataFrame:
    """Per code (not 0), one text made of its distinct names and scheme types."""
    t = table.where(F.col("Scheme_Code") != 0)
    pairs = t.select(
        "Scheme_Code", F.concat_ws(" ", "Scheme_Name", "Scheme_Type").alias("txt")
    ).distinct()
    return pairs.groupBy("Scheme_Code").agg(F.concat_ws(" ", F.array_sort(F.collect_list("txt"))).alias("text"))


def category_pipeline(num_features: int = 1 << 16) -> Pipeline:
    """Words and word pairs of name and type, TF-IDF weighted, complement naive Bayes.

    Complement naive Bayes learns a category from the schemes outside it, which suits categories of very different sizes.

    Expects ``text`` and a numeric ``label_idx``.
    """
    from pyspark.ml.feature import VectorAssembler

    tok = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    bigrams = NGram(n=2, inputCol="words", outputCol="pairs")
    tf_words = HashingTF(inputCol="words", outputCol="tf_words", numFeatures=num_features)
    tf_pairs = HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=num_features)
    both = VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="tf")
    idf = IDF(inputCol="tf", outputCol="features")
    nb = NaiveBayes(featuresCol="features", labelCol="label_idx", modelType="complement", smoothing=0.1)
    return Pipeline(stages=[tok, bigrams, tf_words, tf_pairs, both, idf, nb])


def fill_categories(table: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Predicted category of held-out labelled codes and of codes with no label.

    Codes whose value modulo ``holdout_mod`` is 0 are held out of training;
    predictions are always one of the categories seen in training.
    """
    docs = scheme_documents(table)
    labels = scheme_labels(table)
    held = F.col("Scheme_Code") % holdout_mod == 0
    train = docs.join(labels, "Scheme_Code").where(~held)
    indexer = StringIndexer(inputCol="label", outputCol="label_idx").fit(train)
    model = category_pipeline().fit(indexer.transform(train))
    to_score = docs.join(labels, "Scheme_Code", "left").where(held | F.col("label").isNull())
    back = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=indexer.labels)
    return back.transform(model.transform(to_score)).select("Scheme_Code", "predicted_category")


def nav_anomaly_scores(
    table: DataFrame, quotes: DataFrame, threshold: float = 6.0, min_scale: float = 1e-4
) -> DataFrame:
    """Score feed quotes against each scheme's stored NAV history.

    History: per scheme, the log return between consecutive usable stored
    days scaled by the square root of the days between them; its median and
    median absolute deviation describe the scheme's typical move.  A quote's
    move is measured from the scheme's latest stored day before the quote's
    date.  ``z_score`` is the robust z-score of that move; quotes with an
    unusable NAV, or |z| above ``threshold``, are flagged.  So are quotes without
    a scheme code or a readable date, which no history can score.
    """
    d = daily_nav(table)
    w = Window.partitionBy("Scheme_Code").orderBy("Date")
    steps = d.select(
        "Scheme_Code",
        (F.log(F.col("nav") / F.lag("nav").over(w)) / F.sqrt(F.datediff("Date", F.lag("Date").over(w)))).alias("x"),
    ).where(F.col("x").isNotNull())
    med = steps.groupBy("Scheme_Code").agg(F.percentile_approx("x", 0.5, 10_000).alias("med"))
    mad = (
        steps.join(med, "Scheme_Code")
        .groupBy("Scheme_Code")
        .agg(F.percentile_approx(F.abs(F.col("x") - F.col("med")), 0.5, 10_000).alias("mad"))
    )
    stats = med.join(mad, "Scheme_Code")

    q = quotes.select(
        "partition", "offset", "pos", "Scheme_Code",
        parse_quote_date("Date").alias("Date"),
        usable_nav("Net_Asset_Value").alias("nav"),
    )
    placed = F.coalesce((F.col("Scheme_Code") != 0) & F.col("Date").isNotNull(), F.lit(False))
    unplaced, q = q.where(~placed), q.where(placed)
    # As-of join by union and window: stored days sort before feed quotes of
    # a later date and after those of the same date, so the carried value is
    # the latest stored day strictly before the quote.
    hist = d.select("Scheme_Code", "Date", F.lit(0).alias("kind"), F.col("nav").alias("ref_nav"), F.col("Date").alias("ref_date"))
    both = q.withColumn("kind", F.lit(1)).unionByName(hist, allowMissingColumns=True)
    wa = Window.partitionBy("Scheme_Code").orderBy(F.col("Date"), F.col("kind").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    carried = both.select(
        "*",
        F.last("ref_nav", ignorenulls=True).over(wa).alias("prev_nav"),
        F.last("ref_date", ignorenulls=True).over(wa).alias("prev_date"),
    ).where(F.col("kind") == 1)
    x = F.log(F.col("nav") / F.col("prev_nav")) / F.sqrt(F.datediff("Date", "prev_date"))
    # The robust scale is floored so a scheme with very regular moves (a
    # zero MAD) does not flag every small deviation.
    scale = F.greatest(F.lit(1.4826) * F.col("mad"), F.lit(min_scale))
    scored = carried.join(stats, "Scheme_Code", "left").withColumn("z_score", (x - F.col("med")) / scale)
    judged = scored.select(
        "partition", "offset", "pos", "Scheme_Code", "Date", "nav",
        F.col("prev_date").alias("ref_date"), F.col("prev_nav").alias("ref_nav"), "z_score",
        (F.col("nav").isNull() | (F.abs(F.coalesce("z_score", F.lit(0.0))) > threshold)).alias("is_anomaly"),
    )
    return judged.unionByName(unplaced.withColumn("is_anomaly", F.lit(True)), allowMissingColumns=True)
