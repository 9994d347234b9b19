"""Models over cases: agency profile clusters and a case type classifier (Spark ML)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions import parse_instant
from caseflow.operators.ranking import count_rows
from caseflow.schema import AGENCY, CASE_TYPES, INGESTED_AT, PROMPT, TYPE
from caseflow.session import saved_table

SHARE_COLUMNS = [f"share_{suffix}" for _, suffix in CASE_TYPES]


def agency_type_profiles(d: DataFrame, min_cases: int = 20) -> DataFrame:
    """Per agency with at least ``min_cases`` typed cases: its share of each of the five
    case types among its cases of any non-null type."""
    rows = d.where(F.col(AGENCY).isNotNull() & F.col(TYPE).isNotNull())
    shares = rows.groupBy(AGENCY).agg(
        F.count(F.lit(1)).alias("typed"),
        *[F.count_if(F.col(TYPE) == F.lit(name)).alias(f"_n_{suffix}") for name, suffix in CASE_TYPES],
    )
    shares = shares.where(F.col("typed") >= min_cases)
    return shares.select(
        AGENCY, *[(F.col(f"_n_{suffix}") / F.col("typed")).alias(f"share_{suffix}") for _, suffix in CASE_TYPES]
    )


def _means(assigned: DataFrame) -> dict[int, tuple[float, ...]]:
    """The mean profile of each cluster; at most one row a cluster reaches the driver."""
    rows = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in SHARE_COLUMNS]).collect()
    return {r["cluster"]: tuple(r[c] for c in SHARE_COLUMNS) for r in rows}


def _nearest(profiles: DataFrame, centres: dict[int, tuple[float, ...]]) -> DataFrame:
    """Each profile with the number and squared distance of its nearest centre."""
    distances = [
        F.struct(sum((F.col(c) - F.lit(x)) ** 2 for c, x in zip(SHARE_COLUMNS, centre)).alias("distance"), F.lit(number).alias("cluster"))
        for number, centre in sorted(centres.items())
    ]
    nearest = F.least(*distances) if len(distances) > 1 else distances[0]
    return profiles.select(AGENCY, *SHARE_COLUMNS, nearest.alias("_nearest")).select(AGENCY, *SHARE_COLUMNS, "_nearest.*")


def agency_profile_clusters(d: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster agency type profiles with k-means (Euclidean), k = min(k, agencies).

    Spark's k-means gives the first centres; Lloyd steps then go on until no centre moves,
    so each centre is the mean of its members and every agency is nearest to its own. An
    empty cluster takes the agency that is farthest from its centre. With at most k
    distinct profiles each is a cluster, and agencies of equal profile are split up.
    """
    profiles = saved_table(agency_type_profiles(d), "agency_profiles")
    k = min(k, profiles.count())
    if k == 0:
        return profiles.withColumn("cluster", F.lit(None).cast("int"))
    few = profiles.select(*SHARE_COLUMNS).distinct().limit(k + 1).count()
    if few <= k:
        same = Window.partitionBy(*SHARE_COLUMNS).orderBy(AGENCY)
        first = profiles.withColumn("_more", (F.row_number().over(same) > 1).cast("int"))
        # The first agency of each profile comes first, then as many others as clusters are left.
        numbered = first.withColumn("_n", F.row_number().over(Window.orderBy("_more", *SHARE_COLUMNS, AGENCY)))
        own = F.first(F.when(F.col("_more") == 0, F.col("_n")), ignorenulls=True).over(Window.partitionBy(*SHARE_COLUMNS))
        return numbered.select(AGENCY, *SHARE_COLUMNS, F.when(F.col("_n") <= k, F.col("_n")).otherwise(own).cast("int").alias("cluster"))
    features = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, tol=0.0, featuresCol="features").fit(features)
    centres, moved = {i + 1: tuple(map(float, c)) for i, c in enumerate(model.clusterCenters())}, True
    while moved:
        assigned = _nearest(profiles, centres)
        means = _means(assigned)
        for number in set(range(1, k + 1)) - means.keys():
            far = assigned.orderBy(F.col("distance").desc(), AGENCY).first()
            means[number] = tuple(far[c] for c in SHARE_COLUMNS)
            assigned = _nearest(profiles, means)
        # Sums come in any order, so equal means can differ in their last digits.
        moved = any(abs(x - y) > 1e-12 for n in means for x, y in zip(means[n], centres.get(n, (9.0,) * 5)))
        centres = means
    return _nearest(profiles, centres).drop("distance")


def case_type_training_rows(trusted: DataFrame) -> DataFrame:
    """Rows with a letter and one of the five case types, with their load instant."""
    names = [name for name, _ in CASE_TYPES]
    return trusted.where(F.col(PROMPT).isNotNull() & F.col(TYPE).isin(*names)).select(
        PROMPT, TYPE, parse_instant(INGESTED_AT).alias("loaded_at")
    )


def train_case_type_model(train: DataFrame, features: int = 1 << 16) -> PipelineModel:
    """Complement naive Bayes over all words of the letters, hashed to ``features`` counters.

    One distributed pass; only the per-class weights reach the driver. Labels are indexed
    from the training rows only."""
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol=TYPE, outputCol="label", stringOrderType="alphabetAsc"),
            RegexTokenizer(inputCol=PROMPT, outputCol="words", pattern=r"[^\p{L}\p{M}]+", minTokenLength=3),
            HashingTF(inputCol="words", outputCol="features", numFeatures=features),
            NaiveBayes(featuresCol="features", labelCol="label", modelType="complement"),
        ]
    )
    return pipeline.fit(train)


def predicted_types(model: PipelineModel, test: DataFrame) -> DataFrame:
    """Held-out rows with the type that the model predicts."""
    labels = model.stages[0].labelsArray[0]
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=list(labels))
    # Test labels play no part; the indexer would reject types that training lacks.
    scored = PipelineModel(model.stages[1:]).transform(test)
    return to_name.transform(scored).select(TYPE, "predicted_type")


def type_scores(predicted: DataFrame) -> DataFrame:
    """Support, predicted and correct counts per case type, from one count of type pairs."""
    pairs = saved_table(count_rows(predicted, [TYPE, "predicted_type"], "n"), "type_scores")
    sides = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col(TYPE).alias(TYPE), F.col("n").alias("support"), F.lit(0).alias("predicted"), F.lit(0).alias("correct")),
                F.struct(
                    F.col("predicted_type").alias(TYPE), F.lit(0).alias("support"), F.col("n").alias("predicted"),
                    F.when(F.col(TYPE) == F.col("predicted_type"), F.col("n")).otherwise(0).alias("correct"),
                ),
            )
        ).alias("side")
    ).select("side.*")
    types = predicted.sparkSession.range(1).select(F.explode(F.array(*[F.lit(name) for name, _ in CASE_TYPES])).alias(TYPE))
    counts = sides.groupBy(TYPE).agg(*[F.sum(c).alias(c) for c in ("support", "predicted", "correct")])
    return types.join(counts, TYPE, "left").select(TYPE, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("support", "predicted", "correct")])


def case_type_classifier(trusted: DataFrame, model_path: str, split_at: str = "2026-05-01T00:00:00Z") -> DataFrame:
    """Train on rows loaded before ``split_at``, save the model, evaluate on the rest.

    Without training rows there is no model, and nothing is predicted."""
    rows = case_type_training_rows(trusted)
    cut = F.lit(split_at).cast("timestamp")
    train = rows.where(F.col("loaded_at") < cut)
    test = rows.where(~(F.col("loaded_at") < cut) | F.col("loaded_at").isNull())
    if train.isEmpty():
        return type_scores(test.select(TYPE, F.lit(None).cast("string").alias("predicted_type")))
    train_case_type_model(train).write().overwrite().save(model_path)
    return type_scores(predicted_types(PipelineModel.load(model_path), test))
