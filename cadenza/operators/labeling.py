"""Hand labels of candidates: agreement, a learned matcher and sampling for labelling.

The matcher is a Spark ML pipeline (feature assembly, standardisation and
logistic regression) trained on the majority label of each labelled pair. Features come
only from the candidate itself, its standard and its artist: title keys,
version flags, release and composition years, and how the artist's other
candidates look.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.text import recording_key
from cadenza.operators.matching import COMPILATION_PATTERN, VERDICT_ORDER

HELD_OUT_PREFIXES = ("0", "1", "2")

FEATURES = [
    "f_missing",
    "f_title_equal",
    "f_title_contains",
    "f_title_extra",
    "f_predates",
    "f_live",
    "f_remaster",
    "f_compilation",
    "f_dated",
    "f_years_after",
    "f_duration_min",
    "f_artist_standards",
    "f_artist_title_rate",
    "f_artist_rows",
    "f_artist_known",
    "f_track_slugs",
    "f_release_year",
    "f_artist_log_standards",
    "f_artist_dj",
    "f_artist_upper",
]


def label_agreement(match_labels: DataFrame) -> DataFrame:
    """Pairs labelled more than once, with label counts and whether they agree."""
    return (
        match_labels.groupBy("standard_slug", "spotify_track_id")
        .agg(
            F.count(F.lit(1)).alias("n_labels"),
            F.count_if(F.col("is_match")).alias("n_true"),
            F.count_if(~F.col("is_match")).alias("n_false"),
            F.count_if(F.col("is_match").isNull()).alias("n_unsure"),
        )
        .filter(F.col("n_labels") > 1)
        .withColumn("agree", (F.col("n_true") == 0) | (F.col("n_false") == 0))
    )


def majority_labels(match_labels: DataFrame) -> DataFrame:
    """Majority of the non-NULL labels per pair; ties and all-NULL pairs dropped."""
    return (
        match_labels.groupBy("standard_slug", "spotify_track_id")
        .agg(F.count_if(F.col("is_match")).alias("t"), F.count_if(~F.col("is_match")).alias("f"))
        .filter(F.col("t") != F.col("f"))
        .select("standard_slug", "spotify_track_id", (F.col("t") > F.col("f")).alias("label"))
    )


def is_held_out(slug: Column, track_id: Column) -> Column:
    """Pairs whose MD5 key starts with 0, 1 or 2 are kept out of training."""
    return F.substring(recording_key(slug, track_id), 1, 1).isin(*HELD_OUT_PREFIXES)


def candidate_features(judged: DataFrame, artist_attributes: DataFrame) -> DataFrame:
    """One feature row per distinct (standard_slug, track_id) candidate.

    `judged` is the output of matching.judge_candidates over all staged
    recordings; repeated rows of a pair are reduced to their first verdict.
    """
    verdict_rank = F.array_position(F.array(*[F.lit(v) for v in VERDICT_ORDER]), F.col("verdict"))
    rows = judged.filter(F.col("standard_slug").isNotNull() & F.col("track_id").isNotNull()).select(
        "standard_slug",
        "track_id",
        "artist_id",
        "title_key",
        "standard_title_key",
        "is_live",
        "is_remaster",
        "album_name",
        "release_date",
        "composed_year",
        "duration_ms",
        "artist_name",
        verdict_rank.alias("verdict_rank"),
    )
    title_equal = F.coalesce(F.col("title_key") == F.col("standard_title_key"), F.lit(False))
    contains = F.coalesce(F.col("title_key").contains(F.col("standard_title_key")), F.lit(False))
    artist = rows.groupBy("artist_id").agg(
        F.countDistinct("standard_slug").alias("a_std"),
        F.avg(title_equal.cast("double")).alias("a_title_rate"),
        F.count(F.lit(1)).alias("a_rows"),
    )
    known = artist_attributes.select("artist_id").distinct().withColumn("a_known", F.lit(1.0))
    track = rows.groupBy("track_id").agg(F.countDistinct("standard_slug").alias("t_slugs"))
    per_pair = rows.groupBy("standard_slug", "track_id").agg(F.min_by(F.struct(*rows.columns), "verdict_rank").alias("r"))
    p = per_pair.select("r.*")
    year = F.year("release_date")
    return (
        p.join(artist, "artist_id", "left")
        .join(known, "artist_id", "left")
        .join(track, "track_id", "left")
        .select(
            "standard_slug",
            "track_id",
            (F.col("title_key").isNull() | F.col("artist_id").isNull()).cast("double").alias("f_missing"),
            title_equal.cast("double").alias("f_title_equal"),
            contains.cast("double").alias("f_title_contains"),
            F.coalesce(F.length("title_key") - F.length("standard_title_key"), F.lit(0)).cast("double").alias("f_title_extra"),
            F.coalesce(year < F.col("composed_year"), F.lit(False)).cast("double").alias("f_predates"),
            F.col("is_live").cast("double").alias("f_live"),
            F.col("is_remaster").cast("double").alias("f_remaster"),
            F.coalesce(F.lower("album_name").rlike(COMPILATION_PATTERN), F.lit(False)).cast("double").alias("f_compilation"),
            F.col("release_date").isNotNull().cast("double").alias("f_dated"),
            F.coalesce(year - F.col("composed_year"), F.lit(-1)).cast("double").alias("f_years_after"),
            F.coalesce(F.col("duration_ms") / 60000.0, F.lit(-1.0)).alias("f_duration_min"),
            F.coalesce(F.col("a_std"), F.lit(0)).cast("double").alias("f_artist_standards"),
            F.coalesce(F.col("a_title_rate"), F.lit(0.0)).alias("f_artist_title_rate"),
            F.coalesce(F.col("a_rows"), F.lit(0)).cast("double").alias("f_artist_rows"),
            F.coalesce(F.col("a_known"), F.lit(0.0)).alias("f_artist_known"),
            F.coalesce(F.col("t_slugs"), F.lit(0)).cast("double").alias("f_track_slugs"),
            F.coalesce(year, F.lit(0)).cast("double").alias("f_release_year"),
            F.log1p(F.coalesce(F.col("a_std"), F.lit(0))).alias("f_artist_log_standards"),
            F.coalesce(F.lower("artist_name").startswith("dj "), F.lit(False)).cast("double").alias("f_artist_dj"),
            F.coalesce(
                (F.col("artist_name") == F.upper("artist_name")) & (F.col("artist_name") != F.lower("artist_name")), F.lit(False)
            ).cast("double").alias("f_artist_upper"),
        )
    )


def _pipeline(reg: float) -> Pipeline:
    """Standardised features into an L2-regularised logistic regression: with a
    few hundred labels per thousand candidates it generalises better than
    tree ensembles, and its probability is the score."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features")
    model = LogisticRegression(labelCol="y", featuresCol="features", regParam=reg, elasticNetParam=0.0)
    return Pipeline(stages=[assembler, scaler, model])


def train_matcher(features: DataFrame, match_labels: DataFrame, reg: float = 0.05) -> tuple[PipelineModel, DataFrame]:
    """Fit the matcher on labelled pairs outside the held-out set.

    Returns the model and the labelled feature rows (with a held_out flag).
    """
    labels = majority_labels(match_labels).withColumnRenamed("spotify_track_id", "track_id")
    labelled = features.join(labels, ["standard_slug", "track_id"]).withColumn(
        "held_out", is_held_out(F.col("standard_slug"), F.col("track_id"))
    ).withColumn("y", F.col("label").cast("double"))
    model = _pipeline(reg).fit(labelled.filter(~F.col("held_out")))
    return model, labelled


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add score, the predicted probability that the candidate is a real recording."""
    return model.transform(features).withColumn("score", F.get(vector_to_array("probability"), 1))


def held_out_predictions(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """Held-out labelled pairs with their label and predicted score."""
    scored = score(model, labelled.filter("held_out"))
    return scored.select(
        "standard_slug", F.col("track_id").alias("spotify_track_id"), "label", F.col("score").cast("double").alias("score")
    )


def score_candidates(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Score and match flag for every distinct candidate pair."""
    return score(model, features).select(
        "standard_slug",
        F.col("track_id").alias("spotify_track_id"),
        F.col("score").cast("double").alias("score"),
        (F.col("score") >= 0.5).alias("is_match"),
    )


def sample_for_labeling(judged: DataFrame, match_labels: DataFrame, n: int = 200, seed: int = 0) -> DataFrame:
    """Per verdict, min(n, population) unlabelled candidate pairs drawn at random.

    A pair takes its first verdict in pipeline order. Each pair gets a
    pseudo-random key from a hash of (seed, slug, track); the n smallest keys
    of each verdict are a uniform sample without replacement, and the same
    seed gives the same sample. The per-verdict limit is planned as a
    window group limit, so every task keeps only its own n best rows before
    the shuffle.
    """
    verdict_rank = F.array_position(F.array(*[F.lit(v) for v in VERDICT_ORDER]), F.col("verdict"))
    pairs = (
        judged.filter(F.col("standard_slug").isNotNull() & F.col("track_id").isNotNull())
        .groupBy("standard_slug", "track_id")
        .agg(F.min(verdict_rank).alias("vr"))
    )
    labelled = match_labels.select("standard_slug", F.col("spotify_track_id").alias("track_id")).distinct()
    population = pairs.join(labelled, ["standard_slug", "track_id"], "left_anti")
    keyed = population.withColumn(
        "k", F.xxhash64(F.lit(seed), F.col("standard_slug"), F.col("track_id"))
    )
    w = Window.partitionBy("vr").orderBy("k", "standard_slug", "track_id")
    picked = keyed.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= n)
    return picked.select(
        F.element_at(F.array(*[F.lit(v) for v in VERDICT_ORDER]), F.col("vr").cast("int")).alias("verdict"),
        "standard_slug",
        "track_id",
    )
