"""Pre-match winner model: the chance that team1 beats team2.

A logistic regression (Spark ML, trained on the cluster) over facts known
before play: which teams meet, who won the toss, the ground and the season.
Team and venue ids are one-hot encoded, so the model learns a strength per
team on each side of the fixture, a ground effect and a toss effect.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.plans.star import Warehouse
from crease.session import ensure_checkpoint_dir, scratch_dir


def labelled_matches(w: Warehouse) -> DataFrame:
    """Decided matches between two different known sides, with the features.

    ``label`` is 1.0 when team1 won.  Features use only what is known before
    play.
    """
    m = w.dim_match.where(F.col("team1_id").isNotNull() & F.col("team2_id").isNotNull()
                          & (F.col("team1_id") != F.col("team2_id"))
                          & ((F.col("winner_id") == F.col("team1_id"))
                             | (F.col("winner_id") == F.col("team2_id"))))
    return m.select(
        "match_id", "season",
        F.col("team1_id").cast("string").alias("team1"),
        F.col("team2_id").cast("string").alias("team2"),
        F.coalesce(F.col("venue_id").cast("string"), F.lit("none")).alias("venue"),
        F.coalesce((F.col("toss_winner_id") == F.col("team1_id")).cast("double"), F.lit(0.5))
        .alias("toss_team1"),
        (F.col("winner_id") == F.col("team1_id")).cast("double").alias("label"))


def winner_pipeline(reg_param: float = 0.05) -> Pipeline:
    """Index and one-hot encode teams and venue, then a regularised logistic regression."""
    cats = ["team1", "team2", "venue"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats],
                            outputCols=[f"{c}_vec" for c in cats], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + ["toss_team1"],
                                outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def winner_model(w: Warehouse, train_from: int = 2008, train_until: int = 2021, score_from: int = 2022,
                 score_until: int = 2024, reg_param: float = 0.05) -> DataFrame:
    """Train on ``train_from``..``train_until``; score ``score_from``..``score_until``.

    Returns ``match_id`` and ``p_team1``, the predicted chance that team1 wins.
    """
    ensure_checkpoint_dir(w.dim_match.sparkSession)
    # Every step of the training reads the matches anew, so they are built once.
    rows = labelled_matches(w).checkpoint()
    train = rows.where(F.col("season").between(train_from, train_until))
    score = rows.where(F.col("season").between(score_from, score_until))
    # A model just trained keeps its session, which tasks cannot receive; one that is stored and read does not.
    stored = scratch_dir(rows.sparkSession, "winner-model")
    winner_pipeline(reg_param).fit(train).save(stored)
    return (PipelineModel.load(stored).transform(score)
            .select("match_id", vector_to_array("probability")[1].alias("p_team1")))
