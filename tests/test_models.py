"""Learned models: trained on training rows only, scored on held-out rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinelake.plans import models
from cinelake.plans.films import clean_details
from cinelake.sources.lake import Lake


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _key(r):
    return (r.film_id, r.category, r.title)


def test_rating_regression_beats_mean(spark, lake):
    pred = models.vote_average_regression(spark, lake)
    clean = clean_details(Lake(spark, lake).film_details).where(F.col("nota").isNotNull())
    mean = clean.where(F.col("id_filme") % 5 != 0).agg(F.avg("nota")).first()[0]
    test = clean.where(F.col("id_filme") % 5 == 0).select("id_filme", "nome_filme", "nota")
    joined = test.join(pred, ["id_filme", "nome_filme"], "left")
    row = joined.agg(
        F.count("*"), F.count("predicted"),
        F.sqrt(F.avg((F.col("predicted") - F.col("nota")) ** 2)),
        F.sqrt(F.avg((F.lit(mean) - F.col("nota")) ** 2)),
    ).first()
    assert row[0] == row[1] == pred.count()
    assert row[2] <= 0.93 * row[3]


def test_genre_from_overview_accuracy(spark, lake):
    pred = models.primary_genre_from_overview(spark, lake)
    clean = clean_details(Lake(spark, lake).film_details)
    labels = clean.where((F.length("sinopse") > 0) & (F.size("genres") > 0)).select(
        "id_filme", "nome_filme", F.get("genres", 0)["name"].alias("label"))
    joined = pred.join(labels, ["id_filme", "nome_filme"])
    assert pred.where(F.col("id_filme") % 5 != 0).count() == 0
    acc = joined.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    assert acc >= 0.8


def test_award_scores_rank_winners_higher(spark, lake):
    scored = models.award_win_model(spark, lake)
    src = Lake(spark, lake)
    labelled = models.labelled_nominations(src.award_nominations, src.film_details)
    assert scored.count() == labelled.where(F.col("film_id") % 5 == 0).count()
    rows = scored.select("film_id", "category", "title", "score").collect()
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    pairs = labelled.where(F.col("film_id") % 5 == 0).select("film_id", "category", "title", "label").collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(_key(r), []).append(r.score)
    matched = [(by_key[_key(p)][0], int(p.label)) for p in pairs]
    assert _auc(matched) >= 0.57
