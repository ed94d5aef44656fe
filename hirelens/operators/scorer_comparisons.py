"""Fair comparisons of the scorer: releases on the same pairs, and candidates who stood at the same stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.replies import top_score
from hirelens.operators.replies import classified
from hirelens.operators.score_reviews import PAIR, finite
from hirelens.operators.scores import auc_by_group
from hirelens.session import checkpoint_root


def separation(scores: DataFrame, group: list[str]) -> DataFrame:
    """Per group: how many scores there are, their means, and the AUC of ``hired`` against the rest.

    ``scores`` has ``top_score``, a ``hired`` flag and the columns of ``group``, none of
    them null.  Equal scores are counted first, in a checkpoint; all else follows from these counts.
    """
    checkpoint_root(scores.sparkSession)
    counts = scores.groupBy(*group, "top_score").agg(
        F.count_if("hired").alias("_pos"), F.count_if(~F.col("hired")).alias("_neg")).checkpoint()
    mean = lambda n: F.try_divide(F.sum(F.col("top_score") * n), F.sum(n))
    means = counts.groupBy(*group).agg(
        mean(F.col("_pos")).alias("mean_hired"), mean(F.col("_neg")).alias("mean_other"),
        mean(F.col("_pos") + F.col("_neg")).alias("mean_score"))
    return auc_by_group(counts, group).join(means, group).select(
        *group, (F.col("n_pos") + F.col("n_neg")).alias("n_pairs"), F.col("n_pos").alias("n_hired"),
        "mean_hired", "mean_other", "mean_score", "auc")


def usable_replies(replies: DataFrame) -> DataFrame:
    """The ok replies, with their top score."""
    return classified(replies).where("outcome = 'ok'").select(
        *PAIR, "reply_id", "requested_at", "model_version", top_score(F.col("results")).alias("top_score"))


def compare_scorer_versions(replies: DataFrame, best: DataFrame) -> DataFrame:
    """Every two versions of the scorer, judged on the pairs that both have scored.

    A version's score of a pair is that of its latest ok reply.  Couples of versions
    are formed inside each pair, whose list is as short as the number of releases.
    """
    latest = usable_replies(replies).groupBy(*PAIR, "model_version").agg(
        F.max_by("top_score", F.struct("requested_at", "reply_id")).alias("score")).where(finite(F.col("score")))
    per_pair = latest.groupBy(*PAIR).agg(F.collect_list(F.struct("model_version", "score")).alias("a")).where(F.size("a") > 1)
    hired = F.coalesce(F.col("submission_type") == "hired", F.lit(False)).alias("hired")
    couples = (per_pair.join(best.select(*PAIR, hired), PAIR)
               .select("hired", F.explode("a").alias("a"), F.col("a").alias("b"))
               .select("hired", "a", F.explode("b").alias("b")).where("a.model_version < b.model_version"))
    scores = couples.select(
        F.col("a.model_version").alias("version_a"), F.col("b.model_version").alias("version_b"), "hired",
        F.posexplode(F.array("a.score", "b.score")).alias("side", "top_score"))
    couple = ["version_a", "version_b"]
    of = lambda side, column: F.max(F.when(F.col("side") == side, F.col(column)))
    return separation(scores, [*couple, "side"]).groupBy(*couple).agg(
        of(0, "n_pairs").alias("n_pairs"), of(0, "n_hired").alias("n_hired"),
        of(0, "mean_score").alias("mean_a"), of(1, "mean_score").alias("mean_b"),
        of(0, "auc").alias("auc_a"), of(1, "auc").alias("auc_b"))


def later_hires_by_stage(replies: DataFrame, submissions: DataFrame) -> DataFrame:
    """How well scores foretell hires still to come, among pairs at the same stage when scored.

    A pair counts once, at its first usable score; pairs known to be hired by then
    are left out.  The stage is the latest status known at that time, ``no_event`` if there was none.
    """
    first = usable_replies(replies).where(finite(F.col("top_score"))).groupBy(*PAIR).agg(
        F.min_by(F.struct("requested_at", "top_score"), F.struct("requested_at", "reply_id")).alias("scored"))
    events = submissions.where("submitted_at is not null").select(*PAIR, "submission_id", "submission_type", "submitted_at")
    known = F.col("submitted_at") <= F.col("scored.requested_at")
    is_hire = F.coalesce(F.col("submission_type") == "hired", F.lit(False))
    pairs = events.join(first, PAIR).groupBy(*PAIR).agg(
        F.first("scored.top_score").alias("top_score"),
        F.bool_or(is_hire & known).alias("hired_before"), F.bool_or(is_hire & ~known).alias("hired"),
        F.max_by(F.when(known, F.struct("submission_type")),
                 F.when(known, F.struct("submitted_at", "submission_id"))).alias("last")).where("not hired_before")
    stage = F.when(F.col("last").isNull(), "no_event").otherwise(F.col("last.submission_type"))
    # Joins lose null, so it is a flag until the end.
    staged = pairs.select(stage.isNull().alias("unnamed"), F.coalesce(stage, F.lit("")).alias("stage"), "hired", "top_score")
    return separation(staged, ["unnamed", "stage"]).select(
        F.when(~F.col("unnamed"), F.col("stage")).alias("stage"), "n_pairs", "n_hired", "mean_hired", "mean_other", "auc")
