"""Predictions on top of the reports.

* :func:`escalation_risk` scores, from what is known at the end of a ticket's
  first day, how likely a ticket created for first-level support and still
  there is to be escalated out of it later. It is a logistic regression trained with Spark ML on
  the earlier tickets and scored on all of them; the later ones are held out.
* :func:`turnaround_forecast` forecasts the working-hour turnaround of open
  tickets as the median turnaround of similar closed tickets (same SLA, priority,
  kind and intake channel, falling back to coarser groups when a group is empty).

Features, medians and scores are computed on executors; only the split
instant (one quantile) and the fitted coefficients reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics import config as codes
from deskmetrics.config import DEFAULT, DeskConfig
from deskmetrics.operators.journal import intake_channels
from deskmetrics.operators.scope import recent_rows, ticket_kind
from deskmetrics.plans import reports
from deskmetrics.sources.tables import DeskTables

CATEGORICAL = ["kind", "channel", "priority_s", "sla_s", "first_role"]
NUMERIC = [
    "created_hour", "created_weekday", "n_first_day", "n_accepts", "n_emails", "n_edits",
    "n_forwards", "n_users", "accepted_first_day",
]


def first_day_features(tables: DeskTables, config: DeskConfig = DEFAULT) -> DataFrame:
    """Per ticket created for first level and still there 24 hours later: features known at that
    point, and the label (escalated afterwards).

    Label: ``is_escalated`` of the first-level report. Features: kind, intake
    channel, priority, SLA, the first relevant role, hour and weekday of
    creation, and counts of journal actions (forwards within first level
    included) and acting users in the first day.
    """
    flags = reports.first_level_flags_by_ticket(tables, config).where(F.col("is_created_for_fls") == 1)
    # Only tickets still in first level a day after creation are scored: an escalation on the
    # first day is already known then, and would leak into the first-day features.
    flags = flags.where(
        F.col("escalated_at").isNull() | (F.col("escalated_at") >= F.col("created_at") + F.expr("INTERVAL 1 DAY"))
    )
    t = tables.tickets.select(
        "id", "object_id", "priority", "sla_id", ticket_kind().alias("kind"), F.col("created_at").alias("_c")
    )
    day = (
        tables.journal.dropDuplicates(["id"])
        .select("object_id", "created_at", "action", "creator")
        .join(t.select("object_id", "_c"), "object_id")
        .where((F.col("created_at") >= F.col("_c")) & (F.col("created_at") < F.col("_c") + F.expr("INTERVAL 1 DAY")))
    )
    action = F.col("action")
    per = day.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("n_first_day"),
        F.count(F.when(action == codes.ACCEPT, 1)).alias("n_accepts"),
        F.count(F.when(action == codes.EMAIL, 1)).alias("n_emails"),
        F.count(F.when(action == codes.EDIT, 1)).alias("n_edits"),
        F.count(F.when(action.isin(*codes.FORWARD_ACTIONS), 1)).alias("n_forwards"),
        F.count_distinct("creator").alias("n_users"),
        F.min(F.when(action.isin(*codes.CHANNELS), F.struct("created_at", "action")))["action"].alias("_ch"),
    )
    channel = F.coalesce(
        F.element_at(F.create_map(*[x for a, n in codes.CHANNELS.items() for x in (F.lit(a), F.lit(n))]), F.col("_ch")),
        F.lit("unknown"),
    )
    feats = (
        flags.select("object_id", "created_at", "first_role", F.col("is_escalated").cast("double").alias("label"))
        .join(t.drop("_c"), "object_id")
        .join(per, "object_id", "left")
    )
    counts = ["n_first_day", "n_accepts", "n_emails", "n_edits", "n_forwards", "n_users"]
    return feats.select(
        "id",
        "created_at",
        "label",
        F.coalesce("kind", F.lit("other")).alias("kind"),
        channel.alias("channel"),
        F.coalesce(F.col("priority").cast("string"), F.lit("none")).alias("priority_s"),
        F.coalesce("sla_id", F.lit("none")).alias("sla_s"),
        F.coalesce("first_role", F.lit("none")).alias("first_role"),
        F.hour("created_at").cast("double").alias("created_hour"),
        F.weekday("created_at").cast("double").alias("created_weekday"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in counts],
        (F.coalesce(F.col("n_accepts"), F.lit(0)) > 0).cast("double").alias("accepted_first_day"),
    )


def _pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_i" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def escalation_risk(feats: DataFrame, holdout_share: float = 0.2) -> DataFrame:
    """``(id, created_at, split, label, risk)`` for every row of :func:`first_day_features`.

    Tickets created before the ``1 - holdout_share`` quantile of creation times
    train the model (``split = 'train'``); later ones are held out (``'test'``).
    Training reads ``feats`` several times, so pass a stored table (as the
    job does) rather than the lazy feature plan.
    """
    cut = feats.select(F.percentile_approx("created_at", 1.0 - holdout_share, 10000)).first()[0]
    split = F.when(F.col("created_at") < F.lit(cut), F.lit("train")).otherwise(F.lit("test"))
    feats = feats.withColumn("split", split)
    fitted = _pipeline().fit(feats.where(F.col("split") == "train"))
    scored = fitted.transform(feats)
    return scored.select("id", "created_at", "split", "label", vector_to_array("probability")[1].alias("risk"))


def held_out_auc(scores: DataFrame) -> float | None:
    """Area under the ROC curve of the held-out scores; None when one class is missing.

    Spark ML's evaluator sorts the scores distributedly; ``numBins=0`` keeps
    every distinct score (no down-sampling), so the area is exact.
    """
    test = scores.where(F.col("split") == "test")
    classes = test.agg(F.count_distinct("label")).first()[0]
    if classes < 2:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    return evaluator.evaluate(test)


def turnaround_forecast(tables: DeskTables, config: DeskConfig = DEFAULT, accuracy: int = 10000) -> DataFrame:
    """Forecast working-hour turnaround of open recent tickets with an SLA.

    The forecast is the median ``net_hours`` of closed tickets with the same SLA, priority, kind
    and intake channel; if there are none, without the channel; then without the kind; then of
    the same SLA; then of all closed tickets. ``basis`` names the level used and ``n_similar``
    its size. All levels come from one pass over the closed tickets. Levels are matched once per
    combination of features, of which there are few, not per ticket.
    """
    features = ["sla_id", "priority", "kind", "channel"]
    levels = ["all", "sla", "sla_priority", "sla_priority_kind", "sla_priority_kind_channel"]
    channels = intake_channels(tables.journal)
    described = tables.tickets.withColumn("kind", ticket_kind()).join(channels, "object_id", "left")
    closed = described.select("id", *features).join(reports.ticket_turnaround(tables, config).select("id", F.col("net_hours").cast("double").alias("h")), "id")
    median = F.percentile_approx("h", 0.5, accuracy)
    # The grouping number has a bit for each feature that a level leaves out: 15, 7, 3, 1 and 0.
    depth = F.lit(len(features)) - F.bit_count(F.grouping_id())
    similar = closed.rollup(*features).agg(depth.alias("depth"), median.alias("hours"), F.count("h").alias("n")).where("n > 0")

    waiting = recent_rows(described, "created_at", config).where(F.col("closed_at").isNull() & F.col("sla_id").isNotNull()).select("id", *features)
    kinds = waiting.select(*features).distinct()
    # An unknown feature is like no other, so its level and the finer ones are not asked for.
    unknown = [F.when(F.col(c).isNull(), i) for i, c in enumerate(features)]
    asked = kinds.select(*features, F.explode(F.sequence(F.lit(0), F.coalesce(*unknown, F.lit(len(features))))).alias("asked"))
    # Features beyond the level are blanked on both sides, so that the join has plain keys.
    blanked = asked.select("asked", *[F.col(c).alias(f"of_{c}") for c in features], *[F.when(F.col("asked") > i, F.col(c)).alias(c) for i, c in enumerate(features)])
    match = F.col("a.asked") == F.col("s.depth")
    for c in features:
        match = match & F.col(f"a.{c}").eqNullSafe(F.col(f"s.{c}"))
    finest = blanked.alias("a").join(similar.alias("s"), match).groupBy(*[f"of_{c}" for c in features]).agg(F.max(F.struct("depth", "hours", "n")).alias("best"))
    found = F.lit(True)
    for c in features:
        found = found & F.col(c).eqNullSafe(F.col(f"of_{c}"))
    basis = F.element_at(F.array(*[F.lit(name) for name in levels]), F.col("best.depth") + 1)
    return waiting.join(finest, found, "left").select(
        "id", "sla_id", "priority", "kind", "channel", F.col("best.hours").alias("forecast_hours"), basis.alias("basis"), F.col("best.n").alias("n_similar")
    )
