"""Which areas burn next month, learned from how earlier months followed on those before them."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfire.functions.cells import grid_disk
from hexfire.session import stored

AREA = "h3_7_id"
COUNT = ["log_before"]
HISTORY = [*COUNT, "log_recent", "log_last", "log_faded", "months_burned", "log_around", "log_last_around"]


def area_histories(monthly: DataFrame, targets: list[dt.date]) -> DataFrame:
    """What is known at the start of each target month of every area that burned before, and if it then burned.

    ``monthly`` has the area, ``month`` and ``fires``.  Counts are of all earlier months, of the last three, of
    the last one, and with half the weight for each month further back; the last two features add the areas
    next to it.
    """
    ago, keys = F.months_between("target", "month"), [AREA, "target"]
    dealt = monthly.withColumn("target", F.explode(F.array(*map(F.lit, targets)).cast("array<date>"))).where("month < target")
    known = dealt.groupBy(keys).agg(
        F.sum("fires").alias("fires_before"),
        F.sum(F.when(ago <= 3, F.col("fires")).otherwise(0)).alias("recent"),
        F.sum(F.when(ago <= 1, F.col("fires")).otherwise(0)).alias("last"),
        F.sum(F.col("fires") * F.pow(F.lit(0.5), ago)).alias("faded"),
        F.count(F.lit(1)).cast("double").alias("months_burned"),
    )
    spread = known.select(F.explode(grid_disk(AREA, 1)).alias(AREA), "target", "fires_before", "last")
    around = spread.groupBy(keys).agg(F.sum("fires_before").alias("around"), F.sum("last").alias("last_around"))
    burned = monthly.select(AREA, F.col("month").alias("target"), F.lit(1).alias("burned"))
    logs = {f"log_{c}": F.log1p(c) for c in ("recent", "last", "faded", "around", "last_around")}
    return known.join(around, keys).join(burned, keys, "left").fillna(0, ["burned"]).withColumns({**logs, "log_before": F.log1p("fires_before")})


def _fit(examples: DataFrame, features: list[str]) -> PipelineModel:
    regression = LogisticRegression(labelCol="burned", regParam=0.001, maxIter=25)
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), regression]).fit(examples)


def fit_risk(monthly: DataFrame, target: dt.date) -> PipelineModel | None:
    """A logistic regression of burning on an area's history, from the months before ``target``.

    The last of these months judges two models of the others: one with the whole history, and one that ranks
    areas by their number of fires.  The better kind is then fitted to all months.  None if there is no month
    in which some known areas burned and others did not.
    """
    earlier = monthly.where(F.col("month") < F.lit(target))
    months = [r.month for r in earlier.select("month").distinct().orderBy("month").collect()]
    if len(months) < 2:
        return None
    examples = stored(area_histories(earlier, months[1:]), "area-histories")
    shares = examples.groupBy("target").agg(F.avg("burned").alias("share")).where("share > 0 AND share < 1")
    mixed = [r.target for r in shares.orderBy("target").collect()]
    if not mixed:
        return None
    past, last = (examples.where(F.col("target").isin(part)) for part in (mixed[:-1], mixed[-1:]))
    features = COUNT
    if len(mixed) > 1:
        judge = BinaryClassificationEvaluator(labelCol="burned", numBins=0)
        by_count, by_history = (judge.evaluate(_fit(past, f).transform(last)) for f in (COUNT, HISTORY))
        features = HISTORY if by_history > by_count else COUNT
    return _fit(past.union(last), features)


def forecast(monthly: DataFrame, target: dt.date, model: PipelineModel | None) -> DataFrame:
    """Each known area with ``fires_before``, whether it ``burned`` in month ``target``, and its ``fire_risk``.

    Without a model the risk only rises with the number of fires.
    """
    known = area_histories(monthly, [target])
    if model is None:
        risk = F.col("fires_before") / (F.col("fires_before") + 1)
    else:
        known, risk = model.transform(known), vector_to_array("probability")[1]
    return known.select(AREA, "fires_before", F.col("burned").cast("int").alias("burned"), risk.alias("fire_risk"))
