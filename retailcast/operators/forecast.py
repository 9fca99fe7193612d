"""Per-segment boosted-tree sales models.

Features for every segment are built in one plan: one-hot store format,
house brand and cluster (a level unseen in training encodes as all
zeros), the season as an ordinal, z-scores of the price residual,
loyalty counts, year, units, day index and both ratios (training mean
and population deviation of the segment), the store as a categorical
feature and the six cyclic calendar encodings.

Each segment then gets its own model.  By default that is an MLlib
``GBTRegressor``; the fits are independent distributed jobs submitted from
a small thread pool.  With a patience, the trees of all segments are grown
side by side (see ``boosting``).  Either way one failing fit is recorded
and the others go on, and only segment keys and fitted models reach the
driver.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from retailcast.functions.calendar import season_code
from retailcast.operators import boosting
from retailcast.operators.grain import CYCLIC
from retailcast.session import ensure_checkpoint_dir

ONE_HOT = ("store_type", "brand_house", "cluster")
STANDARDISED = (
    "residuos_precio", "loyalty_count", "non_loyalty_count", "year", "quantity",
    "days_since_start", "avg_price_ratio", "avg_profit_ratio",
)
LABEL = "total_sales"
VALIDATION_SHARE = 0.2
NUMERIC = ("season_code", *[f"z_{c}" for c in STANDARDISED], *CYCLIC)
MODEL_INPUT_COLUMNS: tuple[str, ...] = (*ONE_HOT, "store_id", *NUMERIC)


@dataclass(frozen=True)
class BoostingParams:
    """Boosting budget of each segment model."""

    max_iter: int = 200
    max_depth: int = 6
    step_size: float = 0.05
    min_instances_per_node: int = 15
    seed: int = 42
    # Boosting stops at the first round that improves the validation error
    # by less than this fraction; near zero, so it runs while it helps.
    validation_tol: float = 1e-6
    # With a patience, boosting instead stops after that many rounds in a row without a better validation error.
    patience: int | None = None
    min_bins: int = 32


NO_LEVEL = "(none)"


@dataclass
class SegmentModels:
    """Fitted model per segment key, and the error of each failed fit."""

    seg: tuple[str, ...]
    models: dict[tuple, PipelineModel | boosting.Trees] = field(default_factory=dict)
    failures: dict[tuple, str] = field(default_factory=dict)

    @property
    def side_by_side(self) -> bool:
        """Whether one pass over the rows scores all segments."""
        return any(isinstance(m, boosting.Trees) for m in self.models.values())


def _z(col: str) -> F.Column:
    sd = F.col(f"_sd_{col}")
    return (F.col(col).cast("double") - F.col(f"_mu_{col}")) / F.when((sd.isNull()) | (sd == 0), F.lit(1.0)).otherwise(sd)


def standardisation_stats(train: DataFrame, seg: tuple[str, ...]) -> DataFrame:
    """Training mean and population deviation of each standardised input per segment."""
    return train.groupBy(*seg).agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_mu_{c}") for c in STANDARDISED],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"_sd_{c}") for c in STANDARDISED],
    )


def model_inputs(rows: DataFrame, stats: DataFrame, seg: tuple[str, ...], training: bool) -> DataFrame:
    """Standardised model inputs of training or scoring rows.

    Scoring rows with a missing standardised input get the training mean
    (0 after standardising), since trees cannot route missing values.
    """
    # A missing level is a level of its own; only unseen ones are all zeros.
    out = rows.join(stats, list(seg)).fillna(NO_LEVEL, subset=list(ONE_HOT))
    z = {f"z_{c}": _z(c) for c in STANDARDISED}
    out = out.withColumns(z).withColumn("season_code", season_code(F.col("estacion")))
    if not training:
        out = out.fillna(0.0, subset=list(z)).fillna(-1.0, subset=["season_code"])
    return out.drop(*[f"_mu_{c}" for c in STANDARDISED], *[f"_sd_{c}" for c in STANDARDISED])


def complete_training_rows(train: DataFrame, key_cols: list[str]) -> DataFrame:
    """Training rows with no null or NaN input or label, and a stable validation flag.

    The flag hashes the row's key, so it does not depend on partitioning.
    """
    needed = [LABEL, *[f"z_{c}" for c in STANDARDISED], "season_code", *CYCLIC]
    cond = F.lit(True)
    for c in needed:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    buckets = int(round(1 / VALIDATION_SHARE))
    flag = F.pmod(F.xxhash64(*[F.col(c).cast("string") for c in key_cols]), F.lit(buckets)) == 0
    return train.where(cond).withColumn("_is_valid", flag)


def stopping_round(errors: list[float], patience: int) -> int | None:
    """The round, from 1, that ends ``patience`` rounds in a row without a better error than before; None if there is none."""
    best, at = float("inf"), 0
    for number, error in enumerate(errors, 1):
        if error < best:
            best, at = error, number
        elif number - at >= patience:
            return number
    return None


def _pipeline(params: BoostingParams, segment: Row) -> Pipeline | boosting.Encoding:
    """What turns the rows of ``segment`` into inputs of its trees; for MLlib the unfitted trees as well."""
    if params.patience:
        return boosting.encoding(segment, ONE_HOT, "store_id", NUMERIC)
    levels = [*ONE_HOT, "store_id"]
    indexer = StringIndexer(  # one pass over the rows for all columns
        inputCols=levels, outputCols=[f"_ix_{c}" for c in levels], handleInvalid="keep", stringOrderType="alphabetAsc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"_ix_{c}" for c in ONE_HOT], outputCols=[f"_oh_{c}" for c in ONE_HOT],
        dropLast=True,  # the last code stands for unseen levels
    )
    assembler = VectorAssembler(
        inputCols=[*[f"_oh_{c}" for c in ONE_HOT], "season_code", *[f"z_{c}" for c in STANDARDISED],
                   "_ix_store_id", *CYCLIC],
        outputCol="features",
        handleInvalid="keep",
    )
    gbt = GBTRegressor(
        featuresCol="features", labelCol=LABEL, predictionCol="prediction",
        maxIter=params.max_iter, maxDepth=params.max_depth, stepSize=params.step_size,
        minInstancesPerNode=params.min_instances_per_node, seed=params.seed,
        validationIndicatorCol="_is_valid", validationTol=params.validation_tol,
        maxBins=max(params.min_bins, segment.n_levels + 2),
    )
    return Pipeline(stages=[indexer, encoder, assembler, gbt])


def _seg_filter(seg: tuple[str, ...], key: tuple) -> F.Column:
    cond = F.lit(True)
    for c, v in zip(seg, key):
        cond = cond & (F.col(c) == F.lit(v))
    return cond


def _fit_side_by_side(train: DataFrame, seg: tuple[str, ...], params: BoostingParams) -> SegmentModels:
    result, encodings, judged, n_rows = SegmentModels(seg), {}, {}, 0
    for segment in boosting.describe(train, seg, ONE_HOT, "store_id", NUMERIC, LABEL, params.min_bins):
        key = tuple(segment[c] for c in seg)
        try:
            if not segment.fit_rows:
                raise ValueError("no training rows outside the validation share")
            encodings[key] = _pipeline(params, segment)
            judged[key] = segment.n_rows > segment.fit_rows
            n_rows += segment.n_rows
        except Exception as exc:  # a failing segment must not stop the others
            result.failures[key] = f"{type(exc).__name__}: {exc}"
    result.models = boosting.boost(
        train, seg, LABEL, encodings, judged, n_rows, params.max_iter, params.max_depth, params.step_size, params.min_instances_per_node,
        partial(stopping_round, patience=params.patience))
    return result


def fit_segment_models(
    train: DataFrame,
    seg: tuple[str, ...],
    params: BoostingParams = BoostingParams(),
    parallelism: int = 16,
) -> SegmentModels:
    """One boosted-tree pipeline per segment of ``train`` (complete training rows).

    ``train`` should be materialised (written or checkpointed): every fit
    re-reads its own segment from it.
    """
    if params.patience:
        return _fit_side_by_side(train, seg, params)
    ensure_checkpoint_dir(train.sparkSession)  # boosting cuts its lineage there
    sizes = train.groupBy(*seg).agg(F.count_distinct("store_id").alias("n_levels"), F.count_if(~F.col("_is_valid")).alias("fit_rows")).collect()
    result = SegmentModels(seg=seg)
    lock = threading.Lock()

    def fit(segment: Row) -> None:
        key = tuple(segment[c] for c in seg)
        part = train.where(_seg_filter(seg, key))
        try:
            if not segment.fit_rows:
                raise ValueError("no training rows outside the validation share")
            model = _pipeline(params, segment).fit(part)
            with lock:
                result.models[key] = model
        except Exception as exc:  # a failing segment must not stop the others
            with lock:
                result.failures[key] = f"{type(exc).__name__}: {exc}"

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(fit, sizes))
    return result


def predict_segments(models: SegmentModels, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Score each row with its segment's model; rows of unmodelled segments are dropped."""
    if models.side_by_side:
        return boosting.predict(models.models, rows, models.seg).select(*keep, "prediction")
    parts = []
    for key, model in models.models.items():
        scored = model.transform(rows.where(_seg_filter(models.seg, key)))
        parts.append(scored.select(*keep, F.col("prediction").cast("double").alias("prediction")))
    if not parts:
        return rows.select(*keep, F.lit(None).cast("double").alias("prediction")).limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
