"""Chart data and large-portfolio statistics: histogram, trend, approximate
quantiles, distinct counts and heavy hitters, monthly snapshots.

Most of these reduce assessments per supplier id first (a map-side partial
aggregate), then attach supplier names to the reduced rows: the inner join
with suppliers drops unknown ids exactly as the enriched join would, but on
far fewer rows and without shuffling the raw assessments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyscore.config import CATEGORY_WEIGHTS
from supplyscore.functions.coerce import parse_timestamp
from supplyscore.functions.text import strip_unicode
from supplyscore.functions.scores import clean_nan, risk_band
from supplyscore.operators import scoring as ops
from supplyscore.operators.joins import enriched_assessments, indicator_lookup
from supplyscore.operators.ordering import running_totals
from supplyscore.session import pin
from supplyscore.sources.store import Store

HISTOGRAM_BINS = 20
BIN_WIDTH = 5.0


def catalogued_facts(store: Store) -> DataFrame:
    """Assessments with a known indicator, with its code and category.

    The catalogue side is broadcast after a size check, so the assessments
    stay where they are.
    """
    facts = store.assessments.select(
        "id", "supplier_id", "indicator_id", clean_nan("score").alias("score"), "assessed_date"
    )
    return facts.join(indicator_lookup(store.indicators), "indicator_id")


def supplier_names(store: Store) -> DataFrame:
    return store.suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"))


def score_histogram(store: Store) -> DataFrame:
    """Scores in 20 bins of width 5 on 0..100, the last bin closed; 20 rows always.

    NULL scores and scores outside 0..100 are not counted.
    """
    # Filtering the stored column lets Parquet skip row groups; NaN is
    # above every number in Spark's ordering, so it fails the range too.
    in_range = store.assessments.where(F.col("score").between(0.0, 100.0))
    facts = catalogued_facts(Store(store.suppliers, store.indicators, in_range))
    bin_no = F.least(F.floor(F.col("score") / F.lit(BIN_WIDTH)).cast("int") + F.lit(1), F.lit(HISTOGRAM_BINS))
    per_id = facts.groupBy("supplier_id", bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    known = per_id.join(store.suppliers.select(F.col("id").alias("supplier_id")), "supplier_id", "left_semi")
    counts = known.groupBy("bin").agg(F.sum("n").alias("n"))
    spark = store.assessments.sparkSession
    bins = spark.range(1, HISTOGRAM_BINS + 1).select(F.col("id").cast("int").alias("bin"))
    # At most 20 count rows: a bounded broadcast.
    return bins.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        ((F.col("bin") - 1) * F.lit(BIN_WIDTH)).alias("lower"),
        (F.col("bin") * F.lit(BIN_WIDTH)).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("assessment_count"),
    )


def dated_partials(store: Store) -> DataFrame:
    """Per supplier id, category and parsed assessment time: score total and non-NULL score count.

    Dates are read as yyyy-MM-dd or yyyy-MM-dd HH:mm:ss; rows with an unreadable
    date are summed under NULL.
    """
    facts = catalogued_facts(store).select(
        "supplier_id", "category", parse_timestamp("assessed_date").alias("assessed_at"), "score"
    )
    return facts.groupBy("supplier_id", "category", "assessed_at").agg(
        F.sum("score").alias("total"), F.count("score").alias("scored")
    )


def score_trend_from_partials(partials: DataFrame, names: DataFrame) -> DataFrame:
    dated = partials.where("assessed_at is not null and scored > 0").join(names, "supplier_id")
    trend = dated.groupBy("assessed_at", "supplier_name").agg((F.sum("total") / F.sum("scored")).alias("mean_score"))
    return trend.orderBy("assessed_at", "supplier_name")


def score_trend(store: Store) -> DataFrame:
    """Plain mean score per supplier name and parsed assessment time, oldest first.

    Unreadable dates and NULL scores are dropped. Two times on one day are two points.
    """
    return score_trend_from_partials(dated_partials(store), supplier_names(store))


def score_quantiles(store: Store, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of scores per category.

    ``percentile_approx`` keeps a bounded sketch per task and merges them, so
    a dominant category costs no more memory than a small one. The rank error
    is at most n / accuracy.
    """
    facts = catalogued_facts(store).where(F.col("score").isNotNull())
    known = facts.join(store.suppliers.select(F.col("id").alias("supplier_id")), "supplier_id", "left_semi")
    q = F.percentile_approx("score", [0.1, 0.5, 0.9], accuracy)
    agg = known.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "category", F.col("n").cast("bigint"),
        F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"),
    )


def distinct_suppliers_per_code(store: Store, rsd: float = 0.01) -> DataFrame:
    """Exact assessments and approximate distinct supplier names per indicator code.

    HyperLogLog++ with relative standard deviation ``rsd``; 0.01 keeps the
    error under 5% with far more than 95% probability.
    """
    facts = catalogued_facts(store)
    pairs = facts.groupBy("indicator_code", "supplier_id").agg(F.count(F.lit(1)).alias("n"))
    named = pairs.join(supplier_names(store), "supplier_id")
    agg = named.groupBy("indicator_code").agg(
        F.sum("n").cast("bigint").alias("assessments"),
        F.approx_count_distinct("supplier_name", rsd).cast("double").alias("approx_suppliers"),
    )
    return agg


def heavy_hitters(store: Store, share: float = 0.01) -> DataFrame:
    """Supplier names holding at least ``share`` of all enriched assessments.

    Counts per name are exact: partial counts per supplier id are summed per
    name, and the total is a scalar subquery, so no row count is estimated.
    """
    named = ops.named_partials(store)
    # One row per name, checkpointed so the total and the filter read it
    # rather than the assessments again.
    counts = pin(named.groupBy("supplier_name").agg(F.sum("rows").alias("c")))
    total = counts.select(F.sum("c")).scalar()
    return counts.where(F.col("c") >= F.lit(share) * total).select(
        "supplier_name", F.col("c").cast("double").alias("est_count")
    )


def monthly_snapshots(store: Store) -> DataFrame:
    """Overall score and band of every supplier name as of each month end.

    Rows with a readable date are summed per supplier id, category and month
    (a partial aggregate), then per name and month. Running sums over a name's
    months with data give scores that hold until its next such month, and only
    the scored rows are repeated for the months between. The window holds one
    row per month with data, however many assessments a name has.
    """
    facts = catalogued_facts(store).select(
        "supplier_id", "category", "score",
        F.trunc(parse_timestamp("assessed_date").cast("date"), "month").alias("month"),
    ).where(F.col("month").isNotNull())
    per_id = facts.groupBy("supplier_id", "category", "month").agg(
        F.sum("score").alias("total"), F.count("score").alias("scored")
    )
    named = per_id.join(supplier_names(store), "supplier_id")
    aggs = [F.sum("scored").alias("any_n")]
    for c, _ in CATEGORY_WEIGHTS:
        is_cat = F.col("category") == F.lit(c)
        aggs.append(F.sum(F.when(is_cat, F.col("total"))).alias(f"t_{c}"))
        aggs.append(F.sum(F.when(is_cat, F.col("scored"))).alias(f"n_{c}"))
    # One row per name and month with data; checkpointed because the last
    # month and the running sums both read it.
    monthly = pin(named.groupBy("supplier_name", "month").agg(*aggs))

    last_month = monthly.select(F.max("month")).scalar()
    by_month = Window.partitionBy("supplier_name").orderBy("month")
    upto = by_month.rowsBetween(Window.unboundedPreceding, 0)
    next_change = F.add_months(F.lead("month").over(by_month), -1)
    running = monthly.select(
        "supplier_name", "month", F.coalesce(next_change, last_month).alias("until"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(upto).alias(c)
          for c in ["any_n"] + [f"{p}_{cat}" for cat, _ in CATEGORY_WEIGHTS for p in ("t", "n")]],
    ).where(F.col("any_n") > 0)
    means = {
        c: F.when(F.col(f"n_{c}") > 0, F.col(f"t_{c}") / F.col(f"n_{c}")) for c, _ in CATEGORY_WEIGHTS
    }
    scored = ops.overall_from_means(running, ("month", "supplier_name"), means, ["until"])
    months = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month")
    return scored.select(months, "supplier_name", "overall_score", "risk_level")


_SHARE_COLUMNS = ["any_n"] + [f"{p}_{c}" for c, _ in CATEGORY_WEIGHTS for p in ("t", "n")]
BAND_STATE_SCHEMA = "supplier_name STRING, last_id BIGINT, " + ", ".join(
    f"{c} {'DOUBLE' if c.startswith('t_') else 'BIGINT'}" for c in _SHARE_COLUMNS
)


def _score_and_band(value) -> tuple:
    """Rounded overall score and band from running sums (``value(col)``)."""
    total = None
    for c, w in CATEGORY_WEIGHTS:
        mean = F.when(value(f"n_{c}") > 0, value(f"t_{c}") / value(f"n_{c}"))
        term = F.lit(w) * F.coalesce(mean, F.lit(0.0))
        total = term if total is None else total + term
    rounded = F.rint(total * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)
    return rounded, F.when(value("any_n") > 0, risk_band(rounded))


def band_changes_of_batch(rows: DataFrame, prior: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(alerts, new state) for a batch of (supplier_name, id, category, score)
    rows on top of ``prior`` per-name sums.

    Running sums within the batch come from ``running_totals``, so a name
    holding most of a batch is still spread over many tasks; the prior sums
    are added per name, and the band before a row comes from the very sums that
    decided it for the row before.
    """
    has = F.col("score").isNotNull()
    shares = {"any_n": has.cast("bigint")}
    for c, _ in CATEGORY_WEIGHTS:
        hit = has & (F.col("category") == F.lit(c))
        shares[f"t_{c}"] = F.when(hit, F.col("score")).otherwise(F.lit(0.0))
        shares[f"n_{c}"] = hit.cast("bigint")
    rows = rows.select("supplier_name", "id", "score", *[v.alias(k) for k, v in shares.items()])
    run = running_totals(rows, ["supplier_name"], ["id"], _SHARE_COLUMNS, before_suffix="_before")
    base = prior.select("supplier_name", *[F.col(c).alias(f"p_{c}") for c in _SHARE_COLUMNS])
    run = run.join(base, "supplier_name", "left")

    def now(c):
        return F.coalesce(F.col(f"p_{c}"), F.lit(0)) + F.col(f"{c}_run")

    def before(c):
        return F.coalesce(F.col(f"p_{c}"), F.lit(0)) + F.col(f"{c}_before")

    score_now, band_now = _score_and_band(now)
    _, band_before = _score_and_band(before)
    decided = run.select(
        "supplier_name", "id", "score", band_before.alias("previous_band"), band_now.alias("new_band"),
        score_now.alias("overall_score"), *[now(c).alias(f"s_{c}") for c in _SHARE_COLUMNS],
    )
    alerts = decided.where(
        F.col("score").isNotNull() & ~F.col("new_band").eqNullSafe(F.col("previous_band"))
    ).select("supplier_name", F.col("id").alias("assessment_id"), "previous_band", "new_band", "overall_score")
    last = decided.groupBy("supplier_name").agg(
        F.max_by(F.struct(*[f"s_{c}" for c in _SHARE_COLUMNS]), "id").alias("s"), F.max("id").alias("last_id")
    )
    state = last.select("supplier_name", "last_id", *[F.col(f"s.s_{c}").alias(c) for c in _SHARE_COLUMNS])
    return alerts, state


def band_changes(store: Store) -> DataFrame:
    """Assessments after which a supplier name's overall band changes, in id
    order over the whole history: the stream's step with no prior state."""
    rows = enriched_assessments(store).select("supplier_name", "id", "category", clean_nan("score").alias("score"))
    empty = store.assessments.sparkSession.createDataFrame([], BAND_STATE_SCHEMA)
    alerts, _ = band_changes_of_batch(rows, empty)
    return alerts


def assessor_activity(store: Store) -> DataFrame:
    """Per assessor (edge white space removed, blank as NULL): assessments,
    distinct supplier names, scored assessments, mean score, and the first
    and last readable assessment time.

    Rows are first reduced per (assessor, supplier id) map-side; names are
    attached to that reduced relation, then counted per assessor.
    """
    cleaned = strip_unicode("assessor")
    rows = store.assessments.select(
        "supplier_id", "indicator_id", clean_nan("score").alias("score"),
        F.when(cleaned != F.lit(""), cleaned).alias("assessor"),
        parse_timestamp("assessed_date").alias("assessed_at"),
    )
    known = rows.join(
        indicator_lookup(store.indicators).select("indicator_id"), "indicator_id", "left_semi"
    )
    per_id = known.groupBy("assessor", "supplier_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("score").alias("scored"), F.sum("score").alias("total"),
        F.min("assessed_at").alias("first_at"), F.max("assessed_at").alias("last_at"),
    )
    named = per_id.join(supplier_names(store), "supplier_id")
    agg = named.groupBy("assessor").agg(
        F.sum("n").cast("bigint").alias("assessments"),
        F.count_distinct("supplier_name").cast("bigint").alias("suppliers"),
        F.sum("scored").cast("bigint").alias("scored"),
        F.sum("total").alias("total"),
        F.min("first_at").alias("first_assessed_at"),
        F.max("last_at").alias("last_assessed_at"),
    )
    return agg.select(
        "assessor", "assessments", "suppliers", "scored",
        F.when(F.col("scored") > 0, F.col("total") / F.col("scored")).alias("mean_score"),
        "first_assessed_at", "last_assessed_at",
    )


def indicator_score_summary(store: Store) -> DataFrame:
    """Per catalogued indicator: assessments of known suppliers, scored ones,
    mean, lowest and highest score, and scores outside 0..100.

    Indicators nobody assessed appear with zero counts, so gaps in the
    catalogue's use show up.
    """
    facts = store.assessments.select("supplier_id", "indicator_id", clean_nan("score").alias("score"))
    per_id = facts.groupBy("indicator_id", "supplier_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("score").alias("scored"), F.sum("score").alias("total"),
        F.min("score").alias("lo"), F.max("score").alias("hi"),
        F.count_if((F.col("score") < 0) | (F.col("score") > 100)).alias("outside"),
    )
    known = per_id.join(store.suppliers.select(F.col("id").alias("supplier_id")), "supplier_id", "left_semi")
    per_indicator = known.groupBy("indicator_id").agg(
        F.sum("n").alias("n"), F.sum("scored").alias("scored"), F.sum("total").alias("total"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("outside").alias("outside"),
    )
    catalogue = indicator_lookup(store.indicators)
    joined = catalogue.join(per_indicator, "indicator_id", "left")
    return joined.select(
        "indicator_code", "indicator_name", "category",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("assessments"),
        F.coalesce("scored", F.lit(0)).cast("bigint").alias("scored"),
        F.when(F.col("scored") > 0, F.col("total") / F.col("scored")).alias("mean_score"),
        F.col("lo").alias("min_score"), F.col("hi").alias("max_score"),
        F.coalesce("outside", F.lit(0)).cast("bigint").alias("out_of_range"),
    )
