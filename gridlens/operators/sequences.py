"""Row-order operators that stay parallel when one key holds a large share of rows.

``lag``/``lead`` and running sums over ``Window.partitionBy(unit).orderBy(time)``
put the whole history of a unit into a single task; with a few units (or one
battery reporting every few seconds) that task becomes the job.  The operators
here partition by ``(keys, bucket)`` instead -- typically a calendar day -- and
carry the few rows each bucket needs from its neighbours through a small
per-bucket summary:

1. rows are numbered inside their bucket (window over ``keys + bucket``);
2. each bucket keeps its first and last ``N`` rows and its per-bucket totals;
3. a window over that summary (one row per bucket, so tiny) gathers the last
   ``N`` rows of the preceding buckets, the first ``N`` rows of the following
   buckets and the running totals of all earlier buckets;
4. the summary joins back on ``(keys, bucket)``.

The result equals the single-window computation exactly (every non-empty
bucket has at least one row, so ``N`` neighbouring buckets always hold the ``N``
nearest rows), while no task ever sees more than one bucket of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.sources.sinks import input_bytes

#: Bytes of compressed input files whose rows one task sorts or groups: a few hundred thousand rows of telemetry.
TASK_BYTES = 2 * 2**20
#: Up to this many partitions (``spark.shuffle.sort.bypassMergeThreshold``) Spark deals rows straight to files; with more, it
#: first keeps the rows of a whole file split in memory.
DIRECT_TASKS = 200


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def spread(df: DataFrame, *keys: str, stretch: int = 1) -> DataFrame:
    """Deal rows by ``keys`` over one task per :data:`TASK_BYTES` of the files they come from, and ``spark.sql.shuffle.partitions`` at least.

    Adaptive execution only merges partitions, down to about one per core.  With a number of tasks that follows the size of
    the table, the memory of a task stays the same however long the history is.

    Where a task keeps its rows in memory only once, it can take ``stretch`` times as many; it does so before there are more
    than :data:`DIRECT_TASKS`.
    """
    size = input_bytes(df)
    tasks = -(-size // TASK_BYTES)
    if tasks > DIRECT_TASKS:
        tasks = max(DIRECT_TASKS, -(-size // (stretch * TASK_BYTES)))
    return df.repartition(max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)


def sequence_context(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column | str,
    columns: Sequence[str] = (),
    lags: Sequence[int] = (),
    leads: Sequence[int] = (),
    running: Sequence[str] = (),
    dealt: bool = False,
) -> DataFrame:
    """Add neighbour values and running sums computed per key in ``order``.

    For every ``c`` in ``columns`` and ``o`` in ``lags`` adds ``c__lag<o>`` (value
    ``o`` rows earlier in the key, NULL if none); likewise ``c__lead<o>``.  For
    every ``r`` in ``running`` adds ``r__cum``: the sum of ``r`` over this row and
    all earlier rows of the key (NULL counts as 0).  Also adds ``_is_first`` and ``_is_last`` (the
    key's first and last row).  ``order`` must be a total order within a key.
    ``bucket`` is an expression monotone in ``order`` (a day of the timestamp), or the name of a column with it; rows then
    come out in the order of that column, and what follows need not sort them again.
    With ``dealt`` the rows of a key's bucket already lie in one task and are not spread again.
    """
    n_lag = max(lags, default=0)
    n_lead = max(leads, default=0)
    named = isinstance(bucket, str)
    day = bucket if named else "_bucket"
    part = [*keys, day]
    w_in = Window.partitionBy(*part).orderBy(*_cols(order))
    # Everything that needs the bucket's order is computed here, in one sort of the narrow rows.
    inside = [F.row_number().over(w_in).alias("_rn")]
    inside += [F.lag(F.col(c), o).over(w_in).alias(f"_{c}__lag{o}") for c in columns for o in lags]
    inside += [F.lead(F.col(c), o).over(w_in).alias(f"_{c}__lead{o}") for c in columns for o in leads]
    inside += [F.sum(F.coalesce(F.col(r), F.lit(0))).over(w_in.rowsBetween(Window.unboundedPreceding, 0)).alias(f"_{r}__local") for r in running]
    rows = df if named else df.withColumn(day, bucket)
    x = (rows if dealt else spread(rows, *part)).select("*", *inside).withColumn(
        "_cnt", F.count(F.lit(1)).over(Window.partitionBy(*part)))

    rn, cnt = F.col("_rn"), F.col("_cnt")
    rec = F.struct(*[F.col(c) for c in columns]) if columns else F.lit(None)
    edge = lambda near: F.sort_array(F.collect_list(F.when(near, F.struct(rn.alias("p"), rec.alias("v")))))
    aggs = [F.max("_cnt").alias("_n")]
    if n_lag:
        aggs.append(edge(rn > cnt - n_lag).alias("_tail"))
    if n_lead:
        aggs.append(edge(rn <= n_lead).alias("_head"))
    for r in running:
        aggs.append(F.max(F.when(rn == cnt, F.col(f"_{r}__local"))).alias(f"_{r}__bucket"))
    summary = x.where((rn > cnt - max(n_lag, 1)) | (rn <= n_lead)).groupBy(*part).agg(*aggs)

    w_b = Window.partitionBy(*keys).orderBy(day)
    ctx_cols = [*part,
                F.coalesce(F.sum("_n").over(w_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
                F.coalesce(F.sum("_n").over(w_b.rowsBetween(1, Window.unboundedFollowing)), F.lit(0)).alias("_after")]
    if n_lag:
        ctx_cols.append(F.flatten(F.collect_list(F.transform("_tail", lambda e: e["v"])).over(
            w_b.rowsBetween(-n_lag, -1))).alias("_prev"))
    if n_lead:
        ctx_cols.append(F.flatten(F.collect_list(F.transform("_head", lambda e: e["v"])).over(
            w_b.rowsBetween(1, n_lead))).alias("_next"))
    for r in running:
        ctx_cols.append(F.coalesce(F.sum(f"_{r}__bucket").over(w_b.rowsBetween(Window.unboundedPreceding, -1)),
                                   F.lit(0)).alias(f"_{r}__offset"))
    ctx = summary.select(*ctx_cols)

    y = x.join(ctx, part, "left")
    out = [F.col(c) for c in df.columns]
    for c in columns:
        for o in lags:
            carried = F.get(F.col("_prev"), F.size("_prev") - (o - rn) - 1)[c]
            out.append(F.when(rn > o, F.col(f"_{c}__lag{o}")).otherwise(carried).alias(f"{c}__lag{o}"))
        for o in leads:
            carried = F.get(F.col("_next"), rn + o - cnt - 1)[c]
            out.append(F.when(rn + o <= cnt, F.col(f"_{c}__lead{o}")).otherwise(carried).alias(f"{c}__lead{o}"))
    for r in running:
        out.append((F.col(f"_{r}__local") + F.col(f"_{r}__offset")).alias(f"{r}__cum"))
    out.append(((rn == 1) & (F.col("_before") == 0)).alias("_is_first"))
    out.append(((rn == cnt) & (F.col("_after") == 0)).alias("_is_last"))
    return y.select(*out)


def islands(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    flag: Column,
    time_col: str,
) -> DataFrame:
    """Maximal runs of consecutive rows (per key, in ``order``) where ``flag`` is true.

    Returns ``keys..., first, last, n_rows, starts_at_first, ends_at_last`` per run,
    where the last two tell whether the run touches the key's first or last row.
    A NULL flag ends a run.  All rows of one run share the same running count of
    non-flagged rows before them, which serves as the run id, so a single
    bucketed pass suffices and a long run is aggregated with partial (map-side)
    aggregation.
    """
    numbered = numbered_runs(df, keys, order, bucket, flag)
    return numbered.where(F.col("_run").isNotNull()).groupBy(*keys, "_run").agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.col("_is_first").cast("int")).alias("starts_at_first"),
        F.max(F.col("_is_last").cast("int")).alias("ends_at_last"),
    ).drop("_run")


def numbered_runs(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], bucket: Column, flag: Column) -> DataFrame:
    """Rows with ``_run``: the same number for all rows of one of the :func:`islands`, NULL outside them; and ``_is_first``, ``_is_last``."""
    flagged = df.withColumn("_f", F.coalesce(flag, F.lit(False))).withColumn("_breaks", (~F.col("_f")).cast("long"))
    numbered = sequence_context(flagged, keys, order, bucket, running=["_breaks"])
    return numbered.withColumn("_run", F.when(F.col("_f"), F.col("_breaks__cum"))).drop("_f", "_breaks", "_breaks__cum")
