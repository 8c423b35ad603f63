"""Per-key sequence rules: click-fraud screening, failure pairs and bursts, order matching
and two-sided pairing.

Events of a key are ordered by ``(ts, seq)``. Every rule splits a key into event-time
buckets, so a hot key is spread over many tasks. Rules that look back a fixed time get the
rows they need with ``with_recent`` and shuffle once; rules without such a limit use
``keyed_scan``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.expressions import duration_micros, equals_exactly, floor_div, micros
from clickflow.operators.scan import BUCKET, RECENT, Neighbor, Running, keyed_scan, with_recent

DEFAULT_BUCKET = "1 hour"


def _bucket(ts_micros: Column, bucket) -> Column:
    return floor_div(ts_micros, duration_micros(bucket))


# --- click fraud ----------------------------------------------------------------------


def screen_clicks(
    clicks: DataFrame,
    keys=("user_id", "ad_id"),
    limit: int = 5,
    horizon="5 seconds",
    bucket=DEFAULT_BUCKET,
) -> DataFrame:
    """Label each click ``accepted`` or ``flagged`` with a counter per key that resets.

    A key's counter holds up to ``limit`` clicks; the click that finds it full is
    flagged and the counter restarts. Every click also schedules a reset ``horizon``
    after its own time, which affects only strictly later clicks. In closed form:
    ``epoch`` is the number of the key's clicks more than ``horizon`` older than this one,
    ``n`` the click's position among the key's clicks of the same ``epoch``, and the
    click is flagged when ``n`` is a multiple of ``limit + 1``. ``prior_clicks`` is what the
    counter held on arrival.

    The rule is weak by design: once a steady clicker is past its first horizon, resets
    arrive as fast as clicks, so only bursts inside one horizon are flagged.

    Clicks of one epoch lie within one ``horizon``, and telling their epochs apart takes the
    clicks of one more. Two horizons of earlier clicks therefore decide every label.
    """
    horizon_us = duration_micros(horizon)
    slot = [*keys, BUCKET]
    older = Window.partitionBy(*slot).orderBy("__t").rangeBetween(Window.unboundedPreceding, -horizon_us - 1)
    same_epoch = Window.partitionBy(*slot, "__epoch").orderBy("ts", "seq")
    counted = (
        with_recent(clicks, 2 * horizon_us, bucket)
        .withColumn("__t", micros("ts"))
        .withColumn("__epoch", F.count(F.lit(1)).over(older))
        .withColumn("__n", F.row_number().over(same_epoch))
    )
    n, cycle = F.col("__n"), F.lit(limit + 1)
    return counted.where(~F.col(RECENT)).select(
        *clicks.columns,
        F.when(n % cycle == 0, F.lit("flagged")).otherwise(F.lit("accepted")).alias("status"),
        ((n - 1) % cycle).cast("int").alias("prior_clicks"),
    )


# --- sign-in failures -----------------------------------------------------------------


def _with_previous(df: DataFrame, key: str, flag: Column, within_us: int, bucket) -> DataFrame:
    """Add ``__prev``, the row before each row of a key; NULL when that row is more than ``within_us`` older."""
    order = Window.partitionBy(key, BUCKET).orderBy("ts", "seq")
    payload = F.struct(flag.alias("f"), F.col("seq").alias("seq"), F.col("ts").alias("ts"))
    recent = with_recent(df, within_us, bucket).withColumn("__prev", F.lag(payload).over(order))
    close = micros("ts") - micros(F.col("__prev.ts")) <= F.lit(within_us)
    return recent.where(~F.col(RECENT)).withColumn("__prev", F.when(close, F.col("__prev"))).drop(BUCKET, RECENT)


def consecutive_failures(
    logins: DataFrame,
    within="2 seconds",
    inclusive: bool = True,
    key: str = "user_id",
    failure: Column | None = None,
    bucket=DEFAULT_BUCKET,
    then: Column | None = None,
) -> DataFrame:
    """One row per pair of adjacent rows of a key that are both failures close in time.

    ``failure`` says what counts as a failure. With ``then`` the second row must meet that
    condition instead, so any two-step rule can be stated, such as a success right after a failure.

    Any other row in between breaks the chain; pairs overlap, so three quick
    failures give two rows. ``inclusive=True`` accepts a gap of exactly ``within`` (the
    state-based rule); ``inclusive=False`` needs a gap strictly under it (the pattern rule).
    """
    within_us = duration_micros(within)
    fail = equals_exactly("outcome", "fail") if failure is None else failure
    scanned = _with_previous(logins, key, fail, within_us, bucket)
    gap = micros("ts") - micros(F.col("__prev.ts"))
    close = gap <= F.lit(within_us) if inclusive else gap < F.lit(within_us)
    second = fail if then is None else then
    pairs = scanned.where(second & F.coalesce(F.col("__prev.f"), F.lit(False)) & close)
    return pairs.select(
        key,
        F.col("__prev.seq").alias("first_seq"),
        F.col("seq").alias("second_seq"),
        F.col("__prev.ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
    )


def failure_bursts(
    logins: DataFrame,
    within="2 seconds",
    min_count: int = 2,
    key: str = "user_id",
    bucket="10 minutes",
) -> DataFrame:
    """One row per burst of at least ``min_count`` failures, unless a non-failure cancels it.

    A failure outside a burst opens one with a fixed deadline ``within`` later; failures
    up to the deadline join it; a non-failure at or before the deadline cancels it.

    Where a burst opens depends on the bursts before it, without limit when failures never
    pause. So each time bucket first works out which burst it leaves open for every burst that
    may still be open when it begins. Chaining these answers, a few per bucket, tells each
    bucket the burst it really begins with; the buckets then find their bursts side by side.
    """
    within_us, bucket_us = duration_micros(within), duration_micros(bucket)
    rows = logins.select(key, "seq", "ts", equals_exactly("outcome", "fail").alias("f"))
    own, opener = ~F.col(RECENT), F.struct(micros("ts").alias("t"), F.col("seq").alias("seq"))
    buckets = (
        with_recent(rows, within_us, bucket)
        .groupBy(key, BUCKET)
        .agg(
            F.array_sort(F.collect_list(F.when(own, F.struct(micros("ts").alias("t"), "seq", "f")))).alias("steps"),
            F.collect_set(F.when(~own & F.col("f"), opener)).alias("open_before"),
        )
        .where(F.exists("steps", lambda x: x["f"]) | (F.size("open_before") > 0))
    )
    begun = _open_bursts(buckets, key, within_us, bucket_us)
    same = buckets[key].eqNullSafe(begun["__key"]) & (buckets[BUCKET] == begun["__at"])
    found = buckets.join(begun, same, "left").select(key, F.explode(_burst_parts(within_us)).alias("b"))
    whole = found.groupBy(key, "b.open").agg(
        F.max("b.last").alias("last"), F.sum("b.n").alias("n"), F.max("b.cancelled").alias("cancelled")
    )
    return whole.where(~F.col("cancelled") & (F.col("n") >= min_count)).select(
        key,
        F.timestamp_micros(F.col("open.t")).alias("first_ts"),
        F.timestamp_micros(F.col("last")).alias("last_ts"),
        F.col("n").alias("n_failures"),
    )


_OPENER = "struct<t:bigint,seq:bigint>"


def _open_bursts(buckets: DataFrame, key: str, within_us: int, bucket_us: int) -> DataFrame:
    """The burst that is open when a bucket begins: ``(__key, __at, __open)``, only where there is one."""
    nothing = F.lit(None).cast(_OPENER)

    def after(opened: Column, x: Column) -> Column:
        opens = opened.isNull() | (x["t"] > opened["t"] + F.lit(within_us))
        fresh = F.struct(x["t"].alias("t"), x["seq"].alias("seq"))
        return F.when(x["f"] & opens, fresh).when(x["f"], opened).otherwise(nothing)

    def still_open(opened: Column) -> Column:
        return F.when(opened["t"] + F.lit(within_us) >= (F.col(BUCKET) + 1) * F.lit(bucket_us), opened)

    outcomes = F.transform(
        F.concat(F.array(nothing), F.col("open_before")),
        lambda e: F.struct(e.alias("before"), F.aggregate("steps", e, after, still_open).alias("after")),
    )
    links = buckets.select(key, F.col(BUCKET).alias("at"), outcomes.alias("outcomes")).where(
        (F.size("outcomes") > 1) | F.col("outcomes")[0]["after"].isNotNull()
    )
    chains = links.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("at", "outcomes"))).alias("chain"))
    start = F.struct(
        F.lit(None).cast("bigint").alias("at"),
        nothing.alias("open"),
        F.array().cast(f"array<struct<at:bigint,open:{_OPENER}>>").alias("begun"),
    )

    def link(acc: Column, x: Column) -> Column:
        before = F.when(acc["at"] + 1 == x["at"], acc["open"])
        outcome = F.filter(x["outcomes"], lambda o: o["before"].eqNullSafe(before))[0]
        begun = F.when(
            before.isNotNull(), F.concat(acc["begun"], F.array(F.struct(x["at"].alias("at"), before.alias("open"))))
        ).otherwise(acc["begun"])
        return F.struct(x["at"].alias("at"), outcome["after"].alias("open"), begun.alias("begun"))

    begun = chains.select(
        F.col(key).alias("__key"), F.explode(F.aggregate("chain", start, link, lambda acc: acc["begun"])).alias("b")
    )
    return begun.select("__key", F.col("b.at").alias("__at"), F.col("b.open").alias("__open"))


def _burst_parts(within_us: int) -> Column:
    """What one bucket holds of each burst, from its sorted ``steps`` and the burst ``__open`` at its start."""
    none = F.lit(None).cast("bigint")
    part = f"struct<open:{_OPENER},last:bigint,n:bigint,cancelled:boolean>"

    def state(done: Column, opened: Column, last: Column, n: Column) -> Column:
        return F.struct(done.alias("done"), opened.alias("open"), last.alias("last"), n.cast("bigint").alias("n"))

    def closed(acc: Column, cancelled: Column) -> Column:
        ended = F.struct(
            acc["open"].alias("open"), acc["last"].alias("last"), acc["n"].alias("n"), cancelled.alias("cancelled")
        )
        # A burst that also ends here when cancelled leaves no trace. The others last ``within`` each, so they are few.
        forgotten = acc["open"].isNull() | (cancelled & ~acc["open"].eqNullSafe(F.col("__open")))
        return F.when(forgotten, acc["done"]).otherwise(F.concat(acc["done"], F.array(ended)))

    def step(acc: Column, x: Column) -> Column:
        in_time = F.coalesce(x["t"] <= acc["open"]["t"] + F.lit(within_us), F.lit(False))
        fresh = F.struct(x["t"].alias("t"), x["seq"].alias("seq"))
        return (
            F.when(x["f"] & in_time, state(acc["done"], acc["open"], x["t"], acc["n"] + 1))
            .when(x["f"], state(closed(acc, F.lit(False)), fresh, x["t"], F.lit(1)))
            .otherwise(state(closed(acc, in_time), F.lit(None).cast(_OPENER), none, F.lit(0)))
        )

    start = state(F.array().cast(f"array<{part}>"), F.col("__open"), none, F.lit(0))
    return F.aggregate("steps", start, step, lambda acc: closed(acc, F.lit(False)))


# --- orders ---------------------------------------------------------------------------


def order_events(orders: DataFrame) -> DataFrame:
    """Creates and pays (exact values) with ``__kind`` 0 for a create and 1 for a pay.

    A create sorts before a pay with the same time.
    """
    kind = F.when(F.col("event_type") == "create", F.lit(0)).otherwise(F.lit(1))
    # a plain IN filter, so the Parquet scan skips other event types itself
    return orders.where(F.col("event_type").isin("create", "pay")).withColumn("__kind", kind)


def followed_by(
    orders: DataFrame,
    within="15 minutes",
    key: str = "order_id",
    bucket=DEFAULT_BUCKET,
) -> DataFrame:
    """Match each create to the first later pay of its order; ``paid`` if under ``within``.

    Creates in between are skipped, so several creates may share a pay. A create with no
    timely pay is a ``timeout`` with NULL pay columns. The first later pay is a running
    minimum taken backwards in time, which ``keyed_scan`` gets by negating the order.
    """
    within_us = duration_micros(within)
    events = order_events(orders)
    t = micros("ts")
    pay = F.when(
        F.col("__kind") == 1, F.struct(t.alias("t"), F.col("seq").alias("seq"), F.col("tx_id").alias("tx_id"))
    )
    scanned = keyed_scan(
        events,
        [key],
        order=[-t, -F.col("__kind"), -F.col("seq")],
        bucket=_bucket(-t, bucket),
        running=[Running("__pay", "min", pay)],
    )
    creates = scanned.where(F.col("__kind") == 0)
    paid = F.col("__pay").isNotNull() & (F.col("__pay.t") - t < F.lit(within_us))
    return creates.select(
        key,
        F.col("seq").alias("create_seq"),
        F.col("ts").alias("create_ts"),
        F.when(paid, F.col("__pay.seq")).alias("pay_seq"),
        F.when(paid, F.timestamp_micros(F.col("__pay.t"))).alias("pay_ts"),
        F.when(paid, F.col("__pay.tx_id")).alias("tx_id"),
        F.when(paid, F.lit("paid")).otherwise(F.lit("timeout")).alias("status"),
    )


def order_status(
    orders: DataFrame,
    timeout="15 minutes",
    late_horizon="1 hour",
    key: str = "order_id",
    bucket=DEFAULT_BUCKET,
) -> DataFrame:
    """Settlement status of every create and of every pay no create claims.

    For a create, the next event of its order decides: a pay within ``timeout`` is
    ``paid``; a pay within ``timeout + late_horizon`` is ``paid_late``; a create within
    ``timeout`` is ``superseded``; anything else is ``timeout``. A pay that is not the
    ``paid``/``paid_late`` successor of a create is ``pay_without_create``.
    """
    timeout_us = duration_micros(timeout)
    late_us = timeout_us + duration_micros(late_horizon)
    events = order_events(orders)
    t = micros("ts")
    payload = F.struct(F.col("__kind").alias("kind"), t.alias("t"), F.col("ts").alias("ts"), F.col("tx_id").alias("tx_id"))
    scanned = keyed_scan(
        events,
        [key],
        order=[t, F.col("__kind"), F.col("seq")],
        bucket=_bucket(t, bucket),
        neighbors=[Neighbor("__prev", "prev", payload), Neighbor("__next", "next", payload)],
    )
    nxt_gap = F.col("__next.t") - t
    create_status = (
        F.when((F.col("__next.kind") == 1) & (nxt_gap <= F.lit(timeout_us)), F.lit("paid"))
        .when((F.col("__next.kind") == 1) & (nxt_gap <= F.lit(late_us)), F.lit("paid_late"))
        .when((F.col("__next.kind") == 0) & (nxt_gap <= F.lit(timeout_us)), F.lit("superseded"))
        .otherwise(F.lit("timeout"))
    )
    claimed = (F.col("__prev.kind") == 0) & (t - F.col("__prev.t") <= F.lit(late_us))
    status = F.when(F.col("__kind") == 0, create_status).when(
        ~F.coalesce(claimed, F.lit(False)), F.lit("pay_without_create")
    )
    with_pay = F.col("__kind") == 1
    creates_paid = (F.col("__kind") == 0) & status.isin("paid", "paid_late")
    return scanned.select(
        key,
        "seq",
        F.when(F.col("__kind") == 0, F.col("ts")).alias("create_ts"),
        F.when(with_pay, F.col("ts")).when(creates_paid, F.col("__next.ts")).alias("pay_ts"),
        F.when(with_pay, F.col("tx_id")).when(creates_paid, F.col("__next.tx_id")).alias("tx_id"),
        status.alias("status"),
    ).where(F.col("status").isNotNull())


# --- two-sided pairing ----------------------------------------------------------------


def pair_values(
    values: DataFrame,
    timeout="10 seconds",
    key: str = "key",
    side: str = "side",
    bucket=DEFAULT_BUCKET,
) -> DataFrame:
    """Pair one value from each side per key within ``timeout`` and add them.

    A key holds at most one pending value. A value from the other side within the
    timeout is ``matched`` with it and both are consumed; a value from the same side
    replaces it (``replaced``); a value left alone past the timeout is ``expired``.

    Runs start at a key's first row and wherever the side repeats or the gap exceeds the
    timeout; inside a run sides alternate, so a row opens a pair exactly when its side
    equals the run's first side.
    """
    timeout_us = duration_micros(timeout)
    t = micros("ts")
    payload = F.struct(F.col(side).alias("side"), t.alias("t"), F.col("seq").alias("seq"), F.col("ts").alias("ts"),
                       F.col("value").alias("value"))
    first = keyed_scan(
        values,
        [key],
        order=[F.col("ts"), F.col("seq")],
        bucket=_bucket(t, bucket),
        neighbors=[Neighbor("__prev", "prev", payload), Neighbor("__next", "next", payload)],
    )
    starts = (
        F.col("__prev").isNull()
        | (F.col("__prev.side") == F.col(side))
        | (t - F.col("__prev.t") > F.lit(timeout_us))
    )
    flagged = first.withColumn("__starts", starts)
    runs = keyed_scan(
        flagged,
        [key],
        order=[F.col("ts"), F.col("seq")],
        bucket=_bucket(t, bucket),
        running=[Running("__run_side", "last", F.when(F.col("__starts"), F.col(side)))],
    )
    openers = runs.where(F.col(side) == F.col("__run_side"))
    nxt_gap = F.col("__next.t") - t
    next_close = F.col("__next").isNotNull() & (nxt_gap <= F.lit(timeout_us))
    pairs_next = next_close & (F.col("__next.side") != F.col(side))
    status = (
        F.when(pairs_next, F.lit("matched"))
        .when(next_close, F.lit("replaced"))
        .otherwise(F.lit("expired"))
    )
    return openers.select(
        key,
        F.col("seq").alias("first_seq"),
        F.when(pairs_next, F.col("__next.seq")).alias("second_seq"),
        F.col("ts").alias("first_ts"),
        F.when(pairs_next, F.col("__next.ts")).alias("second_ts"),
        F.when(pairs_next, F.col("value") + F.col("__next.value")).otherwise(F.col("value")).alias("value_sum"),
        status.alias("status"),
    )
