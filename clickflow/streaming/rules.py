"""The waiting rules of the keyed streaming jobs: failures, orders, pairing and reconciliation.

Each is a small function of the rows of one key in time order; see ``clickflow.streaming.keyed``. Times are in microseconds.
"""

from __future__ import annotations

from clickflow.streaming.keyed import Rule

BURST_ROWS = "t long, seq long, fail boolean, user_id long"
BURST_RESULTS = "user_id long, first_us long, last_us long, n_failures long"


def burst_rule(within: int, min_count: int) -> Rule:
    """Bursts of failures: the first one sets a deadline ``within`` later, others join, anything else before it cancels the burst."""

    def rule(rows, until):
        results, opened, last = [], None, None

        def close():
            if last - opened + 1 >= min_count:  # only failures lie in between
                results.append((rows[opened][3], rows[opened][0], rows[last][0], last - opened + 1))

        done = 0
        for k, (t, _, fail, _) in enumerate(rows):
            if t >= until:
                break
            done = k + 1
            if opened is not None and t > rows[opened][0] + within:
                close()
                opened = None
            if not fail:
                opened = None
            elif opened is None:
                opened = last = k
            else:
                last = k
        if opened is not None and rows[opened][0] + within < until:
            close()
            opened = None
        keep = rows[done if opened is None else opened :]
        return results, keep, keep[0][0] + within if keep else None

    return rule


FAILURE_RESULTS = "user_id long, first_seq long, second_seq long, first_us long, last_us long"


def failure_rule(within: int, inclusive: bool) -> Rule:
    """Neighbouring failures less than ``within`` apart, or exactly that if ``inclusive``; takes ``BURST_ROWS``."""

    def rule(rows, until):
        results, before, done = [], None, 0
        for row in rows:
            if row[0] >= until:
                break
            done += 1
            if before and before[2] and row[2] and row[0] - before[0] < within + inclusive:
                results.append((row[3], before[1], row[1], before[0], row[0]))
            before = row
        keep, times = rows[done:], [row[0] for row in rows[done : done + 1]]
        if before and before[2] and before[0] + within >= until:  # the next row may still follow in time
            keep, times = [before, *keep], [*times, before[0] + within]
        return results, keep, min(times, default=None)

    return rule


VALUE_ROWS = "t long, seq long, side string, value long, key string"
VALUE_RESULTS = "key string, first_seq long, second_seq long, first_us long, second_us long, value_sum long, status string"


def pairing_rule(timeout: int) -> Rule:
    """At most one value waits: the other side's next one joins it, its own side's replaces it, and after ``timeout`` it expires."""

    def rule(rows, until):
        results, waiting, done = [], None, 0

        def alone(status):
            t, seq, _, value, key = waiting
            results.append((key, seq, None, t, None, value, status))

        for row in rows:
            t, seq, side, value, key = row
            if t >= until:
                break
            done += 1
            if waiting and t - waiting[0] > timeout:
                alone("expired")
            elif waiting and side != waiting[2]:
                total = None if value is None or waiting[3] is None else waiting[3] + value
                results.append((key, waiting[1], seq, waiting[0], t, total, "matched"))
                waiting = None
                continue
            elif waiting:
                alone("replaced")
            waiting = row
        if waiting and waiting[0] + timeout < until:
            alone("expired")
            waiting = None
        keep, times = rows[done:], [row[0] for row in rows[done : done + 1]]
        if waiting:
            keep, times = [waiting, *keep], [*times, waiting[0] + timeout]
        return results, keep, min(times, default=None)

    return rule


ORDER_ROWS = "t long, kind int, seq long, tx_id string, order_id long"
ORDER_RESULTS = "order_id long, create_seq long, create_us long, pay_seq long, pay_us long, tx_id string, status string"


def payment_rule(within: int) -> Rule:
    """Each create (kind 0) with the first later pay (kind 1) of its order: paid if that is under ``within`` later, else a timeout.

    Events arrive in time order, so the first pay seen is final; a create may still arrive at the very time of a pay."""

    def rule(rows, until):
        results, keep, pay = [], [], None
        for row in reversed(rows):
            t, kind, seq, _, order = row
            if kind == 1:
                pay = row
                if t >= until:
                    keep.append(row)
            elif pay and pay[0] - t < within:
                results.append((order, seq, t, pay[2], pay[0], pay[3], "paid"))
            elif pay or t + within <= until:
                results.append((order, seq, t, None, None, None, "timeout"))
            else:
                keep.append(row)
        wake = min((t + within * (kind == 0) for t, kind, *_ in keep), default=None)
        return results, keep[::-1], wake

    return rule


STATUS_RESULTS = "order_id long, seq long, create_us long, pay_us long, tx_id string, status string"


def monitor_rule(timeout: int, late_horizon: int) -> Rule:
    """The event after a create decides its status; a pay that settles no create has one of its own. Takes ``ORDER_ROWS``."""

    def rule(rows, until):
        results, create, done = [], None, 0

        def decide(status, pay=None):
            results.append((create[4], create[2], create[0], pay and pay[0], pay and pay[3], status))

        for row in rows:
            t, kind, seq, tx_id, order = row
            if t >= until:
                break
            done += 1
            waited = t - create[0] if create else None
            if create and kind == 1 and waited <= timeout + late_horizon:
                decide("paid" if waited <= timeout else "paid_late", row)
            else:
                if create:
                    decide("superseded" if kind == 0 and waited <= timeout else "timeout")
                if kind == 1:
                    results.append((order, seq, None, t, tx_id, "pay_without_create"))
            create = row if kind == 0 else None
        if create and create[0] + timeout + late_horizon < until:
            decide("timeout")
            create = None
        keep, times = rows[done:], [row[0] for row in rows[done : done + 1]]
        if create:
            keep, times = [create, *keep], [*times, create[0] + timeout + late_horizon]
        return results, keep, min(times, default=None)

    return rule


SIDE_ROWS = "t long, side string, seq long, no_channel boolean, pay_channel string, order_id long, tx_id string, decided boolean"
SIDE_RESULTS = "tx_id string, order_id long, pay_channel string, pay_us long, receipt_us long, status string"


def reconcile_rule(before: int, after: int, remember: int) -> Rule:
    """A transaction's first pay against its first receipt, which may be ``before`` earlier to ``after`` later.

    Each side is decided once and then kept for ``remember``, so that repeated deliveries change nothing."""

    def rule(rows, until):
        def first(side):
            own = [row for row in rows if row[1] == side]
            return next((row for row in own if row[7]), own[0] if own else None)

        pay, receipt = first("pay"), first("receipt")
        results, now = [], set()

        def settled(row, reach):
            """No partner within reach can arrive any more."""
            return row and not row[7] and row[0] + reach < until

        final = [row and (row[7] or row[0] < until) for row in (pay, receipt)]
        if all(final) and not pay[7] and not receipt[7] and -before <= receipt[0] - pay[0] <= after:
            results.append((pay[6], pay[5], receipt[4], pay[0], receipt[0], "matched"))
            now = {"pay", "receipt"}
        else:
            apart = all(final)
            if pay and not pay[7] and (apart or settled(pay, after)):
                results.append((pay[6], pay[5], None, pay[0], None, "missing_receipt"))
                now.add("pay")
            if receipt and not receipt[7] and (apart or settled(receipt, before)):
                results.append((receipt[6], None, receipt[4], None, receipt[0], "missing_payment"))
                now.add("receipt")
        keep = []
        for row in (pay, receipt):
            if row and (row[7] or row[1] in now):
                if row[0] + remember >= until:
                    keep.append((*row[:7], True))
            elif row:
                keep += [other for other in rows if other[1] == row[1]]
        wake = min((row[0] + (remember if row[7] else max(before, after)) for row in keep), default=None)
        return results, keep, wake

    return rule
