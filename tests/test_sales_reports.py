"""Restated sales, quarantined events and repairs of several stores, on small made-up logs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.helpers import BASE, Log, ms, raw_inputs
from tillflow.plans import runs, sales_reports


def ticket(key: str, **more) -> dict:
    return {"id": f"t-{key}", "dateClose": ms(BASE)} | more


def line(key: str, price, ticket_key: str = "1") -> dict:
    return {"id": f"l-{key}", "ticket_ticketline": f"t-{ticket_key}", "amount": 2, "priceSell": price}


def after(days: int) -> dt.datetime:
    return BASE + dt.timedelta(days=days, hours=2)


def test_sales_are_restated_as_corrections_arrive(spark):
    log = Log()
    log.add("posper_ticket", "1", ticket("1"), sync=after(0))
    log.add("posper_ticketline", "1", line("1", 5), sync=after(0))
    log.add("posper_ticketline", "1", line("1", 6), sync=after(5))
    log.add("posper_ticketline", "1", line("1", 4), sync=after(3), load=after(6))  # late, and older than the newest
    log.add("posper_ticketline", "1", None, op="d", deleted=True, sync=after(50))
    # Another store: one line stays, one arrives after the first window, one can't be read.
    log.add("posper_ticket", "1", ticket("1"), store="2", sync=after(2))
    log.add("posper_ticketline", "1", line("1", 1), store="2", sync=after(2))
    log.add("posper_ticketline", "2", line("2", 10), store="2", sync=after(3))
    log.add("posper_ticketline", "3", line("3", "n/a"), store="2", sync=after(2))
    log.add("posper_ticket", "2", {"id": "t-2"}, store="2", sync=after(0))  # open: no sale date
    log.add("posper_ticketline", "4", line("4", 10, "2"), store="2", sync=after(0))
    log.rows += log.rows[:3]  # copies change nothing
    rows = {r.store_id: tuple(r)[1:] for r in sales_reports.sales_restatement_report(log.frame(spark)).collect()}
    assert rows == {
        "1": (BASE.date(), Decimal(10), Decimal(12), None),
        "2": (BASE.date(), Decimal(2), Decimal(22), Decimal(22)),
    }


def test_listed_stores_are_rebuilt_and_others_left_alone(spark, store):
    log = Log()
    for s in ("1", "2", "3"):
        log.add("posper_ticket", "1", ticket("1", ticket_type="old"), store=s)
    runs.full_rebuild(store, raw_inputs(spark, log, [], []))
    mark = store.watermark("bronze_tickets")
    for s in ("1", "3"):
        log.add("posper_ticket", "1", ticket("1", ticket_type="new"), store=s)
    log.add("posper_ticket", "1", None, op="d", deleted=True, store="2")
    runs.reprocess_store_list(store, raw_inputs(spark, log, [], []), ["2", "1", "42", "1"])
    left = {(r.store_id, r.ticket_type) for r in store.read("bronze_tickets").collect()}
    assert left == {("1", "new"), ("3", "old")}
    assert store.watermark("bronze_tickets") == mark
