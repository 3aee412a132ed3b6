"""A hand-computed store: every model checked against values worked out by hand.

All ids, names and amounts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.helpers import Log, ms, raw_inputs
from tillflow.plans.models import build_all

DAY = dt.datetime(2024, 1, 10)
T_OPEN = DAY + dt.timedelta(hours=9)


def _ticket(key, customer, minute):
    close = DAY + dt.timedelta(hours=10, minutes=minute)
    return {
        "id": key,
        "dateOpen": ms(T_OPEN),
        "DATECLOSE": ms(close),
        "ticket_type": "SALE",
        "revenue_source": "IN_STORE",
        "ticket_source": "POS",
        "customer_type": "REC",
        "hints_customer_id": customer,
        "employee_id": "e1",
    }


def _line(uuid, ticket, qty, price, disc, ret, desc, unit):
    return {
        "id": uuid,
        "ticket_ticketline": ticket,
        "product_id": "p",
        "batch_id": "b",
        "description": desc,
        "unit_id": unit,
        "Amount": qty,
        "priceSell": price,
        "discount_amount": disc,
        "return_amount": ret,
        "cost_per_unit": "1.5",
    }


@pytest.fixture(scope="module")
def golden(spark):
    log = Log()
    t = "posper_ticket"
    log.add(t, "T1", _ticket("T1", "C1", 5))
    log.add(t, "T2", _ticket("T2", "C1", 40))
    log.add(t, "T3", _ticket("T3", None, 50))
    log.add(t, "T4", _ticket("T4", "C2", 52))
    log.add(t, "T4", _ticket("T4", "C2", 52), op="d")
    log.add(t, "T5", _ticket("T5", "C1", 55))
    ln = "posper_ticketline"
    log.add(ln, "L1", _line("uL1", "T1", 2, 9, 1, 0, "Widget", "U1"))
    log.add(ln, "L1", _line("uL1", "T1", 2, 10, 1, 0, "Widget", "U1"), op="u")
    log.add(ln, "L2", _line("uL2", "T1", 1, 5, 0, 0, "Free SAMPLE", "U2"))
    log.add(ln, "L3", _line("uL3", "T2", 3, 4, 2, 4, "Bolt", "U3"))
    log.add(ln, "L4", _line("uL4", "T3", 1, 8, None, 0, "Promo gear", None))
    log.add(ln, "L5", _line("uL5", "T4", 1, 100, 0, 0, "Anvil", None))
    log.add(ln, "L6", _line("uL6", "T5", 1, 6, 0, 0, "Bolt", "U3"))
    tx = "crm_area_tax_ticketline_log"
    log.add(tx, "X1", {"ticket_id": "T1", "ticketline_id": "uL1", "tax_name": "sales", "tax_rate": 0.075,
                       "tax_amount": 1.5, "is_excise": False})
    log.add(tx, "X2", {"ticket_id": "T1", "ticketline_id": "uL1", "tax_name": "excise", "tax_rate": 0.15,
                       "tax_amount": 3.0, "is_excise": True})
    log.add(tx, "X3", {"ticket_id": "T2", "ticketline_id": "uL3", "tax_name": "sales", "tax_rate": 0.05,
                       "tax_amount": 0.6, "is_excise": None})
    for unit, cost in [("U1", 12), ("U2", 2), ("U3", 5), ("U4", 7)]:
        log.add("tz_inventory", unit, {"product_id": "p", "batch_id": "b", "invoice_line_id": f"IL{unit}",
                                       "cost_with_excise": cost, "cost_without_excise": cost,
                                       "quantity_on_hand": 1})
        log.add("tz_invoice_line_cost", f"C{unit}", {"invoice_line_id": f"IL{unit}", "batch_id": "b",
                                                     "product_id": "p", "cost_with_excise": cost,
                                                     "cost_without_excise": cost,
                                                     "true_cost_without_excise": cost, "base_cost": cost,
                                                     "quantity": 1})
    ids = '[{"source":"storeUrl","sourceId":"s1.example"},{"source":"datalakeStoreId","sourceId":"101"}]'
    stores = [(1, 9, "Store One", "an-1", ids, ms(DAY), False)]
    orgs = [(9, "Org Nine", ms(DAY))]
    return build_all(raw_inputs(spark, log, stores, orgs))


def test_gold_rows_match_hand_computation(golden):
    rows = {r["customer_visit_type"]: r for r in golden["ra_hourly_sales"].collect()}
    assert set(rows) == {"new", "returning", "walk_in"}
    new, ret, walk = rows["new"], rows["returning"], rows["walk_in"]
    assert (new.is_sample, new.is_promo, new.customer_count, new.ticket_count) == (True, False, 1, 1)
    assert (new.units_sold, new.gross_sales, new.net_sales) == (D("3"), D("25"), D("24"))
    assert (new.discounts, new.returns, new.tier_discounts) == (D("1"), D("0"), D("1"))
    assert (new.gross_receipts, new.taxes, new.cost_with_excise, new.sample_cost_with_excise) == (
        D("28.5"), D("4.5"), D("14"), D("2"))
    assert (ret.is_sample, ret.is_promo, ret.customer_count, ret.ticket_count) == (False, False, 1, 2)
    assert (ret.units_sold, ret.gross_sales, ret.net_sales) == (D("4"), D("18"), D("12"))
    assert (ret.discounts, ret.returns, ret.tier_discounts) == (D("2"), D("4"), D("-2"))
    assert (ret.gross_receipts, ret.taxes, ret.cost_with_excise) == (D("12.6"), D("0.6"), D("10"))
    assert (walk.is_sample, walk.is_promo, walk.customer_count, walk.ticket_count) == (False, True, 0, 1)
    assert (walk.units_sold, walk.gross_sales, walk.net_sales, walk.discounts) == (D("1"), D("8"), None, None)
    assert (walk.returns, walk.tier_discounts, walk.gross_receipts, walk.taxes) == (D("0"), D("0"), None, D("0"))
    assert walk.cost_with_excise == D("0")
    for r in rows.values():
        assert r.hour_close == DAY + dt.timedelta(hours=10)
        assert r.org_id == "9" and r.store_id == "1" and r.store_url == "s1.example"
        assert r.external_store_id == "101" and r.org_name == "Org Nine"
        assert len(r.synth_key) == 32


def test_silver_tables_match_hand_computation(golden):
    totals = {r.ticket_id: r for r in golden["ticketline_tax_totals"].collect()}
    assert (totals["T1"].taxes, totals["T1"].excise_taxes, totals["T1"].sales_taxes) == (D("4.5"), D("3"), D("1.5"))
    assert (totals["T2"].taxes, totals["T2"].excise_taxes, totals["T2"].sales_taxes) == (D("0.6"), D("0"), D("0"))
    daily = golden["daily_customer_cnt"].collect()
    assert [(r.sale_date, r.unique_customer_count) for r in daily] == [(DAY.date(), 1)]
    assert golden["invoice_line"].count() == 5
    unsold = golden["invoice_fact"].where("ticket_id is null").collect()
    assert [r.cost_with_excise for r in unsold] == [D("7")]
    visits = {r.ticket_id: r.customer_visit_type for r in golden["customer_first_tx"].collect()}
    assert visits == {"T1": "new", "T2": "returning", "T3": "walk_in", "T5": "returning"}


def test_deleted_ticket_and_its_lines_are_gone(golden):
    assert golden["bronze_tickets"].where("ticket_id = 'T4'").count() == 0
    assert golden["ticketline_sales"].where("ticketline_id = 'L5'").count() == 0
    line = golden["bronze_ticket_lines"].where("ticketline_id = 'L1'").first()
    assert line.unit_price == D("10") and line.line_total == D("20")
    assert line.cost == D("1.5")


def test_walk_in_row_breaks_the_net_sales_rule(golden):
    from tillflow.plans import quality

    sample = quality.violation_sample(golden["ra_hourly_sales"]).collect()
    assert [r.customer_visit_type for r in sample] == ["walk_in"]
    assert sample[0].failed_rules == ["required:net_sales"]
