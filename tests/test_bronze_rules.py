"""Version, tombstone and payload-typing rules of the bronze tables.

Every event below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.helpers import BASE, Log
from tillflow.plans import bronze


def _lines(spark, log):
    return {r.ticketline_id: r for r in bronze.bronze_table(log.frame(spark), bronze.TICKET_LINES).collect()}


def test_payload_keys_in_any_case_and_numeric_text(spark):
    log = Log()
    t = "posper_ticketline"
    log.add(t, "a", {"id": "a", "priceSell": 2, "amount": 1})
    log.add(t, "b", {"id": "b", "PRICESELL": "2.5", "AMOUNT": "1.0001"})
    log.add(t, "c", {"id": "c", "priceSell": None, "amount": 1, "costPerUnit": 3})
    log.add(t, "d", {"id": "d", "priceSell": 1.0001, "amount": 1.0001, "cost_per_unit": "4.25"})
    rows = _lines(spark, log)
    assert rows["a"].unit_price == D("2") and rows["a"].line_total == D("2")
    assert rows["b"].unit_price == D("2.5") and rows["b"].quantity == D("1.0001")
    assert rows["c"].unit_price is None and rows["c"].line_total is None and rows["c"].cost is None
    assert rows["d"].line_total == D("1.00020001") and rows["d"].cost == D("4.25")


def test_uncastable_kept_value_fails_but_superseded_one_does_not(spark):
    log = Log()
    t = "posper_ticketline"
    log.add(t, "a", {"id": "a", "priceSell": "x", "amount": 1})
    log.add(t, "a", {"id": "a", "priceSell": 3, "amount": 1}, op="u")
    assert _lines(spark, log)["a"].unit_price == D("3")
    log.add(t, "b", {"id": "b", "priceSell": "x", "amount": 1})
    with pytest.raises(Exception, match="INVALID_VARIANT_CAST"):
        _lines(spark, log)
    lenient = bronze.bronze_table(log.frame(spark), bronze.TICKET_LINES, strict=False)
    assert lenient.where("ticketline_id = 'b'").first().unit_price is None


def test_latest_rule_ties_nulls_and_tombstones(spark):
    log = Log()
    t = "posper_ticket"
    same = BASE + dt.timedelta(hours=1)
    # Equal capture time: the later landing wins.
    log.add(t, "k1", {"id": "old"}, sync=same, load=same + dt.timedelta(hours=1))
    log.add(t, "k1", {"id": "new"}, sync=same, load=same + dt.timedelta(hours=2))
    # A NULL capture time loses to any real one.
    log.add(t, "k2", {"id": "real"}, sync=same)
    log.add(t, "k2", {"id": "unknown"}, null_sync=True, load=same + dt.timedelta(days=3))
    # NULL op on the newest event drops the key; a NULL delete flag is live.
    log.add(t, "k3", {"id": "k3"}, sync=same)
    log.add(t, "k3", {"id": "k3"}, sync=same + dt.timedelta(hours=1), op=None)
    log.add(t, "k4", {"id": "k4"}, deleted=None)
    # Deleted, then re-created.
    log.add(t, "k5", {"id": "k5"}, sync=same)
    log.add(t, "k5", None, sync=same + dt.timedelta(hours=1), op="d")
    log.add(t, "k5", {"id": "again"}, sync=same + dt.timedelta(hours=2))
    # A late create older than its update does not win; an update flagged deleted removes.
    log.add(t, "k6", {"id": "updated"}, sync=same + dt.timedelta(hours=5), op="u")
    log.add(t, "k6", {"id": "created"}, sync=same, load=same + dt.timedelta(days=5))
    log.add(t, "k7", {"id": "k7"}, sync=same, op="u", deleted=True)
    rows = {r.ticket_id: r.id for r in bronze.bronze_table(log.frame(spark), bronze.TICKETS).collect()}
    assert rows == {"k1": "new", "k2": "real", "k4": "k4", "k5": "again", "k6": "updated"}


def test_exact_duplicate_rows_count_once(spark):
    log = Log()
    log.add("posper_ticket", "k", {"id": "k", "subtotal": 5})
    log.rows.append(log.rows[-1])
    out = bronze.bronze_table(log.frame(spark), bronze.TICKETS).collect()
    assert len(out) == 1 and out[0].subtotal == D("5")


def test_store_dimension_rules(spark):
    from tests.helpers import orgs_frame, stores_frame

    ms = 1_700_000_000_000
    ids_a = '[{"source":"storeUrl","sourceId":"a.example"},{"source":"storeUrl","sourceId":"b.example"}]'
    stores = stores_frame(
        spark,
        [
            (1, 7, "One", "an1", ids_a, ms, False),
            (1, 7, "One", "an1", ids_a, ms, False),
            (2, 7, "Two", None, None, ms, None),
            (3, 8, "Three", "an3", "[]", ms, False),
            (4, 7, "Four", "an4", "[]", ms, False),
            (4, 7, "Four", "an4", "[]", ms + 1, True),
        ],
    )
    orgs = orgs_frame(spark, [(7, "Org", ms), (7, "Org Renamed", ms + 5)])
    rows = {r.store_id: r for r in bronze.tenant_stores(stores, orgs).collect()}
    assert sorted(rows) == ["1", "2", "3"]
    assert rows["1"].store_url == "b.example" and rows["1"].external_store_id is None
    assert rows["1"].org_name == "Org Renamed" and rows["3"].org_name is None
    assert rows["2"].store_url is None and rows["2"].analytics_id is None
    assert rows["1"].sync_date == dt.datetime(2023, 11, 14, 22, 13, 20)
