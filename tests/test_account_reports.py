"""Reports on accounts, from change records made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib

import pytest

from changeyard.plans import account_reports as reports
from changeyard.plans import extract_state
from .zone import change, write_zone

D = "2026-03-{:02} 10:00:00.000000".format


def test_missed_changes_show_up_in_the_before_image(spark, workdir):
    ann, bo = ["K1", "ann", "open", None, "1.00", "B1"], ["K2", "bo", "open", None, "2.00", "B1"]
    lost = ["K1", "ann", "shut", "", "1.00", "B1\u2028"]
    lines = [
        change(D(1), 1, "I", None, ann),
        change(D(2), 2, "U", ["K1", "ann ", "open\xa0", None, "1.00", "B1"], ann),  # spaces at the ends don't count
        change(D(3), 3, "U", lost, ["K9", "ann", "shut", None, "1.00", "B1"]),  # status and open date changed unseen
        change(D(4), 4, "D", ["K9", "Ann", "shut", None, "1.00", "B1"]),  # held under its new key; case counts
        change(D(5), 5, "D", ["K1", "zed"]),  # K1 is gone, so there is nothing to compare
        change(D(6), 6, "U", bo, bo),  # never inserted
        change(D(7), 7, "U", bo, bo),
    ]
    write_zone(spark, workdir, {1: [lines[3:] + lines[:1], lines, ["", "commit_ts|txn_id"]]})
    found = sorted(tuple(r) for r in reports.missed_changes(spark, workdir).collect())
    assert found == [("K1", D(3), 3, "U", ["status", "open_date"], D(2)), ("K9", D(4), 4, "D", ["holder_name"], D(3))]


def test_net_changes_turn_one_state_into_the_other(spark, workdir):
    def row(key, name, balance="1.00"):
        return [key, name, "open", None, balance, "B1"]

    lines = [
        change(D(9), 1, "I", None, row("same", "a")),
        change(D(9), 2, "I", None, row("gone", "b")),
        change(D(9), 3, "I", None, row("moved", "c")),
        change(D(9), 4, "I", None, row(None, "no key")),
        change(D(11), 5, "U", row("same", "a"), row("same", "x")),
        change(D(12), 6, "U", row("same", "x"), row("same", "a")),
        change(D(12), 7, "D", row("gone", "b")),
        change(D(12), 8, "U", row("moved", "c"), row("new", "c")),
        change(D(12), 9, "I", None, row("brief", "d")),
        change(D(13), 10, "D", row("brief", "d")),
        change(D(13), 11, "U", row(None, "no key"), row(None, None)),
        change(D(18), 12, "D", row("new", "c")),
    ]
    write_zone(spark, workdir, {1: [lines[::-1]]})
    found = {r["acct_id"]: (r["op"], r["before"] and r["before"][0], r["after"] and r["after"][0]) for r in reports.net_changes(spark, workdir).collect()}
    assert found == {"gone": ("D", "b", None), "moved": ("D", "c", None), "new": ("I", None, "c"), None: ("U", "no key", None)}
    assert reports.net_changes(spark, workdir, since=D(18), until=D(18)).count() == 0
    with pytest.raises(ValueError, match="is after"):
        reports.net_changes(spark, workdir, since=D(2), until=D(1))


def test_daily_balances_carry_on_between_changes(spark, workdir):
    def row(key, balance, branch="B1"):
        return [key, "x", "open", None, balance, branch]

    lines = [
        change("2026-02-10 00:00:00.000000", 1, "I", None, row("K1", "10.00")),
        change(D(2), 2, "I", None, row("K2", "-0.50", " B1 ")),
        change(D(2), 3, "I", None, row("K3", "7", None)),  # not an amount with two decimals
        change(D(3), 4, "U", row("K1", "10.00"), row("K1", "99.99")),
        change("2026-03-03 23:59:59.999999", 5, "U", row("K1", "99.99"), row("K1", "1.25", "B2")),
        change(D(4), 6, "D", row("K2", "0")),
        change(D(4), 7, "D", row("K3", "7")),
        change("2026-03-06 00:00:00.000000", 8, "D", row("K1", "0")),
    ]
    write_zone(spark, workdir, {1: [lines]})
    found = {(r["day"].day, r["branch_code"]): (r["accounts"], r["balance"]) for r in reports.daily_branch_balances(spark, workdir, days=5).collect()}
    amount = decimal.Decimal
    assert found == {
        (1, "B1"): (1, amount("10.00")), (2, "B1"): (2, amount("9.50")), (2, None): (1, amount("0.00")), (3, "B1"): (1, amount("-0.50")),
        (3, None): (1, amount("0.00")), (3, "B2"): (1, amount("1.25")), (4, "B2"): (1, amount("1.25")), (5, "B2"): (1, amount("1.25")),
    }
    assert all(isinstance(r["day"], dt.date) for r in reports.daily_branch_balances(spark, workdir, days=1).collect())


def test_documents_follow_their_accounts(spark, workdir):
    accounts = [
        change(D(1), 1, "I", None, ["K1", "ann"]), change(D(1), 2, "I", None, ["K5", "eve"]), change(D(1), 3, "I", None, [None, "nobody"]),
        change(D(2), 4, "U", ["K1", "ann"], ["K2", "ann"]), change(D(3), 5, "U", ["K2", "ann"], ["K3", "ann"]),
    ]
    addresses = [
        change(D(1), n, "I", None, [key, seq, street], size=11)
        for n, (key, seq, street) in enumerate([("K1", "2", "old road"), ("K3", "1", "new road"), ("K3", None, "nowhere"), ("K7", "1", "lost"), (None, "1", "no key"), ("K1", "3", "gone")])
    ]
    addresses.append(change(D(2), 9, "D", ["K1", "3", "gone"], size=11))
    preferences = [change(D(1), 1, "I", None, ["K5", "mail", "Yes"], size=5)]
    write_zone(spark, workdir, {1: [accounts], 2: [addresses], 3: [preferences]})
    found = {r["acct_id"]: r for r in reports.account_documents(spark, workdir).collect()}
    assert set(found) == {"K3", "K5", None}
    assert [(a["acct_id"], a["addr_seq"], a["line1"]) for a in found["K3"]["addresses"]] == [("K1", "2", "old road"), ("K3", None, "nowhere"), ("K3", "1", "new road")]
    assert found["K5"]["addresses"] == [] and [p["value"] for p in found["K5"]["preferences"]] == ["Yes"] and found[None]["addresses"] == []


def test_extracts_are_applied_by_number_under_each_directorys_names(spark, workdir):
    branch = "seq,op,pre_branch_id,pre_name,pre_city,post_branch_id,post_name,post_city"
    one, two = "seq, op, pre_agent_id, pre_grade, post_agent_id, post_grade", "seq, op, pre_grade, pre_agent_id, post_grade, post_agent_id"
    write_zone(spark, workdir, {}, {
        5: {"ext/branch": (branch, [branch, '10,U,B1,a,x, B1,"Hill, North",y', "9,I,,,,B1,a,x", "11,u,,,,B1,lower,x", "12,I,,,,B2,b", "+13,I,,,,B3,b,c", "", "14,I,,,,,b,c"])},
        6: {
            "ext/agent1": (one, ["1,I,,,A1,low", "2,I,,,A2,low", "5,U,A2,low,A3,mid", "6,D,A1,low,,"]),
            "ext/agent2": (two, ["6,I,,,top,A1", "3,U,low,A2,high,A2"]),
        },
    })
    found = {(r["feed_id"], r["id"]): r for r in extract_state.extract_current_state(spark, workdir).collect()}
    assert {k: (r["name"], r["city"], r["grade"], r["branch_id"], r["last_seq"]) for k, r in found.items()} == {
        (5, "B1"): ("Hill, North", "y", None, None, 10), (6, "A1"): (None, None, "top", None, 6), (6, "A3"): (None, None, "mid", None, 5),
    }


def test_account_documents_read_each_feed_once(spark, workdir, monkeypatch):
    first, last = ["K1", "ann"], ["K2", "ann"]
    accounts = [change(D(1), 1, "I", None, first), change(D(2), 2, "U", first, ["K0", "ann"]), change(D(3), 3, "I", None, first), change(D(4), 4, "U", first, last)]
    write_zone(spark, workdir, {1: [accounts[::-1]], 3: [[change(D(1), 5, "I", None, ["K1", "lang", "en"], size=5)]]})
    read, valid = [], reports.ld.valid_change_records
    monkeypatch.setattr(reports.ld, "valid_change_records", lambda t, feeds: read.append(feeds) or valid(t, feeds))
    # K1 moved twice: its preference belongs where it went last
    assert {r["acct_id"]: [p["value"] for p in r["preferences"]] for r in reports.account_documents(spark, workdir).collect()} == {"K0": [], "K2": ["en"]}
    assert sorted(read) == [[1], [2], [3]]
