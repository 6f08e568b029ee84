"""Loading CSV exports, the run log, and experiments over small tables."""

import threading

import pytest
from txnrisk.sources.exports import load_exports, quarantined, read_export, to_landing
from txnrisk.sources.schemas import WALLET_COLUMNS
from txnrisk.sources.tables import SchemaMismatch

HEADER = ",".join(WALLET_COLUMNS)
# Made-up export rows: quotes, commas and a line break in texts, a repeated row, and unusable ones.
GOOD = [
    '1,PAYMENT,0.125,C1,10.0,9.875,"M ""x"", y",0.0,0.0,0,0',
    '2, transfer ,7.5,C2,,,"line\r\nbreak",,,1,0',
    "3,DEBIT,1.0,C3,1.0,0.0,,0.0,0.0,0,0",
    "3,DEBIT,1.0,C3,1.0,0.0,,0.0,0.0,0,0",
]
BAD = ["4,DEBIT,,C4,1.0,0.0,M1,0.0,0.0,0,0", "5,DEBIT,1.0,C5,1.0,0.0,M1,0.0,0.0,2,0", "6,DEBIT,much,C6,1.0,0.0,M1,0.0,0.0,0,0"]


def export(path, rows, header=HEADER):
    path.write_bytes("\n".join([header, *rows, ""]).encode())
    return str(path)


def test_export_loads_once_with_its_texts_unchanged(spark, tmp_path):
    given, table = {"paysim": export(tmp_path / "a.csv", GOOD + BAD)}, str(tmp_path / "landing")
    rows = load_exports(spark, given, table).orderBy("transaction_time").collect()
    assert len(rows) == 4 and len({r.id for r in rows}) == 4 and len({r.external_id for r in rows}) == 3
    assert [r.destination_account for r in rows] == ['M "x", y', "line\r\nbreak", None, None]
    assert rows[1].transaction_type == " transfer " and rows[1].is_fraud and str(rows[0].amount) == "0.13"
    assert rows[1].features_json == (
        '{"oldbalanceOrg":null,"newbalanceOrig":null,"oldbalanceDest":null,"newbalanceDest":null,"isFlaggedFraud":0}'
    )
    assert sorted(r.reason for r in quarantined(spark, table).collect()) == ["bad_amount", "bad_label", "unreadable"]

    assert load_exports(spark, given, table).count() == 4
    assert quarantined(spark, table).count() == 3
    more = {"paysim": export(tmp_path / "b.csv", GOOD + GOOD[3:] + ["9,DEBIT,2.0,C9,1.0,0.0,M1,0.0,0.0,0,0"])}
    assert load_exports(spark, more, table).count() == 6


def test_only_rejected_rows_carry_their_record(spark, tmp_path):
    rows = to_landing(read_export(spark, export(tmp_path / "a.csv", GOOD + BAD), "paysim"), "paysim").collect()
    assert len(rows) == 7 and all((r.reason is None) == (r.record is None) for r in rows)


def test_export_columns_may_be_moved_but_not_changed(spark, tmp_path):
    moved = export(tmp_path / "moved.csv", ["0,C1,1"], "isFraud,nameOrig,step")
    with pytest.raises(SchemaMismatch, match="amount"):
        read_export(spark, moved, "paysim")
    names = WALLET_COLUMNS[::-1]
    turned = export(tmp_path / "turned.csv", [",".join(r.split(",")[::-1]) for r in GOOD[2:]], ",".join(names))
    rows = read_export(spark, turned, "paysim", first_rows=1).collect()
    assert len(rows) == 1 and (rows[0].step, rows[0].type, rows[0].nameOrig) == (3, "DEBIT", "C3")
