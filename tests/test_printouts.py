"""Printout sections up to their real end, and publishing of parsed audit sources. The printouts are made up for the tests."""

import random
import re

import pytest
from telcolens.operators import signalling
from telcolens.plans import signalling_reports
from telcolens.sources.tables import read_table

INTERLEAVED = """<c7gsp;
0 1 4 201179000001 10
<c7spp:sp=all;
0 1 4 201179000002 20
3-100 NODE1
0 1 4 201179000003 30 APPENDED
0 1 4 201179000004 40
<c7gsp; 0 1 4 201179000005 50
0 1 4 201179000006 60 END 0 1 4 201179000007 70
END
<c7gsp;
0 1 4 201179000008 80"""


def test_summary_and_issue_filter_agree_with_the_reconciliation(spark, sf001):
    rows = signalling_reports.signalling_audit_run(spark, sf001).collect()
    assert rows == signalling_reports.reconcile_gt(spark, sf001).collect()
    bad = [r for r in rows if r.audit_result != "OK"]
    assert tuple(signalling_reports.gt_reconciliation_summary(spark, sf001).first()) == (len(rows), len(rows) - len(bad), len(bad))
    assert sorted(signalling_reports.filter_gt_issues(spark, sf001).collect()) == sorted(bad)
    recon = spark.createDataFrame(rows)
    for kind, part in (("missing_csv", "Audit CSV"), ("missing_huawei", "Huawei"), ("missing_ericsson", "Ericsson"), ("node_mismatch", "mismatch")):
        assert {r.gt for r in signalling.filter_gt_issues(recon, kind).collect()} == {r.gt for r in rows if part in r.audit_result}
