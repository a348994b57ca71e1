"""Feed line validation: every rejection reason, literal number text, and the laws that
accepted and quarantined lines cover every line exactly once."""

import json

import pytest
from vulnscope.sources.feed_lines import check_line, parse_feed_lines, quarantine_feed_lines

# Made-up feed lines for the test, one per case.
GOOD = {"cve_id": " CVE-1 ", "vendor_project": "V", "vulnerability_name": "N", "date_added": "2024-02-29",
        "affected_products": [{"product": "P", "versions": [{"version": "1.0", "less_than": "2.0"}]}],
        "extra": {"ignored": True}}
CASES = [
    (json.dumps(GOOD), None),
    ('{"cve_id": "CVE-2", "affected_products": [{"product": "P", "versions": [{"version": 7.10, "less_than": 8}]}]}', None),
    ('{"cve_id": "CVE-3", "vendor_project": 12.50}', None),
    ('{"cve_id": "CVE-4", "affected_products": null, "date_added": null}', None),
    ('{"cve_id": "CVE-5", "affected_products": [{"product": null}]}', None),
    ("", "malformed"),
    ("   ", "malformed"),
    ('{"cve_id": "CVE-6", "vendor_project": "V"', "malformed"),
    ("[1, 2]", "malformed"),
    ('"just text"', "malformed"),
    ('{"cve_id": NaN}', "malformed"),
    ('{"vendor_project": "V"}', "missing_cve_id"),
    ('{"cve_id": null}', "missing_cve_id"),
    ('{"cve_id": 5}', "missing_cve_id"),
    ('{"cve_id": "   "}', "missing_cve_id"),
    ('{"cve_id": "CVE-7", "affected_products": {"product": "P"}}', "bad_affected_products"),
    ('{"cve_id": "CVE-8", "affected_products": [{"product": "P", "versions": {"version": "1"}}]}', "bad_affected_products"),
    ('{"cve_id": "CVE-9", "affected_products": [{"product": ["P"]}]}', "bad_affected_products"),
    ('{"cve_id": "CVE-10", "affected_products": [{"versions": [{"less_than": true}]}]}', "bad_affected_products"),
    ('{"cve_id": "CVE-11", "affected_products": ["P"]}', "bad_affected_products"),
    ('{"cve_id": "CVE-12", "date_added": "03/15/2024"}', "bad_date_added"),
    ('{"cve_id": "CVE-13", "date_added": "2023-02-30"}', "bad_date_added"),
    ('{"cve_id": "CVE-14", "date_added": 20240101}', "bad_date_added"),
    ('{"cve_id": "CVE-15", "vulnerability_name": true}', "bad_field"),
    ('{"cve_id": "CVE-16", "product": {"a": 1}}', "bad_field"),
    ('{"cve_id": "CVE-17", "affected_products": {"x": 1}, "date_added": "bad"}', "bad_affected_products"),
]


@pytest.mark.parametrize("line,reason", CASES)
def test_check_line_reason(line, reason):
    assert check_line(line)[0] == reason


def test_parsed_values_keep_text(spark):
    df = spark.createDataFrame([("f", i + 1, line) for i, (line, _) in enumerate(CASES)],
                               "file_name string, line_no bigint, line string")
    parsed = {r.line_no: r for r in parse_feed_lines(df).collect()}
    quarantined = {r.line_no: r.reason for r in quarantine_feed_lines(df).collect()}
    assert set(parsed) | set(quarantined) == set(range(1, len(CASES) + 1))
    assert not set(parsed) & set(quarantined)
    assert parsed[1].cve_id == " CVE-1 " and str(parsed[1].date_added) == "2024-02-29"
    assert parsed[2].affected_products[0].versions[0].asDict() == {"version": "7.10", "less_than": "8"}
    assert parsed[3].vendor_project == "12.50"
    assert parsed[4].affected_products is None and parsed[4].date_added is None
    assert parsed[5].affected_products[0].product is None
    assert parsed[5].affected_products[0].versions is None
    assert quarantined[6] == "malformed"
