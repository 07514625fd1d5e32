"""Every section of the incident report, counted again from the enriched flows."""

from collections import Counter

from flowscope.operators import report
from flowscope.plans import run_jobs
from flowscope.session import table


def test_sections_and_document(spark, sf001, tmp_path):
    found = {}
    for r in run_jobs.incident_report(spark, sf001, out_dir=str(tmp_path)).orderBy("section", "position").collect():
        found.setdefault(r.section, []).append(tuple(r)[1:])
    flows = run_jobs.enriched(spark, sf001).select("predicted_class", "mitre_id", "tactic", "country").collect()

    def ranked(*columns, top=None):
        counts = Counter(tuple(r[c] for c in columns) for r in flows)
        return [(i, *key, n) for i, (key, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:top], 1)]
    assert [(p, item, n) for p, item, _, n, *_ in found["classes"]] == ranked("predicted_class")
    assert [(p, item, tactic, n) for p, item, tactic, n, *_ in found["techniques"]] == ranked("mitre_id", "tactic", top=10)
    assert [(p, item, n) for p, item, _, n, *_ in found["countries"]] == ranked("country", top=10)
    assert all(abs(r[4] - 100 * r[3] / len(flows)) <= 0.0501 for r in found["classes"])
    attacks = sorted({r.predicted_class for r in flows} - {"BENIGN"})
    assert [(r[0], r[1]) for r in found["recommendations"]] == list(enumerate(attacks, 1)) and all(r[5] for r in found["recommendations"])
    actions = sorted(table(spark, sf001, "audit_actions").collect(), key=lambda r: (r.ts_utc, r.id), reverse=True)[:25]
    assert [(r[1], r[2], r[6]) for r in found["operators"]] == [(a.action_type, a.target, a.ts_utc) for a in actions]
    text = (tmp_path / "incident_report.md").read_text()
    assert f"- Flows: {len(flows)}\n" in text and text.count("\n## ") == 5 and all(f"{a}, " in text for a in attacks)


def test_without_attacks(spark):
    schema = "predicted_class string, mitre_id string, tactic string, country string, severity string, advisories array<int>"
    audit = spark.createDataFrame([], "id long, ts_utc timestamp, action_type string, target string")
    for rows in ([("BENIGN", "—", "—", "Internal", "Informational", [1])], []):
        counts = report.report_counts(spark.createDataFrame(rows, schema))
        lines = report.report_tables(counts, audit)
        (only,) = lines.filter("section = 'recommendations'").collect()
        assert only.position == 1 and only.item is None and only.advice
        assert f"- Flows: {len(rows)}\n" in report.report_document("run", counts, lines)
