"""Exposure over time, across registry changes and within one area; ranking by
operator; delivery reports and resolved operators."""

import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linepack.plans import exposure, lenient, registry, risk, run_report, strict
from linepack.sources.tables import read_table


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_history_adds_up_to_the_links(spark, folder):
    got = defaultdict(int)
    for r in exposure.segment_exposure_history(spark, folder).collect():
        assert r.decade % 10 == 0 and r.failures > 0
        got[r.pipeline_id] += r.failures
    wells = lenient.clean_wells(read_table(spark, folder, "well_failures_raw"))
    segments = lenient.clean_segments(read_table(spark, folder, "segments_raw"))
    dated = risk.link_failures_of(segments, wells.filter(F.col("detection_date").isNotNull()))
    assert got == {r.pipeline_id: r.nearby_failures for r in dated.collect() if r.nearby_failures}


def test_expected_exposure_uses_the_share_of_each_cell(spark, folder):
    linked = risk.linked_segments(spark, folder).filter("nearby_failures is not null").collect()
    cells, groups = defaultdict(list), defaultdict(list)
    for r in linked:
        cells[r.lat // 0.5, r.lon // 0.5].append(r.nearby_failures > 0)
    for r in linked:
        cell = cells[r.lat // 0.5, r.lon // 0.5]
        groups[r.material, r.environment].append((r.nearby_failures > 0, sum(cell) / len(cell)))
    rows = exposure.material_risk_adjusted_for_place(spark, folder).collect()
    assert len(rows) == len(groups)
    for r in rows:
        own = groups[r.material, r.environment]
        expected = sum(share for _, share in own)
        assert (r.segments, r.exposed) == (len(own), sum(hit for hit, _ in own))
        assert r.expected_exposed == pytest.approx(expected)
        assert r.ratio == (pytest.approx(r.exposed / expected) if expected else None)


def test_inspection_ranking_orders_every_segment_within_its_operator(spark, folder):
    first = exposure.risk_assessment_run(spark, folder).collect()
    assert sorted(exposure.risk_assessment_run(spark, folder).collect(), key=repr) == sorted(first, key=repr)

    def down(v):
        return (v is None, -(v or 0))

    groups = defaultdict(list)
    for r in risk.linked_segments(spark, folder).collect():
        groups[r.BA_Code].append((down(r.nearby_failures), down(r.h2s_content_mol_percentage),
                                  down(r.pipe_stress_level_yield_strength), r.pipeline_id))
    expected = {(code, i + 1): row[-1] for code, rows in groups.items()
                for i, row in enumerate(sorted(rows))}
    assert {(r.BA_Code, r.inspection_rank): r.pipeline_id for r in first} == expected


def test_report_counts_each_delivery_as_a_table_of_its_own(spark, folder):
    report = {(r.delivery_seq, r.profile): r
              for r in run_report.cleaning_run_report(spark, folder).collect()}
    deliveries = read_table(spark, folder, "deliveries").orderBy("delivery_seq").collect()
    assert len(report) == 2 * len(deliveries)
    segments, wells = (read_table(spark, folder, t) for t in ("segments_raw", "well_failures_raw"))
    for d in (deliveries[0], deliveries[-1]):
        seg = segments.filter(F.col("load_seq").between(d.Segments_From, d.Segments_To))
        wel = wells.filter(F.col("load_seq").between(d.Failures_From, d.Failures_To))
        for profile, clean in (("lenient", (lenient.clean_segments, lenient.clean_wells)),
                               ("strict", (strict.prepare_segments, strict.prepare_wells))):
            r = report[d.delivery_seq, profile]
            assert (r.segments_input, r.wells_input) == (seg.count(), wel.count())
            assert (r.segments_kept, r.wells_kept) == (clean[0](seg).count(), clean[1](wel).count())
            assert r.segments_quarantined == r.segments_input - r.segments_kept
        errors = strict.strict_cast_errors_of(seg, wel).groupBy("table").agg(F.sum("rows").alias("n"))
        failed = Counter({e.table: e.n for e in errors.collect()})
        assert (r.segments_failed_casts, r.wells_failed_casts) == (failed["pipelines"], failed["wells"])


def test_lenient_report_counts_values_lost_in_kept_rows(spark):
    # Made-up rows: the second repeats the first one's licence, so its bad depth does not count.
    columns = list(lenient.WELL_COLUMNS)
    rows = [(1, 1, "007", "A", "x12", "5", "50", "n/a", "1-Mar-98", "soon", None),
            (1, 2, "007", "A", "bad", "bad", "50", "-110", "1-Mar-98", "", None)]
    raw = spark.createDataFrame(rows, ", ".join(["g int", "load_seq long", *[f"{c} string" for c in columns]]))
    assert [tuple(r[c] for c in ("g", "failed_casts"))
            for r in lenient.well_cast_failures(raw, ["g"]).collect()] == [(1, 2)]
