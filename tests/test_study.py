"""The whole-study job reads the typed tables it writes; its results equal
the study computed straight from the raw tables."""

from __future__ import annotations

import math
import os

from cohortlab.plans.report import cohort_study, study_results_table


def test_whole_study_from_typed_tables_matches_raw(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    written = {(r.section, r.subject, r.statistic): r.value for r in cohort_study(spark, folder).collect()}
    direct = {(r.section, r.subject, r.statistic): r.value for r in study_results_table(spark, folder).collect()}
    assert written.keys() == direct.keys()
    assert {"fences", "tests", "cohort_sizes", "fit_overall", "fit_by_season", "top_coefficients"} <= {k[0] for k in written}
    for k, v in written.items():
        w = direct[k]
        assert (v is None and w is None) or math.isclose(v, w, rel_tol=1e-9, abs_tol=1e-12), (k, v, w)
