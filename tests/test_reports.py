"""Report operators against brute-force statements of their rules."""

import math
import os
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from benefit_audit.functions.formatting import format_amount, format_reais, period_tag, report_date_text
from benefit_audit.operators import reports, trends
from benefit_audit.operators.matching import classify, difference
from benefit_audit.plans import jobs
from benefit_audit.schemas import MONEY

from .conftest import data_dir

cents = st.integers(min_value=-10_000_000, max_value=10_000_000)


def python_status(billed, expected, tol=Decimal("0.05")):
    diff = (billed - expected).quantize(Decimal("0.0001"), rounding=ROUND_HALF_EVEN)
    if abs(diff) <= tol:
        return "OK"
    if expected == 0:
        return "INVOICE_ONLY"
    if billed == 0:
        return "LEDGER_ONLY"
    return "VALUE_MISMATCH"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(cents, cents, st.integers(0, 3)), min_size=1, max_size=40))
def test_classification_follows_the_ordered_rules(spark, pairs):
    # Amounts in hundredths of a cent, with exact zeros mixed in.
    data = [
        (Decimal(b) / 10000 if z != 1 else Decimal(0), Decimal(e) / 10000 if z != 2 else Decimal(0))
        for b, e, z in pairs
    ]
    df = spark.createDataFrame([(str(b), str(e)) for b, e in data], "b string, e string").select(
        F.col("b").cast(MONEY).alias("b"), F.col("e").cast(MONEY).alias("e")
    )
    out = df.select(classify(difference(F.col("b"), F.col("e")), F.col("e"), F.col("b"), F.lit(Decimal("0.05")))).collect()
    assert [r[0] for r in out] == [python_status(b, e) for b, e in data]


def test_tolerance_sensitivity_is_monotonic_and_matches_summary(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    results = jobs.reconcile_cycles(spark, folder)
    sens = defaultdict(dict)
    for r in reports.tolerance_sensitivity(results).collect():
        sens[(r.run_id, r.supplier_id)][r.tolerance] = r.ok_count
    summary = {(r.run_id, r.supplier_id): r.ok_count for r in reports.supplier_summary(results).collect()}
    assert set(sens) == set(summary)
    for key, by_tol in sens.items():
        ordered = [by_tol[t] for t in sorted(by_tol)]
        assert ordered == sorted(ordered)
        assert by_tol[Decimal("0.0500")] == summary[key]


def test_largest_divergences_rank_with_ties(spark):
    rng = random.Random(7)
    rows = [
        ("r1", s, i, None, None, Decimal(0), Decimal(0), Decimal(rng.choice([-3, 1, 2, 2, 5, 5, 5, 8])), "VALUE_MISMATCH")
        for s in ("a", "b")
        for i in range(300)
    ]
    df = spark.createDataFrame(
        rows,
        "run_id string, supplier_id string, employee_id bigint, employee_name string, covered_lives bigint, "
        "expected_deduction decimal(24,8), billed_deduction decimal(24,8), difference decimal(24,8), status string",
    )
    got = Counter((r.supplier_id, r.rank, r.employee_id) for r in reports.largest_divergences(df, n=20, spread=8).collect())
    want = Counter()
    for s in ("a", "b"):
        mine = [r for r in rows if r[1] == s]
        for r in mine:
            rank = 1 + sum(1 for o in mine if abs(o[7]) > abs(r[7]))
            if rank <= 20:
                want[(s, rank, r[2])] += 1
    assert got == want


def test_display_formats(spark):
    df = spark.createDataFrame(
        [("129.575", "-80", "0.004")], "a string, b string, c string"
    ).select(*[F.col(c).cast(MONEY).alias(c) for c in "abc"], F.to_date(F.lit("2026-03-07")).alias("d"))
    r = df.select(
        format_reais(F.col("a")),
        format_reais(F.col("b"), signed=True),
        format_amount(F.col("c"), signed=True),
        format_amount(F.col("b"), signed=True),
        report_date_text(F.col("d")),
        period_tag(F.col("d")),
    ).first()
    assert tuple(r) == ("R$ 129.58", "R$ -80.00", "+0.00", "-80.00", "07/03/2026", "032026")


def test_sketches_stay_within_their_bounds(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    loaders = jobs.Workspace(spark, folder).all_loaders
    exact = Counter()
    seen = set()
    values = defaultdict(list)
    for r in loaders.collect():
        key = (r.supplier_id, r.run_id[-6:])
        who = (r.run_id.rsplit("_", 1)[0], r.employee_id)
        if (key, who) not in seen:
            seen.add((key, who))
            exact[key] += 1
        values[r.supplier_id].append(float(r.billed_deduction))
    for r in trends.approx_distinct_employees(loaders).collect():
        n = exact[(r.supplier_id, r.period)]
        if n < 100:
            assert r.employees_estimate == n
        assert abs(r.employees_estimate - n) <= 0.05 * n
    for r in trends.approx_deduction_quantiles(loaders).collect():
        vals = sorted(values[r.supplier_id])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_spot_check_sample_size_and_repeatability(spark):
    folder = os.path.join(data_dir(), "sf0.1")
    results = jobs.reconcile_cycles(spark, folder)
    first = reports.spot_check_sample(results, 0.01, seed=3)
    again = reports.spot_check_sample(results, 0.01, seed=3)
    a = Counter(tuple(r) for r in first.collect())
    assert a == Counter(tuple(r) for r in again.collect())
    ok = Counter(r.supplier_id for r in results.where("status = 'OK'").select("supplier_id").collect())
    kept = Counter(r[1] for r in a.elements())
    for s, n in ok.items():
        assert abs(kept[s] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 3
