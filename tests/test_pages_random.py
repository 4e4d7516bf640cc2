"""Page cutoff and load audit against a plain-Python reading of the rule, on random made-up runs."""

import datetime as dt
import json
import random

from deskmetrics.sources import pages as pg
from deskmetrics.sources.tables import SCHEMAS

F0 = dt.datetime(2024, 8, 1, 12, 0, 0)


def _runs(rnd: random.Random):
    rows = []
    for b in range(40):
        n = rnd.randint(1, 6)
        pages = list(range(n))
        if rnd.random() < 0.2 and n > 2:
            pages.remove(rnd.randint(0, n - 2))  # a missing page number
        for p in pages:
            kind = rnd.random()
            if kind < 0.1:
                body = None
            elif kind < 0.15:
                body = "<html>error</html>"
            elif kind < 0.25:
                body = "[]"
            else:
                recs = [{"Id": f"{b}-{p}-{i}", "n": i} for i in range(rnd.randint(1, 3))]
                if rnd.random() < 0.2:
                    recs.append(None)
                body = json.dumps(recs, separators=(",", ":"))
            row = (f"b{b}", p, F0 + dt.timedelta(minutes=b, seconds=p), F0, F0, body)
            rows.append(row)
            if rnd.random() < 0.1:
                rows.append(row)  # a copy of the same page
    return rows


def _expected(rows):
    by_batch = {}
    for b, p, fetched, _, _, body in rows:
        by_batch.setdefault(b, {})[p] = (fetched, body)
    out = {}
    for b, pages in by_batch.items():
        stop, reason, kept = None, None, []
        for p in range(max(pages) + 1):
            if p not in pages:
                stop, reason = p, "missing"
                break
            body = pages[p][1]
            try:
                parsed = json.loads(body) if body is not None else None
            except ValueError:
                parsed = None
            if not isinstance(parsed, list):
                stop, reason = p, "failed"
                break
            if not parsed:
                stop, reason = p, "empty"
                break
            kept.append(parsed)
        records = sum(sum(isinstance(e, dict) for e in page) for page in kept)
        executed = max(f for f, _ in pages.values())
        out[b] = (stop, len(kept), records, executed, reason in ("failed", "missing"))
    return out


def test_cutoff_and_audit_match_the_rule(spark):
    rows = _runs(random.Random(7))
    df = spark.createDataFrame(rows, SCHEMAS["api_pages"])
    want = _expected(rows)
    stops = {r.batch_id: r.stop_page for r in pg.page_cutoff(df).select("batch_id", "stop_page").distinct().collect()}
    audit = {r.batch_id: r for r in pg.load_audit(df).collect()}
    assert set(audit) == set(want)
    for b, (stop, n_pages, n_records, executed, truncated) in want.items():
        a = audit[b]
        assert (a.pages_fetched, a.rows_fetched, a.executed_at, a.truncated) == (n_pages, n_records, executed, truncated), b
        if n_pages:
            assert stops[b] == stop, b
