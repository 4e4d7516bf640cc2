"""Export pages, cutoff, audit and snapshot rules on made-up page bodies."""

import datetime as dt
from deskmetrics.sources import pages as pg
from deskmetrics.sources.tables import SCHEMAS
from tests.builders import rows

F0 = dt.datetime(2024, 8, 1, 12, 0, 0)
W0, W1 = dt.datetime(2024, 7, 1), dt.datetime(2024, 8, 1)


def pages(spark, batch, bodies, start=F0):
    data = [(batch, i, start + dt.timedelta(seconds=i), W0, W1, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(data, SCHEMAS["api_pages"])


def test_clean_run(spark):
    p = pages(spark, "b1", ['[{"a":1}]', '[{"b":2}]', "[]"])
    recs = pg.kept_records(p)
    assert pg.field_names(recs) == ["a", "b"]
    assert rows(pg.load_audit(p), "pages_fetched", "rows_fetched", "truncated") == [(2, 2, False)]
    wide = pg.expand_records(recs, pg.field_names(recs))
    assert rows(wide, "page", "a", "b") == [(0, "1", None), (1, None, "2")]


def test_failed_page_cuts_the_run(spark):
    p = pages(spark, "b2", ['[{"a":1}]', None, '[{"a":3}]'])
    assert rows(pg.page_cutoff(p), "page", "stop_page") == [(0, 1)]
    assert rows(pg.load_audit(p), "pages_fetched", "rows_fetched", "truncated") == [(1, 1, True)]


def test_missing_page_number_cuts_the_run(spark):
    p = pages(spark, "b3", ['[{"a":1}]', '[{"a":2}]', '[{"a":3}]']).where("page != 1")
    assert rows(pg.page_cutoff(p), "page", "stop_page") == [(0, 1)]
    assert rows(pg.load_audit(p), "truncated") == [(True,)]


def test_elements_keep_position_and_repeats(spark):
    p = pages(spark, "b5", ['[{"x":1,"a":2}, null, {"x":1,"a":2}]'])
    assert rows(pg.page_records(p), "pos", "record") == [(0, '{"x":1,"a":2}'), (1, "null"), (2, '{"x":1,"a":2}')]
    assert rows(pg.record_fields(pg.kept_records(p))) == [("a", 2), ("x", 1)]


def test_text_after_the_array_fails_the_page(spark):
    p = pages(spark, "b6", ['[{"a":1}]', '[{"a":2}] junk', '[{"a":3}]'])
    assert rows(pg.page_cutoff(p), "page", "stop_page") == [(0, 1)]
    assert rows(pg.load_audit(p), "pages_fetched", "rows_fetched", "truncated") == [(1, 1, True)]
    assert rows(pg.page_records(p), "page", "record") == [(0, '{"a":1}'), (2, '{"a":3}')]


def test_strings_keep_their_quotes_and_are_no_records(spark):
    p = pages(spark, "b7", ['["x", "null", null, 1.5, "{\\"Id\\":1}", {"Id":2}]', "[]"])
    texts = ['"x"', '"null"', "null", "1.5", '"{\\"Id\\":1}"', '{"Id":2}']
    assert [r.record for r in pg.page_records(p).orderBy("pos").collect()] == texts
    assert rows(pg.kept_records(p), "record") == [('{"Id":2}',)]
    assert rows(pg.load_audit(p), "pages_fetched", "rows_fetched") == [(1, 1)]
