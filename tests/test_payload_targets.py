"""Target extraction from journal payloads; every payload here, broken ones included, is made up."""

from pyspark.sql import functions as F

from deskmetrics.functions.xml import payload_problem, with_targets
from tests.builders import g, payload

A, B = g("a"), g("b")


def targets(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, p STRING")
    found = with_targets(df, "p").select("i", "fragment_1", "fragment_2")
    return [(r[1], r[2]) for r in found.orderBy("i").collect()]


def test_separate_parameters_with_a_fragmentless_one_between(spark):
    text = (
        f"<parameters><JournalEntryParameterBase><FragmentIds><fragmentId>{A}</fragmentId></FragmentIds>"
        "</JournalEntryParameterBase><JournalEntryParameterBase><Comment>note</Comment></JournalEntryParameterBase>"
        f"<JournalEntryParameterBase><FragmentIds><fragmentId>{B}</fragmentId></FragmentIds>"
        "</JournalEntryParameterBase></parameters>"
    )
    assert targets(spark, [text]) == [(A, B)]


def test_one_fragment_list_and_declaration_and_upper_case(spark):
    decl = '<?xml version="1.0" encoding="utf-16"?>' + payload(A.upper(), B, separate=False)
    assert targets(spark, [payload(A, B, separate=False), decl]) == [(A, B), (A, B)]


def test_single_fragment(spark):
    assert targets(spark, [payload(A)]) == [(A, None)]


def test_bad_payloads_give_nulls(spark):
    truncated = payload(A, B)[:-len("</parameters>")]
    other_root = payload(A, B).replace("parameters>", "other>")
    cases = [None, "", "plain text", truncated, other_root, "<parameters />"]
    assert targets(spark, cases) == [(None, None)] * len(cases)


def test_non_guid_first_fragment_keeps_the_second(spark):
    assert targets(spark, [payload("n/a-not-a-guid", B)]) == [(None, B)]


def test_payload_problem_reasons(spark):
    cases = [
        (None, True, False, "null_payload"),
        ("", True, False, "null_payload"),
        ("<parameters><x>", True, False, "malformed"),
        (payload(A), False, True, "missing_target"),
        (payload("n/a", B), True, False, "not_guid"),
        (payload(A, B), True, True, None),
    ]
    df = spark.createDataFrame([(i, c[0], c[1], c[2]) for i, c in enumerate(cases)], "i INT, p STRING, a BOOLEAN, b BOOLEAN")
    got = [r[0] for r in df.orderBy("i").select(payload_problem(F.col("p"), F.col("a"), F.col("b"))).collect()]
    assert got == [c[3] for c in cases]


def test_only_comments_and_white_space_may_surround_the_root(spark):
    good = ["<!-- note -->" + payload(A), '<?xml version="1.0"?>\n<!-- a --><!-- b -->\n' + payload(A) + "\n<!-- end -->\n"]
    bad = [payload(A) + "trailing text", payload(A) + payload(B), payload(A) + "<!-- note --><more/>"]
    assert targets(spark, good + bad) == [(A, None)] * 2 + [(None, None)] * 3
    df = spark.createDataFrame([(i, text) for i, text in enumerate([*good, *bad, "  "])], "i INT, p STRING")
    reasons = df.orderBy("i").select(payload_problem(F.col("p"), F.lit(True), F.lit(False))).collect()
    assert [r[0] for r in reasons] == [None] * 2 + ["malformed"] * 4


def test_asides_of_well_formed_payloads_do_not_matter(spark):
    good = [
        payload(A) + "<?done yes?>",
        "<!DOCTYPE parameters>" + payload(A),
        "<!DOCTYPE parameters [<!ELEMENT parameters ANY>]>\n" + payload(A),
        payload(A).replace("<JournalEntry", "<!-- no </parameters> here --><JournalEntry", 1),
        payload(A).replace("</parameters>", "</parameters >"),
    ]
    bad = ["<parameters/> junk fragmentId", "<parameters /><parameters/>", payload(A) + "<!-- open"]
    assert targets(spark, good + bad) == [(A, None)] * len(good) + [(None, None)] * len(bad)
    df = spark.createDataFrame([(i, text) for i, text in enumerate(good + bad)], "i INT, p STRING")
    reasons = df.orderBy("i").select(payload_problem(F.col("p"), F.lit(True), F.lit(False))).collect()
    assert [r[0] for r in reasons] == [None] * len(good) + ["malformed"] * len(bad)
