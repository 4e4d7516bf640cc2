"""Payload targets against Python's own XML parser on random payloads (all made up for the test)."""

import random
import re
import uuid
import xml.etree.ElementTree as ET


from deskmetrics.functions.xml import with_targets

GUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")


def _payload(rnd: random.Random) -> str:
    params = []
    for _ in range(rnd.randint(0, 4)):
        kind = rnd.random()
        if kind < 0.3:
            params.append(f"<JournalEntryParameterBase><Comment>note {rnd.randint(0, 99)} &amp; more</Comment></JournalEntryParameterBase>")
            continue
        frags = []
        for _ in range(rnd.randint(1, 3)):
            value = str(uuid.UUID(int=rnd.getrandbits(128)))
            if rnd.random() < 0.3:
                value = value.upper()
            if rnd.random() < 0.1:
                value = "n/a-" + value[:8]
            frags.append(f"<fragmentId>{value}</fragmentId>")
        if rnd.random() < 0.5:
            body = "<FragmentIds>" + "".join(frags) + "</FragmentIds>"
        else:
            body = "".join(f"<FragmentIds>{f}</FragmentIds>" for f in frags)
        params.append(f"<JournalEntryParameterBase>{body}</JournalEntryParameterBase>")
    text = "<parameters>" + "".join(params) + "</parameters>"
    if rnd.random() < 0.3:
        text = '<?xml version="1.0" encoding="utf-16"?>' + text
    if rnd.random() < 0.2:
        text = text[: rnd.randint(0, len(text) - 1)]
    return text


def _expected(text: str):
    try:
        root = ET.fromstring(text.replace('encoding="utf-16"', ""))
    except ET.ParseError:
        return None, None
    if root.tag != "parameters":
        return None, None
    found = [f.text or "" for f in root.findall("./JournalEntryParameterBase/FragmentIds/fragmentId")]

    def pick(i):
        if i >= len(found):
            return None
        v = found[i].strip()
        return v.lower() if GUID.match(v) else None

    return pick(0), pick(1)


def test_targets_match_a_reference_parser(spark):
    rnd = random.Random(20240901)
    texts = [_payload(rnd) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(texts)), "i INT, solution_params STRING")
    got = {r.i: (r.fragment_1, r.fragment_2) for r in with_targets(df).select("i", "fragment_1", "fragment_2").collect()}
    for i, text in enumerate(texts):
        assert got[i] == _expected(text), text
