"""Quality, personal data, packing, shards, leaks, archive and URL rules; all texts, URLs and secrets here are made up."""

import datetime as dt
import glob
import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from deskmetrics import storage
from deskmetrics.llm import archive, shards, url_rules
from deskmetrics.llm.decontamination import FEATURES, _words, find_leaks, latent_vectors
from deskmetrics.llm.packing import pack_documents, piece_lengths
from deskmetrics.llm.personal_data import KINDS, base_spans, find_personal_data, luhn, mask_personal_data
from deskmetrics.llm.quality import judge_quality
from deskmetrics.llm.tokens import TokenIds, default_tokenizer

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (4, "one two"), (None, "a b c a b c"), (5, "x " * 5000), (6, "é 中文 <|endoftext|> 😀")]


def test_quality_counts_match_plain_python(corpus):
    rng = random.Random(1)
    rows = ODD + [(i, "".join(rng.choice(["a ", "b ", "#x ", "é\n", "same line\n", "\t"]) for _ in range(60))) for i in range(10, 30)]
    want = []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        again = {j + k for j, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)} if len(words) < 1000 else set(range(len(words)))
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        want.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again), failed))
    got = [tuple(row)[:7] for row in judge_quality(corpus(rows)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_quality_rejects_symbol_noise_and_keeps_prose(corpus):
    rng = random.Random(2)
    prose = [(i, " ".join(f"word{rng.randint(0, 999)}" for _ in range(80))) for i in range(400)]
    noise = [(i, " ".join(f"w{rng.randint(0, 999)}$$$" for _ in range(80))) for i in range(1000, 1040)]
    verdicts = {row.doc_id: row.kept for row in judge_quality(corpus(prose + noise)).collect()}
    assert all(verdicts[i] for i, _ in prose) and not any(verdicts[i] for i, _ in noise)


def test_fixed_patterns_match_plain_regular_expressions():
    rng = random.Random(3)
    plain = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    for letters in ("a1@.-_ é", "0123.25 5", "+1 ()-.9", "4111 -15"):
        for _ in range(2000):
            text, want = "".join(rng.choice(letters) for _ in range(rng.randint(0, 40))), []
            for kind, pattern in enumerate(plain):
                for match in re.finditer(pattern, text):
                    digits = re.sub("[^0-9]", "", match[0])
                    good = (True, kind != 1 or all(int(part) <= 255 for part in match[0].split(".")), 14 <= len(digits) <= 19 and luhn(digits), 10 <= len(digits) <= 15)
                    if good[kind]:
                        want.append((match.start(), kind, match.end()))
            assert base_spans(text) == [(KINDS[kind], start, end) for start, kind, end in sorted(want)], text


def test_classifier_adds_secrets_and_masks_them(corpus):
    rng = random.Random(4)
    secrets = [(i, f'the token = "{rng.getrandbits(160):040x}" of page {i % 90} and 12 more') for i in range(100, 400)]
    rows = secrets + [(90, "write to a.b@example.com or +1 (555) 010-9999"), (91, "chapter 12, page 30, 5 items"), *ODD]
    found = {row.doc_id: [span.kind for span in row.spans] for row in find_personal_data(corpus(rows)).collect()}
    assert found[90] == ["email", "phone"] and found[91] == []
    assert sum(found[i] == ["secret"] for i, _ in secrets) >= 285
    masked = mask_personal_data(corpus(rows))
    assert masked.columns == corpus(rows).columns and masked.count() == len(rows)
    assert masked.where("doc_id = 90").first().text == "write to [EMAIL] or [PHONE]"


def test_introduced_passwords_without_digits_are_masked(corpus):
    # All credentials here are made up for the test.
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(12)) for _ in range(60)]
    rows = [(i, f"password: {word} and more") for i, word in enumerate(words)]
    rows += [(100 + i, f'the token = "{rng.getrandbits(160):040x}" of page {i % 90} and 12 more') for i in range(100)]
    rows += [(300, "login='correcthorse'"), (301, "he said: correcthorse"), (302, "the password = = "), (303, "password:")]
    texts = {row.doc_id: row.text for row in mask_personal_data(corpus(rows)).collect()}
    assert all(texts[i] == "password: [SECRET] and more" for i in range(60))
    assert texts[300] == "login='[SECRET]'" and all(texts[i] == dict(rows)[i] for i in (301, 302, 303))


def test_ids_equal_those_of_the_tokenizer():
    path, rng = default_tokenizer(), random.Random(5)
    own, theirs = TokenIds(path), Tokenizer.from_file(path)
    for _ in range(1500):
        text = "".join(rng.choice([" ", "\n", "a", "é", "12", "!!", "'s", "  ", "中", "<|endoftext|>", "😀", "\x85"]) for _ in range(rng.randint(0, 12)))
        assert own(text).tolist() == theirs.encode(text, add_special_tokens=False).ids, text


def test_pieces_give_every_document_back(corpus):
    assert piece_lengths(5000) == [2048, 2048, 512, 256, 128, 8] and piece_lengths(1) == [1]
    pieces = pack_documents(corpus(ODD), longest=64, with_ids=True).collect()
    assert sorted(p.sequence_id for p in pieces) == list(range(len(pieces)))
    assert all(p.length & (p.length - 1) == 0 and p.ids_crc32 == zlib.crc32(p.token_ids) for p in pieces)
    encode = TokenIds(default_tokenizer())
    own = b"".join(bytes(p.token_ids) for p in sorted((p for p in pieces if p.doc_id == 5), key=lambda p: p.start))
    assert np.frombuffer(own, "<u4").tolist() == [*encode(dict(ODD)[5]).tolist(), 1]


def test_shards_hold_every_token_once_in_permuted_slots(spark, corpus):
    folder = storage.new_run_folder(spark, "test-shards")
    rows = sorted(shards.write_shards(corpus(ODD).coalesce(1), folder, length=64, per_shard=8).collect(), key=lambda r: r.slot)
    assert [r.slot for r in rows] == list(range(len(rows))) and all(r.byte_offset == r.slot % 8 * 129 and r.shard == r.slot // 8 for r in rows)
    read = {(r.shard, r.byte_offset): bytes(r.ids) for r in shards.read_shards(spark, folder, length=64).collect()}
    encode, counts = TokenIds(default_tokenizer()), np.zeros(50257, int)
    whole = {i: np.append(encode(text or ""), 50256) for i, text in ODD}
    for row in rows:
        (path,) = glob.glob(f"{folder.removeprefix('file:')}/shards/shard={row.shard}/part-*")
        with open(path, "rb") as file:
            file.seek(row.byte_offset)
            ids = file.read(128)
        assert len(ids) == 128 and ids == read[row.shard, row.byte_offset]
        tokens = np.frombuffer(ids, "<u2")
        if len(row.documents) == 1:  # a sequence from within one document is a part of that document's ids
            assert tokens[: row.n_tokens].tobytes() in whole[row.documents[0]].astype("<u2").tobytes()
        if 5 not in row.documents:  # the sequence holds its documents one after another
            assert np.concatenate([whole[i] for i in row.documents]).astype("<u2").tobytes().find(tokens[: row.n_tokens].tobytes()) >= 0
        counts += np.bincount(tokens[: row.n_tokens], minlength=50257)
    want = np.bincount(np.concatenate([np.append(encode(text or ""), 50256) for _, text in ODD]).astype(int), minlength=50257)
    assert (counts == want).all()
    for total in (1, 2, 7, 1000):
        slots = spark.range(total).select(shards.slot(F.col("id"), total, 9).alias("s")).collect()
        assert sorted(r.s for r in slots) == list(range(total))


def test_slots_are_found_in_few_steps_just_above_a_power_of_four(spark):
    total = 4**6 + 1
    slots = spark.range(total).select(shards.slot(F.col("id"), total, 9, steps=24).alias("s")).collect()
    assert sorted(r.s for r in slots) == list(range(total))


def test_pipeline_ends_with_the_sequences_themselves(spark, corpus):
    pieces = corpus_pipeline.pack(spark, corpus(ODD), "").collect()
    assert all(len(p.token_ids) == 4 * p.length for p in pieces)


def test_reworded_items_are_found_and_clean_texts_are_not(spark, corpus):
    rng = random.Random(6)
    make = lambda n: [f"w{int(rng.paretovariate(0.4)) % 5000}x" for _ in range(n)]
    items = [(i, " ".join(make(36))) for i in range(8)] + [(90, None), (91, " ")]
    rows = [(i, " ".join(make(300))) for i in range(80)]
    for i in range(8):  # every ninth word is another one
        words = [f"other{j}" if j % 9 == 4 else word for j, word in enumerate(items[i][1].split())]
        rows.append((100 + i, " ".join(make(50) + words + make(40))))
    benchmark = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    found = {(r.doc_id, r.item_id) for r in find_leaks(corpus(rows + ODD), benchmark, items_at_once=5).collect()}
    assert len(found & {(100 + i, i) for i in range(8)}) >= 7 and all(doc >= 100 for doc, _ in found)


def test_copied_items_are_found_among_rarer_words(spark, corpus):
    rng = random.Random(7)
    common = [f"c{i}" for i in range(40)]
    items = [(i, " ".join(rng.choice(common) for _ in range(15))) for i in range(10)]
    rows = [(i, " ".join(rng.choice(common) for _ in range(200))) for i in range(100)]
    rows += [(100 + i, " ".join([*(f"rare{i}x{j}" for j in range(25 + i)), text, *(f"rare{i}y{j}" for j in range(40))])) for i, text in items]
    found = {(r.doc_id, r.item_id) for r in find_leaks(corpus(rows), spark.createDataFrame(items, "item_id BIGINT, text STRING")).collect()}
    assert {(100 + i, i) for i in range(10)} <= found


def test_latent_space_covers_all_passages(corpus):
    # Most passages start and end with the same word; the two other topics must still have their directions.
    topics = [[f"{name}{i}" for i in range(40)] for name in "ab"]
    rng = random.Random(8)
    rows = [(i, " ".join(["the", *(f"n{rng.randint(0, 99)}" for _ in range(30)), "the"])) for i in range(1500)]
    rows += [(2000 + i, " ".join(rng.choice(topics[i % 2]) for _ in range(32))) for i in range(200)]
    vectors = latent_vectors(corpus(rows), "doc_id", "text", 32, np.ones(FEATURES, np.float32), 16)
    words = [_words(pa.array([" ".join(topic)]))[0] % FEATURES for topic in topics]
    a, b = (vectors[own.astype(int)].sum(axis=0) for own in words)
    assert min(np.linalg.norm(a), np.linalg.norm(b)) > 3 and abs(a @ b) < 0.3 * np.linalg.norm(a) * np.linalg.norm(b)


def test_archive_gives_every_page_back(spark):
    long = "long body é " * 20
    rows = [(3, "http://a/1", long), (1, "http://a/2", long), (2, None, "short"), (4, "u\r\nv", "short"), (5, "x", None), (None, "y", long), (6, "z", "")]
    folder = storage.new_run_folder(spark, "test-archive")
    archive.write_archive(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING"), folder)
    records = archive.read_records(spark, folder).collect()
    assert sorted([(r.id, bytes(r.payload).decode()) for r in records], key=str) == sorted([(i, body or "") for i, _, body in rows], key=str)
    kinds = {r.id: (r.record_type, r.refers_to) for r in records}
    assert kinds == {3: ("revisit", 1), 1: ("response", None), None: ("revisit", 1), **{i: ("response", None) for i in (2, 4, 5, 6)}}
    assert spark.read.parquet(f"{folder}/payloads").count() == 3

    whole, named = [bytes(r.record) for r in archive.whole_records(spark, folder).collect()], set()
    for record in whole:
        head, rest = record.split(b"\r\n\r\n", 1)
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and {"WARC-Record-ID", "WARC-Date", "WARC-Type", "WARC-Target-URI", "Content-Length"} <= set(fields)
        assert ("WARC-Profile" in fields) == ("WARC-Refers-To" in fields) == (fields["WARC-Type"] == "revisit")
        dt.datetime.strptime(fields["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ")
        block = rest[: int(fields["Content-Length"])]
        assert rest == block + b"\r\n\r\n"
        assert fields["WARC-Type"] == "revisit" or fields["WARC-Payload-Digest"] == "sha256:" + hashlib.sha256(block).hexdigest()
        named.add(fields["WARC-Record-ID"])
    assert len(named) == len(rows)


def test_token_ids_beyond_16_bits_are_refused(spark, corpus):
    with pytest.raises(Exception, match="16 bits"):
        shards.write_shards(corpus(ODD), storage.new_run_folder(spark, "test-shards"), end_id=70000)


def test_listed_rules_and_mined_rules(spark):
    urls = {
        1: ("http://WWW.Example.NET/en/1?q#f", "www.example.net", "/en/1", "example.net/en/", "allow"),
        2: ("http://x.net/", "x.net", "/", "net/", "block"),
        3: ("http://notnet/", "notnet", "/", None, "allow"),
        4: (None, "", "", None, "allow"),
        5: ("no scheme", "", "", None, "allow"),
        6: ("http://a.example.com/de/x://y", "a.example.com", "/de/x://y", "example.com/de/", "block"),
    }
    spam = [(i, f"http://spam{i % 2}.com/win/{i}") for i in range(100, 140)] + [(i, f"http://good.com/win/{i}") for i in range(200, 240)]
    pages = spark.createDataFrame([(i, row[0]) for i, row in urls.items()] + spam, "page_id BIGINT, url STRING")
    labels = spark.createDataFrame([(i, i < 200) for i, _ in spam if i % 4] + [(3, None)], "page_id BIGINT, blocked BOOLEAN")
    got = {r.page_id: r for r in url_rules.judge_urls(pages, labels, min_support=0.1).collect()}
    for i, (_, *want) in urls.items():
        assert [got[i].host, got[i].path, got[i].rule, got[i].verdict] == want
    assert all(got[i].verdict == ("block" if i < 200 else "allow") for i, _ in spam)
