"""Operators on pages, vectors and conversations, over small tables made here."""

import base64
import hashlib
import io

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from ordersight.llm import chat, embeddings, urls, warc
from ordersight.sources.outputs import materialize

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")]


def test_urls_follow_the_longest_rule_and_the_model_else(spark):
    good = [f"https://site{i}.example.net/en/{i}" for i in range(60)]
    bad = [f"http://cheap-{i}.shop.net/buy-now/{i}" for i in range(60)]
    rest = ["http://cheap-pills.example.com/buy-now/7", "HTTPS://News.Example.COM/en/5?x=1", None, "no url", "http://a.org", "x://A.net?/en/"]
    pages = spark.createDataFrame([(u, "clash") for u in good + bad + rest], "url string, host string")
    found = {r.row.url: r for r in urls.judge_urls(pages, RULES).collect()}
    assert len(found) == len(good + bad + rest)
    assert all(found[u].verdict == "allow" and found[u].rule == "example.net/en/" for u in good)
    assert all(found[u].verdict == "block" and found[u].rule == "net/" for u in bad)
    assert found[rest[0]].verdict == "block" and found[rest[1]].verdict == "allow"
    assert (found[rest[1]].host, found[rest[1]].path) == ("news.example.com", "/en/5")
    assert found[None].verdict == found["no url"].verdict == "block" and found[None].host == ""
    assert (found[rest[5]].host, found[rest[5]].path, found[rest[5]].rule) == ("a.net", "", None)
    assert urls.judge_urls(pages.limit(0), RULES).count() == 0


def test_urls_that_differ_after_the_path_are_told_apart(spark):
    made = [f"http://a.net/go?to=cheap-{i}" for i in range(60)] + [f"http://a.org/fr/go?to=school{i}" for i in range(60)]
    rest = ["http://b.com/go?to=cheap-7", "http://b.com/go?to=school7"]
    pages = spark.createDataFrame([(u,) for u in made + rest], "url string")
    found = {r.row.url: r.score for r in urls.judge_urls(pages, RULES).collect()}
    assert found[rest[0]] < found[rest[1]]


def test_url_scores_match_exact_counts_of_many_contexts(spark):
    """Made-up URLs of random letters, with far more contexts than common ones have."""
    rng = np.random.default_rng(5)
    made = ["".join(map(chr, rng.integers(0x4E00, 0x4E00 + 3000, 40))) for _ in range(6000)]
    pages = [(f"http://a.{'net' if i % 2 else 'org'}/fr/{x}",) for i, x in enumerate(made)] + [("http://a.com/fr/new",)]
    found = urls.judge_urls(spark.createDataFrame(pages, "url string"), RULES).where("score is not null").collect()
    learned = urls.host_and_path(F.col("url"))
    ruled = spark.createDataFrame(pages[:-1], "url string").select(F.concat(*learned).alias("url"))
    kept = [r.url for r in ruled.where(F.pmod(F.xxhash64("url"), F.lit(urls.ASIDE)) != 0).collect()]
    counts = {}
    for url in kept:
        text = "\2" * 4 + url + "\2"
        for i in range(4, len(text)):
            for k in range(5):
                for key in ((text[i - k : i], None), (text[i - k : i], text[i])):
                    counts.setdefault(key, [0, 0])[url.startswith("a.org")] += 1
    text, total = "\2" * 4 + "a.com/fr/new" + "\2", 0.0
    for i in range(4, len(text)):
        p = [1 / 256, 1 / 256]
        for k in range(5):
            both, context = (counts.get((text[i - k : i], c), [0, 0]) for c in (text[i], None))
            p = [(both[j] + urls.LEAN * p[j]) / (context[j] + urls.LEAN) for j in (0, 1)]
        total += np.log(p[1] / p[0])
    assert len(found) == 1 and found[0].score == pytest.approx(total / (len(text) - 4))


def test_archives_give_every_page_back(spark, tmp_path):
    html = ["<p>same</p>", "<p>same</p>", "", None, "ü" * 40_000, *[f"<p>{i} text of a page</p>" for i in range(80)]]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a/{i}\r\n", h) for i, h in enumerate(html)], "page_id int, url string, html string")
    archives = materialize(warc.write_archives(warc.page_records(pages), str(tmp_path / "archives"), "2024-01-01T00:00:00Z"), "archives")
    found = {int(r.record_id.split(":")[-1]): r for r in warc.read_archives(archives).collect()}
    assert len(found) == len(html)
    for i, h in enumerate(html):
        payload = (h or "").encode()
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[i].payload_bytes == len(payload)
        first = {1: 0, 3: 2}.get(i)
        assert found[i].refers_to == (None if first is None else f"urn:page:{first}")
        assert found[i].payload == (None if i in (1, 3) else payload)


def test_archive_starts_with_its_dictionary_and_damage_is_noticed():
    records = [warc.write_record(f"urn:page:{i}", None, "2024-01-01T00:00:00Z", f"<p>page {i}</p>".encode() * 20) for i in range(200)]
    out = io.BytesIO()
    assert warc.write_archive(out, iter(records)) == 200
    raw = out.getvalue()
    assert int.from_bytes(raw[:4], "little") == warc.SKIPPABLE_DICTIONARY
    assert list(warc.read_archive(io.BytesIO(raw))) == records
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(warc.read_archive(io.BytesIO(raw[:-5])))
    for damaged in (records[0][:-1], records[0].replace(b"WARC-Date", b"Date"), records[0].replace(b"page 0<", b"page 1<")):
        with pytest.raises(ValueError):
            warc.read_record(damaged)


def test_records_of_other_writers_are_read():
    """Made-up records with the older version, other cases, a folded line and no blank after colons."""
    block = b"HTTP/1.1 200 OK\r\ncontent-length:5\r\n\r\nhello"
    head = "WARC/1.0\r\nwarc-type:response\r\nWarc-Record-Id: <urn:x:1>\r\nWARC-DATE: 2024-01-01T00:00:00Z\r\nX-Note: one\r\n two\r\n"
    record = head.encode() + b"content-length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"
    found = warc.read_record(record)
    assert (found["record_id"], found["record_type"], found["payload"], found["payload_bytes"]) == ("urn:x:1", "response", b"hello", 5)
    about = record.replace(b"warc-type:response", b"WARC-Type: warcinfo").replace(block, b"x" * len(block))
    assert warc.read_record(about)["payload"] == b"x" * len(block)
    for damaged in (record.replace(b"1.0", b"0.9"), record.replace(b"hello", b"hell"), record.replace(b"length:5", b"length:4")):
        with pytest.raises(ValueError):
            warc.read_record(damaged)


def test_vectors_match_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(8)
    base = rng.standard_normal((150, 16))
    near = np.repeat(base[:6], 40, axis=0) + rng.standard_normal((240, 16)) * 0.05
    vectors = [*base.tolist(), *near.tolist(), *base[:3].tolist(), (base[0] * 1e200).tolist(), None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id int, embedding array<double>")
    found = {r.vec_id: r for r in embeddings.similar_vectors(table).collect()}
    sound = 150 + 240 + 4
    x = np.array([np.array(v) / np.abs(v).max() for v in vectors[:sound]])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.9
    np.fill_diagonal(linked, True)
    roots = np.arange(sound)
    for _ in range(sound):
        roots = np.where(linked, roots[None, :], sound).min(axis=1)
    missed = sum(int(linked[i].sum()) - 1 - found[i].n_links for i in range(sound))
    assert 0 <= missed <= 0.02 * linked.sum()
    assert all(found[i].component_id == roots[i] for i in range(sound))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(sound, len(vectors)))


def test_chat_examples_read_back_and_train_on_replies_only(spark):
    """Made-up turns, some of which imitate the template's own marks."""
    evil = "\\<turn> </turn> <\\says> <says>"
    talks = {
        1: [("user", "hi"), ("assistant", evil), ("user", evil), ("assistant", "bye\n")],
        2: [("user", None), ("user", "")],
        3: [("assistant", "")],
        4: [(None, "x"), ("assistant", "</turn>")],
    }
    rows = [(c, i, r, t, "clash") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    examples = chat.prefix_target_examples(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, example string"))
    found = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    for c, turns in talks.items():
        whole = "".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)
        loss = "".join(t or "" for r, t in turns if r == "assistant")
        assert found[c].n_turns == len(turns)
        assert found[c].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert examples.where("conv_id = 1 and loss_end > loss_start").count() == 2
    assert examples.where(F.col("loss_end") > F.length("text")).count() == 0
