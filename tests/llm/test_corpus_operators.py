"""Corpus operators on small rows against plain Python, with odd rows among them.

All texts, addresses, numbers and insults are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tripyard.llm import languages, mixture, packing, privacy, quality_model, quality_rules, simhash, text_hashes, toxicity
from tripyard.llm.components import connected_components
from tripyard.llm.tables import spread_join
from tripyard.llm.url_templates import Rule, judged

SCHEMA = "doc_id long, text string, source string, kept string, _place string"


def documents(spark, texts, sources=None):
    """Documents numbered from 0, with extra columns whose names the operators use too."""
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, s, "extra", "extra") for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(1, 3)))
    texts = [" ".join(word() for _ in range(draw.choice([1, 4, 30, 200]))) for _ in range(40)]
    return [*texts, None, "", " \n\t ", "A B C a b c A B C", texts[0], texts[0], texts[3] + " end", "x" * 70_000, "🙂 ok\n\n🙂 ok"]


def test_quality_measures_match_plain_counts(spark, odd_texts):
    rows = quality_rules.judged(documents(spark, odd_texts)).select("doc_id", "kept", "_rules").collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        text = odd_texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.split()]
        got = row._rules
        assert (got.n_words, got.word_chars) == (len(words), sum(map(len, words)))
        assert (got.n_dup_lines, got.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert row.kept == "extra"


def test_boilerplate_lines_go_and_depleted_documents_fail(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    menu = " ".join(f"menu{k}" for k in range(50))
    texts = [f"{own(i)}\n{menu.upper() if i % 2 else menu}" for i in range(30)] + [f"{menu}\nlittle {i}" for i in range(5)]
    judged_rows = quality_rules.judged(documents(spark, texts), max_share=0.1, min_documents=10).collect()
    rows = {r.doc_id: r._rules for r in judged_rows}
    kept_texts = {r.doc_id: r._kept_text for r in judged_rows}
    assert all(rows[i].kept and kept_texts[i] == own(i) for i in range(30))
    assert not any(rows[i].kept for i in range(30, 35))


def test_lines_of_many_documents_are_boilerplate_in_a_large_source(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    texts = [f"{own(i)}\nAll rights reserved" if i < 1100 else own(i) for i in range(1200)]
    rows = quality_rules.judged(documents(spark, texts), max_share=0.95).select("doc_id", "_kept_text").collect()
    assert len(rows) == 1200 and all(r._kept_text == own(r.doc_id) for r in rows)


def test_no_join_broadcasts_repeated_rows(spark, tmp_path):
    spark.range(2000).withColumn("few", F.col("id") % 7).write.parquet(str(tmp_path / "left"))
    spark.range(5).select(F.col("id").alias("few"), F.lit("x").alias("found")).write.parquet(str(tmp_path / "right"))
    left, right = (spark.read.parquet(str(tmp_path / side)) for side in ("left", "right"))
    joined = spread_join(left, right, ["few"], F.col("id"))
    assert joined.where("found = 'x'").count() == sum(i % 7 < 5 for i in range(2000)) and joined.count() == 2000
    lines = [f"line {i % 3}\nown {i}" for i in range(60)]
    for plan in (joined, quality_rules.judged(documents(spark, lines), max_share=0.1, min_documents=10).select("doc_id", "_rules")):
        shown = plan._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastExchange" not in shown or "explode(" not in shown


def test_near_duplicates_match_all_pairs(spark, odd_texts):
    prints = [simhash.fingerprint(t or "", 3) for t in odd_texts]
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    rows = simhash.near_duplicates(documents(spark, odd_texts), 3, 2).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in rows} == dict(enumerate(zip(prints, group)))
    kept = simhash.deduplicated(documents(spark, odd_texts), 3, 2).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(group))


def test_every_close_pair_shares_an_anchor():
    draw = np.random.default_rng(1)
    words = draw.integers(0, 2**63, 300, dtype=np.uint64)
    for flips in (0, 1, 2):
        others = words.copy()
        for i in range(len(words)):
            for bit in draw.choice(64, flips, replace=False):
                others[i] ^= np.uint64(1) << np.uint64(bit)
        assert all(set(a) & set(b) for a, b in zip(simhash.anchors(words, 2), simhash.anchors(others, 2)))


def test_long_chains_form_one_component(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


PRIVATE = [
    "mail a.b@c-d.example.org_x@y.example.com now", "at 10.0.0.255, not 10.0.0.256 or 1.2.3.4.5", "4111 1111 1111 1111 and 4111-1111-1111-1112",
    "call +1 (555) 010-9999 or +12 3", None, "", "é 🙂 x@example.com 🙂 x@example.com", "1" * 5000 + "a" * 5000 + "@",
]


def test_private_data_matches_plain_patterns(spark):
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def passes(kind, value):
        digits = [int(d) for d in re.sub("[^0-9]", "", value)]
        luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(x) < 256 for x in value.split(".")), "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]

    rows = privacy.private_spans(documents(spark, PRIVATE)).collect()
    for row in rows:
        expected = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(plain.items(), 1) for m in re.finditer(p, PRIVATE[row.doc_id] or "") if passes(k, m[0])]
        assert [(s.start, s.rank, s.end, s.kind) for s in row.base] == sorted(expected)
    texts = {r.doc_id: r.text for r in privacy.sanitised(documents(spark, PRIVATE)).collect()}
    assert texts[6] == "é 🙂 <EMAIL> 🙂 <EMAIL>" and texts[4] is None and texts[7] == PRIVATE[7]


def test_words_that_identify_a_value_are_replaced(spark):
    texts = [f"the zanzibar desk x@example.com helps case{i}" for i in range(4)] + [f"the desk helps others number{i} daily" for i in range(60)]
    rows = {r.doc_id: r.text for r in privacy.sanitised(documents(spark, texts)).collect()}
    assert "zanzibar" not in rows[0] and "the " in rows[0] and rows[10] == texts[10]


def test_every_mention_of_a_revealing_word_goes_also_for_rare_values(spark):
    far = "plain words of no account " * 8
    twice = [f"quetzal {far} x@one.example {far} Quetzal" for _ in range(2)]
    once = [f"{name}@two.example {far} okapi" for name in ("ann", "bob", "eve")]
    chance = [f"c@three.example {far} tapir"]
    texts = twice + once + chance + [f"{far} others" for _ in range(600)]
    rows = {r.doc_id: r.text for r in privacy.sanitised(documents(spark, texts)).collect()}
    assert rows[0] == rows[1] == f"<WORD> {far} <EMAIL> {far} <WORD>"
    # Each address is in one document only, but the word goes with its domain.
    assert all(rows[i] == f"<EMAIL> {far} <WORD>" for i in (2, 3, 4))
    assert rows[5] == f"<EMAIL> {far} tapir" and rows[6] == texts[6]


def test_mixture_keeps_every_document_and_meets_its_weights(spark):
    sources = ["big"] * 4000 + ["small"] * 400 + [None] * 100
    docs = documents(spark, ["one two three"] * 4500, sources)
    rows = mixture.mixed(docs, max_repetition=2.0, block_tokens=3000).select("doc_id", "source", "_place.*").toPandas()
    assert rows["doc_id"].nunique() == 4500
    copies = rows.groupby(rows["source"].fillna("none"))["doc_id"].agg(lambda ids: len(ids) / ids.nunique())
    assert copies["big"] == 1 and copies["none"] == pytest.approx(2.0, abs=0.05) and 1 < copies["small"] < 2
    shares = rows[rows["source"] == "big"].groupby("block").size()
    assert shares.min() > 0.7 * shares.max()
    even = mixture.exponent(mixture.source_sizes(docs), target_entropy=1.0, max_repetition=None)
    assert even == pytest.approx(0.0, abs=1e-3)
    assert mixture.mixed(docs.limit(0)).count() == 0


def test_blocks_keep_every_source_to_its_budget(spark, monkeypatch):
    """With 1,000 blocks, the blocks of every source match a running total in plain Python."""
    monkeypatch.setattr(mixture, "RANGE_DOCUMENTS", 300)
    draw = random.Random(3)
    sources = draw.choices(["big", "middle", "small", None], [20, 5, 2, 1], k=4000)
    docs = documents(spark, ["word " * draw.choice([0, 1, 5, 30]) for _ in sources], sources)
    rows = mixture.mixed(docs, block_tokens=35).select("doc_id", "source", "_place.*").toPandas()
    blocks = rows["block"].max() + 1
    assert blocks > 1000
    for _, of_source in rows.groupby(rows["source"].fillna("none")):
        per_block = of_source.groupby("block")["tokens"].sum().reindex(range(blocks), fill_value=0)
        # A block starts with the first document that begins in it.
        drift = (per_block.cumsum() - per_block.sum() / blocks * (per_block.index + 1)).abs()
        assert drift.max() <= 2 * 30
        assert (of_source["turn"] == 0).sum() == of_source["doc_id"].nunique()


def test_packing_places_every_token_once(spark, tmp_path, odd_texts):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a": 5}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "words.json"))
    rows = packing.packed(documents(spark, odd_texts), str(tmp_path / "words.json"), 1, capacity=64).collect()
    rows = [Row(**{**row.asDict(), "ids": np.frombuffer(row.ids, "<u4").tolist()}) for row in rows]
    for doc_id, text in enumerate(odd_texts):
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = [i for r in pieces for i in r.ids]
        assert ids == tokenizer.encode(text or "").ids + [1] and [r.start for r in pieces] == list(np.cumsum([0] + [len(r.ids) for r in pieces])[:-1])
    for sequence in {r.sequence_id for r in rows}:
        spans = sorted((r.offset, r.offset + len(r.ids)) for r in rows if r.sequence_id == sequence)
        assert spans[0][0] == 0 and spans[-1][1] <= 64 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_maximal_segments_match_all_subranges():
    draw = random.Random(3)

    def brute(scores, start=0):
        best = max(((sum(scores[i:j]), i - j, -i) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        i = -best[2]
        j = i - best[1]
        return [*brute(scores[:i], start), (start + i, start + j, best[0]), *brute(scores[j:], start + j)]

    for _ in range(200):
        scores = [draw.choice([-1, -1, -1, 1.5, 2.25, 3.125]) for _ in range(draw.randint(0, 12))]
        hits = [(i, s) for i, s in enumerate(scores) if s > 0]
        got = [(p.start, p.end, p.score) for p in toxicity.maximal_segments(hits, 1)]
        assert sum(s for *_, s in got) == pytest.approx(sum(s for *_, s in brute(scores)))
        assert max((s for *_, s in got), default=0) == pytest.approx(max((s for *_, s in brute(scores)), default=0))


def test_toxicity_learns_words_and_their_inflections(spark):
    draw = random.Random(2)
    plain = lambda: " ".join("".join(draw.choices("aeiou", k=4)) for _ in range(40))
    bad = ["blorkish", "blorkest", "blorking", "blorker"]
    rows = [(f"{plain()} {draw.choice(bad)} {plain()}", 1) for _ in range(40)] + [(plain(), 0) for _ in range(200)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, label int"))
    texts = [f"{plain()} blorkily {plain()}", plain(), None, ""]
    scores = [r.found.score for r in documents(spark, texts).select(toxicity.toxicity(model, F.col("text")).alias("found")).collect()]
    assert scores[0] > 0.7 > 0.3 > max(scores[1:])
    one_class = toxicity.fit(spark.createDataFrame(rows[50:60], "text string, label int"))
    assert one_class.weights == {}


def test_quality_model_holds_out(spark):
    draw = random.Random(4)
    good = lambda: " ".join("".join(draw.choices("abcdefg", k=draw.randint(2, 8))) for _ in range(draw.randint(5, 90)))
    texts = [(good(), 1) if i % 4 else (good().replace(" ", "*** "), 0) for i in range(800)]
    model = quality_model.learn(spark.createDataFrame(texts[:500], "text string, label int"))
    rows = documents(spark, [t for t, _ in texts[500:]] + [None]).select(quality_model.quality(model, F.col("text"))).collect()
    right = sum((r[0] >= 0.5) == label for r, (_, label) in zip(rows, texts[500:]))
    assert right >= 0.97 * 300 and 0 <= rows[-1][0] <= 1


def test_longest_common_extension_and_span_equality():
    draw = random.Random(6)
    for _ in range(200):
        a, b = ("".join(draw.choices("ab🙂", k=draw.randint(0, 30))) for _ in range(2))
        i, j = draw.randint(0, len(a)), draw.randint(0, len(b))
        n = 0
        while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n]:
            n += 1
        assert text_hashes.PrefixHashes(a).common_extension(i, text_hashes.PrefixHashes(b), j) == n


@pytest.mark.parametrize("ranges", [1, 150])
def test_edited_copies_follow_document_order(spark, odd_texts, ranges):
    texts = [t or "" for t in odd_texts]
    range_bytes = sum(len(t.encode()) for t in texts) // ranges + 1
    # The ids leave gaps, so some ranges hold no document.
    spaced = documents(spark, odd_texts).withColumn("doc_id", F.col("doc_id") ** 3)
    edited = text_hashes.edited_copies(spaced, range_bytes)
    rows = {round(r.doc_id ** (1 / 3)): r for r in edited.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        half = len(text) // 2
        assert rows[i].edited_text == text[: len(text) - half] + texts[(i + 1) % len(texts)][:half]
    assert rows[0].fingerprint == rows[44].fingerprint and rows[44].near_next == 1.0
    assert text_hashes.edited_copies(documents(spark, odd_texts).limit(0)).count() == 0


def test_url_rules_and_templates(spark):
    rules = [Rule(True, "org"), Rule(False, "shop.org", "/buy/")]
    urls = [f"https://{h}.shop.org/buy/{i}" for h in "ab" for i in range(30)] + [f"http://A.Shop.ORG/read/{i}?q#f" for i in range(30)]
    odd = [None, "", "no scheme", "x://", "https://other.net/read/1", "https://b.net", "ftp://c.org/a/b/c/d/e/f/g?x://y"]
    frame = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls + odd)], "page_id long, url string, path string")
    rows = {r.page_id: r for r in judged(frame, rules).collect()}
    assert {rows[i]._url.verdict for i in range(60)} == {"block"} and {rows[i]._url.rule for i in range(60, 90)} == {"org/"}
    assert rows[60]._url.host == "a.shop.org" and rows[60]._url.path == "/read/0" and rows[60].path == "extra"
    assert (rows[90]._url.host, rows[90]._url.path, rows[90]._url.verdict) == ("", "", "allow") and rows[96]._url.path == "/a/b/c/d/e/f/g"


@pytest.mark.parametrize("above", ["", "one/two/three/", "1/2/3/4/5/"])
def test_templates_block_urls_that_no_rule_decides(spark, above):
    rules = [Rule(True, "org"), Rule(False, "a.org", f"/{above}spam/")]
    urls = [f"https://a.org/{above}{part}/{i}" for part in ("spam", "read", "news") for i in range(40)]
    undecided = [f"https://{host}/{above}{part}/{i}" for host in ("b.net", "c.com") for part in ("spam", "read") for i in range(30)]
    frame = spark.createDataFrame([(u,) for u in urls + undecided], "url string")
    for volume in (1, 10):
        rows = judged(frame.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(volume)))), rules).where("_url.rule is null").collect()
        assert len(rows) == 120 * volume
        assert all(r._url.verdict == ("block" if "/spam/" in r.url else "allow") for r in rows)


def test_languages_use_host_and_markup_where_text_is_short(spark):
    known = [("the cat and the dog with that thing " * 3, "en"), ("der hund und die katze mit dem ding " * 3, "de")] * 20
    names, table = languages.language_tables(spark.createDataFrame(known, "text string, label string"))
    pages = [(t, f"{l}.example", None) for t, l in known] + [("", "de.example", None), (None, None, "de"), ("und die katze", "en.example", "en")]
    frame = spark.createDataFrame(pages, "text string, host string, declared string")
    rows = languages.identified(frame.withColumn("n", F.monotonically_increasing_id()).coalesce(1), names, table)
    got = {(r.host, r.declared): r.lang for r in rows.collect()}
    assert got[("de.example", None)] == "de" and got[("en.example", None)] == "en"
    assert languages.identified(frame.limit(0), names, table).count() == 0


def test_language_evidence_counts_once(spark):
    """Against Bayes' rule in plain Python, each page's own text left out of its priors."""
    known = [("the cat and the dog with that thing", "en"), ("der hund und die katze mit dem ding", "de")]
    names, table = languages.language_tables(spark.createDataFrame(known * 5, "text string, label string"))
    pages = [(known[i % 10 < 3][0], "news", None) for i in range(200)] + [("", "news", None), ("", None, "de"), (known[1][0], "a.b.de", "de"), ("die", "c.b.de", "de"), ("cat", "x.de", "de")]
    frame = spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], "n long, text string, host string, declared string")
    spoken = frame.select("n", languages.text_evidence(table, F.col("text")).alias("e")).orderBy("n").collect()
    evidence = np.array([r.e for r in spoken])
    corpus = evidence.sum(axis=0) / evidence.sum()

    def shrunk(i, same, prior):
        sums = sum((evidence[j] for j, page in enumerate(pages) if j != i and same(page)), np.zeros(len(names)))
        share = sums + languages.PRIOR_PAGES * prior
        return share / share.sum()

    got = {r.n: r for r in languages.identified(frame, names, table).collect()}
    for i, (_, host, declared) in enumerate(pages):
        if 0 < i < 195:
            continue
        prior, lift = corpus, 1.0
        for parts in (1, 2, 9) if host else ():
            prior = shrunk(i, lambda page: page[1] and page[1].split(".")[-parts:] == host.split(".")[-parts:], prior)
        if declared:
            lift = shrunk(i, lambda page: page[2] == declared, corpus) / corpus
        posterior = evidence[i] * prior * lift
        posterior /= posterior.sum()
        assert got[i].probability == pytest.approx(posterior.max(), rel=1e-9) and got[i].lang == names[posterior.argmax()]
    # A text that says nothing gets its host's share.
    assert got[200].lang == "en" and got[200].probability == pytest.approx(0.7, abs=0.01)
    assert languages.identified(frame, [], np.zeros((languages.CODES, 0))).where("lang is null").count() == len(pages)


ODD_SCHEMA = (
    "doc_id long, text string, source string, url string, host string, declared string, lang string, score string, probability string, "
    "fingerprint string, component_id string, spans string, terms string, base string, found string, near string, sequence_id string, "
    "range string, _rules string, _url string, _place string, template string, tokens string, `a.b` string"
)
ODD_COLUMNS = [field.strip("`") for field in re.findall(r"(\S+) (?:long|string)", ODD_SCHEMA)]


def odd_operators(spark, tmp_path):
    """Every operator over documents or pages, by name, with small models."""
    tokenizer = Tokenizer(models.WordLevel({"?": 0}, unk_token="?"))
    tokenizer.save(str(tmp_path / "odd.json"))
    names, table = languages.language_tables(spark.createDataFrame([("the cat", "en"), ("die katze", "de")], "text string, label string"))
    toxic = toxicity.ToxicityModel({"bad$": 5.0}, 0.1, 1.0, 0.01)
    additive = quality_model.fit(np.zeros((0, len(quality_model.FEATURES))), np.zeros(0))
    return {
        "quality rules": quality_rules.judged,
        "clean lines": quality_rules.cleaned,
        "near duplicates": lambda d: simhash.near_duplicates(d, 3, 2),
        "deduplicated": lambda d: simhash.deduplicated(d, 3, 2),
        "quality model": lambda d: d.select("doc_id", quality_model.quality(additive, F.col("text"))),
        "private spans": privacy.private_spans,
        "sanitised": privacy.sanitised,
        "urls": lambda d: judged(d, [Rule(True, "org")]),
        "mixture": mixture.mixed,
        "text hashes": text_hashes.edited_copies,
        "toxicity": lambda d: d.select("doc_id", toxicity.toxicity(toxic, F.col("text")).alias("found")),
        "languages": lambda d: languages.identified(d, names, table),
        "packing": lambda d: packing.packed(d, str(tmp_path / "odd.json"), 1),
    }


def test_nulls_repeated_rows_and_clashing_names(spark, tmp_path):
    row = lambda doc_id, value: (doc_id, *[value] * (len(ODD_COLUMNS) - 1))
    rows = [row(None, None), row(None, None), row(1, None), row(2, "one x@example.com two"), row(2, "one x@example.com two"), row(None, "three")]
    frame = spark.createDataFrame(rows, ODD_SCHEMA)
    counts = {}
    for name, operator in odd_operators(spark, tmp_path).items():
        result = operator(frame)
        assert len(set(result.columns)) == len(result.columns), name
        counts[name] = len(result.collect())
    # All are too short for the quality rules; rows without an id, or repeating one, stay.
    assert counts.pop("clean lines") == 0 and counts.pop("deduplicated") == 6 and counts.pop("mixture") >= 6
    assert set(counts.values()) == {6}, counts


def test_empty_tables_give_no_rows(spark, tmp_path):
    frame = spark.createDataFrame([], ODD_SCHEMA)
    for name, operator in odd_operators(spark, tmp_path).items():
        assert operator(frame).count() == 0, name
