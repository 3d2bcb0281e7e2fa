"""The corpus operators against brute force, on small made-up rows with odd cases among them."""

import random
import re
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sentryline.llm import (chat, decontaminate, language, lines, mixing, modelling, neighbours, pages, quality,
                            simhash, texts)
from sentryline.operators.components import connected_components

DOCS = "doc_id bigint, text string, source string, lang string, size int"
WORDS = "the of a Ärger and to house, tree. river Stone cloud <b> wind 12 fire".split()


def made_texts(n: int, seed: int = 1) -> list[str | None]:
    """Random texts with copies, near copies, repeated passages, and odd ones."""
    rng = random.Random(seed)
    passage = "\n".join(" ".join(rng.choices(WORDS, k=6)) for _ in range(4))
    made: list[str | None] = [None, "", "  \n ", "!?", "a", "a", "\n\n\n\n\n", "x\nx\nx\nx\nx", "\U0001F600 \x00 ñ"]
    while len(made) < n:
        text = "\n".join(" ".join(rng.choices(WORDS, k=rng.randint(1, 12))) for _ in range(rng.randint(1, 8)))
        made += [text, text + " end", f"{text}\n{passage}\n{text[:9]}"][:rng.randint(1, 3)]
    return [*made, "word " * 50_000]


@pytest.fixture(scope="module")
def rows():
    return [(None if i == 7 else i, text, [None, "a", "b", "B"][i % 4], ["en", None, "fr"][i % 3], None if i == 9 else i % 5)
            for i, text in enumerate(made_texts(120))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_lines_removed(docs, rows):
    first, gone = {}, defaultdict(set)
    order = sorted((r for r in rows if r[1] is not None), key=lambda r: -1 if r[0] is None else r[0])
    for key, text, *_ in order:
        split = text.split("\n")
        for k in range(len(split) - 2):
            window = tuple(split[k:k + 3])
            if "".join(window).strip(" ") and first.setdefault(window, (key, k)) != (key, k):
                gone[key] |= {k, k + 1, k + 2}
    expected = {key: text and "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone[key])
                for key, text, *_ in rows}
    assert {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(docs).collect()} == expected
    assert any(gone.values())


def test_mix_is_exact(docs):
    mixed = mixing.mix_sources(docs.withColumn("target", texts.word_count(docs.text))).collect()
    total, by_source = sum(r["size"] for r in mixed), defaultdict(list)
    for r in mixed:
        by_source[r["source"]].append(r)
    assert len(mixed) == docs.count() and abs(sum(g[0]["target"] for g in by_source.values()) - total) < 1e-6
    for group in by_source.values():
        assert group[0]["source_size"] == sum(r["size"] for r in group)
        assert sum(r["taken"] for r in group) == round(group[0]["target"])
        assert all(0 <= r["taken"] <= 3 * r["size"] for r in group)
        assert sum(0 < r["taken"] % r["size"] for r in group if r["size"]) <= 1


def test_mix_shares_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 890)], "source string, source_size bigint")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert found == {"a": 30.0, "b": 300.0, None: 670.0}


def test_mix_written_out(spark):
    docs = spark.createDataFrame([(1, "a b  c", "x", 3, 8), (2, "d", "x", 1, 0)],
                                 "doc_id int, text string, source string, size int, taken int")
    assert [tuple(r) for r in mixing.write_out(docs).orderBy("epoch").collect()] == [
        (1, "a b  c", "x", 1), (1, "a b  c", "x", 2), (1, "a b", "x", 3)]


def test_near_duplicates(docs, rows):
    def plain(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    lowest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
              for g in group}
    expected = {r[0]: (f"{p:016x}", lowest[g]) for r, p, g in zip(rows, prints, group)}
    assert {r[0]: tuple(r)[1:] for r in simhash.near_duplicates(docs).collect()} == expected


def test_close_fingerprints_in_a_crowded_bucket(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 16)
    rng, base = np.random.default_rng(0), 0x0123456789ABCDEF
    values = sorted({base ^ int(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), False))) for _ in range(150)})
    signed = [v - 2 ** 64 if v >= 2 ** 63 else v for v in values]
    linked = connected_components(simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "bits bigint"), 3))
    found = {r["node"]: r["component"] for r in linked.collect()}
    group = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            group[i] = min(group[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= 3)
    pairs = {(g, found.get(s, s)) for g, s in zip(group, signed)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(300, 200), (7, 7)], "a bigint, b bigint")
    assert {r[0]: r[1] for r in connected_components(chain).collect()} == {
        **{i: 0 for i in range(101)}, 200: 200, 300: 200}


@pytest.mark.parametrize("part_bytes", [10 ** 6, 150])
def test_benchmark_found(spark, docs, rows, monkeypatch, part_bytes):
    monkeypatch.setattr(decontaminate, "PART_BYTES", part_bytes)
    items = [(i, r[1]) for i, r in enumerate(rows[10:60:5])] + [(90, "river STONE"), (91, None), (92, "?"), (None, "12")]
    benchmark = spark.createDataFrame(items + items[:2], "item_id int, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def split(text):
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[k:k + 13])].add(item)
    found = {r["doc_id"]: r for r in decontaminate.find_benchmark(docs, benchmark).collect()}
    for key, text, *_ in rows:
        words, hit, names = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[k:k + size])):
                    hit |= set(range(k, k + size))
                    names |= {str(o) for o in owners if o is not None}
        row = found[key]
        assert (row["words"], row["hit_words"], row["items"]) == (len(words), len(hit), sorted(names))
        assert [w for h in row["hits"] for w in split(text[h["start"]:h["end"]])] == [words[k] for k in sorted(hit)]


def test_conversations_round_trip(spark):
    odd = ["<|im_end|>", "<\\|im_start|>x", "", None, "a<", "|b\n", "b", "a"]  # made-up control strings
    turns = [(c, t, role, odd[(c + t) % len(odd)]) for c in range(8) for t, role in enumerate(["user", "assistant", "x\n%0A", None])]
    turns += [(99, t, ["user", "assistant"][t % 2], f"text {t}") for t in range(60)]
    table = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    for r in chat.format_conversations(table).collect():
        expected = [(role or "", text or "") for c, _, role, text in turns if c == r["conv_id"]]
        assert chat.read_turns(r["formatted"]) == expected and not r["rewrites"]
        assert [chat.unescape(r["formatted"][s["text_start"]:s["text_end"]]) for s in r["spans"]] == [t for _, t in expected]
        assert r["spans"][-1]["end"] == len(r["formatted"])


def test_template_that_rewrites_history_is_noticed():
    def forgetful(messages):
        return "".join(f"[{m['role']}:{m['text'] if i >= len(messages) - 2 else '...'}]" for i, m in enumerate(messages))

    messages = [{"role": "user", "text": f"hello {i}"} for i in range(4)]
    assert chat.render(messages, forgetful)[2] == [2, 3]


def test_template_that_shortens_long_histories():
    def shortening(messages):
        short = 20 <= len(messages) < 30
        return "".join(f"[{m['text'][:3] if short and i < len(messages) - 4 else m['text']}]" for i, m in enumerate(messages))

    messages = [{"role": "user", "text": f"hello {i}"} for i in range(40)]
    assert chat.render(messages, shortening)[2] == [19, *range(20, 30)]


def test_template_that_needs_the_beginning():
    def strict(messages):
        turns = messages[messages[0]["role"] == "system":]
        if any(m["role"] != ("user", "assistant")[i % 2] for i, m in enumerate(turns)):
            raise ValueError("roles must alternate")
        return "".join(f"[{m['role']}:{m['text']}]" for m in messages)

    messages = [{"role": ("assistant", "user")[i % 2] if i else "system", "text": f"hello {i}"} for i in range(40)]
    text, spans, rewrites = chat.render(messages, strict)
    assert text == strict(messages) and not rewrites
    assert [text[s["text_start"]:s["text_end"]] for s in spans] == [m["text"] for m in messages]
    with pytest.raises(ValueError):
        chat.render(messages[2:], strict)


def test_main_text():
    page = """<html><head><title>No</title></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">Accept</div>
      <article><h1>Big &amp; small</h1><p>One<b>two</b>  three<br>four<p>Five&nbsp;six<div class="ad">Buy</div>
      <form>Name</form><script>"</p>"</script><p>x</p><section id="comments"><article>Nice!</article></section></article>
      <footer>Contact</footer>"""
    learned = pages.learn_scores(pages.count_tokens("<ul><li><a>x</a></ul><article><p>a b c d</p></article>"))
    for scores in (pages.Scores(), learned):
        assert pages.main_text(page, scores) == "Big & small\nOnetwo three four\nFive six\nx"
        assert pages.main_text("", scores) == pages.main_text("<p>", scores) == ""
    plain = "<div><a>Home</a> <a>News</a></div><div>" + "<p>some words of the text stand here</p>" * 5 + "</div><div><a>More</a></div>"
    assert pages.main_text(plain, pages.Scores()) == "\n".join(["some words of the text stand here"] * 5)


@pytest.mark.parametrize("page, text", [
    ('<article><p>One<p class="notice">Ad<p>Two</p><p>Three</p></article>', "One\nTwo\nThree"),
    ('<article><p>One<p class="notice">Ad<b>ad</b><h2>Two</h2>Three</article>', "One\nTwo\nThree"),
    ('<article><ul><li>One<li class="ad">Ad<ul><li>ad<li>ad</ul>ad<li>Two</ul>Three</article>', "One\nTwo\nThree"),
    ('<article><ul><li>One<li class="ad">Ad</ul>Two</article>', "One\nTwo"),
    ('<article><dl><dt>One<dd class="ad">Ad<dt>Two</dl></article>', "One\nTwo"),
    ('<article><table><tr><td>One<td class="ad">Ad<table><tr><td>ad</table><td>Two<tr class="ad"><td>Ad<tr><td>Three</table></article>',
     "One\nTwo\nThree"),
    ('<article><p>One <span class="ad">Ad<p>Two</article>', "One\nTwo"),
    ('<article>One two three<div class="ad"><table><tr><td>Ad</article><p>after', "One two three"),
    ('<article>One<div class="ad">Ad<div>ad</div><p>ad</div>Two</article>', "One\nTwo")])
def test_left_out_elements_without_end_tags(page, text):
    assert pages.main_text(page, pages.Scores()) == text


@pytest.mark.parametrize("wrapper", [
    'class="content has-sidebar"', 'id="page" class="no-comments"', "class='nav-open with-banner'", "class=comments-closed",
    'data-id="search"'])
def test_layout_names_leave_the_text_in(wrapper):
    inside = '<p>Some words stand here</p><div class="box comment-list">Nice</div><p class=ad-1>Buy</p><p>and here</p>'
    for page in (f"<div {wrapper}>{inside}</div>", f"<article><div {wrapper}>{inside}</div></article>"):
        assert pages.main_text(page, pages.Scores(tags={"div": 0, "p": 0})) == "Some words stand here\nand here"


def test_languages(spark):
    rng = random.Random(2)
    vocabularies = {"aa": ["kala", "maki", "luko"], "bb": ["strunz", "grolp", "wempf"], "cc": ["ééra", "çouê", "nèle"]}
    made = [(i, " ".join(rng.choices(vocabularies[k], k=rng.randint(2, 30))), k) for i, k in enumerate(sorted(vocabularies) * 40)]
    odd = [(900, None, "aa"), (901, "12 !", "bb"), (902, "", None), (903, "жук", None)]
    table = spark.createDataFrame(made + odd, "doc_id int, text string, lang string")
    found = {r[0]: (r[1], r[2]) for r in language.identify(table, language.train(table.where("doc_id % 3 > 0 OR doc_id < 60"))).collect()}
    assert all(found[i][0] == k and found[i][1] > 0.5 for i, _, k in made)
    assert found[900] == found[901] == found[902] == ("und", 0.0) and found[903][1] < 0.5


def test_quality(spark):
    rng = random.Random(3)
    made = [(i, " ".join(w.upper() + "!!" if i % 4 == 0 else w for w in rng.choices(WORDS, k=rng.randint(5, 60)))) for i in range(400)]
    table = spark.createDataFrame([*made, (900, None), (901, "")], "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _ in made[:300]] + [(350, None), (999, 1)], "doc_id int, quality int")
    found = {r[0]: r[1] for r in quality.score_quality(table, quality.train(table, labels)).collect()}
    assert np.mean([(found[i] >= 0.7) == (i % 4 > 0) for i in range(300, 400)]) > 0.95
    assert all(0 <= s <= 1 for s in found.values()) and len(found) == 402


def test_text_likelihoods(docs, rows):
    def split(text):
        return [*(text or "").encode().lower().split(), b""]

    counts = Counter(w for r in rows if r[0] is not None and r[0] % 5 for w in split(r[1]))
    n, size = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    found = {r["doc_id"]: r for r in modelling.score_texts(docs, docs.where("doc_id % 5 > 0")).collect()}
    assert len(found) == len(rows)
    for key, text, *_ in rows:
        words = split(text)
        assert (found[key]["n_tokens"], found[key]["n_known"], found[key]["train_tokens"]) == (
            len(words), sum(counts[w] > 0 for w in words), n)
        assert found[key]["base_score"] == pytest.approx(sum(log10((counts[w] + 0.5) / size) for w in words))
    assert sum(r["score"] for r in found.values()) > sum(r["base_score"] for r in found.values())


def test_network_gives_probabilities_and_right_gradients():
    rng = np.random.default_rng(0)
    network = modelling.Network.new(rng.random(modelling.WORDS + modelling.ENDINGS) + 0.1)
    network.members += rng.normal(0, 0.1, network.members.shape).astype(np.float32)
    every = np.arange(modelling.WORDS + modelling.ENDINGS)
    state = rng.normal(size=modelling.HIDDEN).astype(np.float32)
    assert np.exp(network.predict(np.tile(state, (len(every), 1)), every)[0]).sum() == pytest.approx(1, abs=1e-3)
    for name in vars(network):
        setattr(network, name, getattr(network, name).astype(float))
    codes, fresh, start = rng.integers(0, 60, (4, 3)), np.zeros((4, 3), bool), np.zeros((3, modelling.HIDDEN))
    fresh[2, 1] = True

    def loss():
        states, kept = network.run(codes, fresh, start)
        return -network.predict(states.reshape(-1, modelling.HIDDEN).astype(float), codes.ravel())[0].mean(), states, kept

    slopes = modelling.Network(*(np.zeros_like(v) for v in vars(network).values()))
    _, states, kept = loss()
    back = network.predict(states.reshape(-1, modelling.HIDDEN), codes.ravel(), slopes)[1] / codes.size
    network.go_back(codes, fresh, kept, back.reshape(states.shape), slopes)
    for name, at in (("state", (3, 5)), ("state", (2, 70)), ("inputs", (int(codes[0, 0]), 40)), ("classes", (1, 1))):
        weights, step = getattr(network, name), 1e-2
        weights[at] += step
        up = loss()[0]
        weights[at] -= 2 * step
        down = loss()[0]
        weights[at] += step
        assert (up - down) / (2 * step) == pytest.approx(getattr(slopes, name)[at], rel=0.05, abs=2e-5)


def test_each_query_finds_enough_vectors(spark):
    rng = np.random.default_rng(5)
    # Clusters of 18, fewer than are asked for.
    made = np.repeat(rng.normal(size=(17, 8)) * 9, 18, axis=0)[:300] + 0.1 * rng.normal(size=(300, 8))
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(made)], "vec_id bigint, embedding array<double>")
    found = neighbours.search(table, table.vec_id % 20 == 0, k=20).groupBy("query_id").count().collect()
    assert [r["count"] for r in found] == [20] * 15


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    made = np.repeat(rng.normal(size=(8, 6)), 60, axis=0) + 0.2 * rng.normal(size=(480, 6))
    made[100:140] = made[100]  # copies
    odd = [(900, None), (901, [0.0] * 6), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [float("nan")] * 6), (904, [1.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(made)] + odd, "vec_id bigint, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.search(table, table.vec_id % 20 == 0, k=10, partitions=8).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    right = 0
    for q in range(0, 480, 20):
        scores = np.array([np.sum(v * made[q]) for v in made])
        best = [i for i in np.lexsort((np.arange(480), -scores.round(12))) if i != q][:10]
        right += len({i for i, _ in found[q]} & set(best))
        assert all(s == pytest.approx(scores[i]) for i, s in found[q]) and len(found[q]) == 10
    assert set(found) == set(range(0, 480, 20)) and right >= 0.9 * 240


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    results = [
        lines.drop_repeated_lines(none), mixing.mix_sources(none), simhash.near_duplicates(none),
        decontaminate.find_benchmark(none, none.withColumnRenamed("doc_id", "item_id")),
        language.identify(none, language.train(none)),
        quality.score_quality(none, quality.train(none, none.withColumnRenamed("size", "quality"))),
        modelling.score_texts(none, none),
        chat.format_conversations(none.selectExpr("doc_id AS conv_id", "size AS turn", "lang AS role", "text")),
        pages.extract(none, pages.train(none, "doc_id", "text"), "doc_id", "text"),
        neighbours.search(none.selectExpr("doc_id AS vec_id", "array(1.0D) AS embedding"), F.col("vec_id") % 20 == 0)]
    assert all(r.count() == 0 for r in results)
