"""Text operations on small made-up rows, with null, empty and repeated ones, against plain versions."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fabkpi.llm import benchmark_overlap, chat_format, main_text, near_copies, ngram_model, quality_rules, queries, repeated_passages, toxicity, url_filter, word_pieces
from fabkpi.llm.components import connected_components
from fabkpi.llm.elias_fano import EliasFano
from fabkpi.llm.text import id_bucket

WORDS = "the cat sat on a mat while old dogs ran far over green hills and never came back home again".split()


def _text(seed: int, n: int) -> str:
    r = np.random.default_rng(seed)
    return " ".join(w.capitalize() + "." if i % 9 == 8 else w for i, w in enumerate(r.choice(WORDS, n)))


LONG = _text(1, 300)
#: A null id, null and empty texts, a repeated row, exact and near copies, and names that operations use themselves.
ROWS = [
    (1, LONG, "x"), (2, LONG, "x"), (3, LONG + " end", None), (4, None, "x"), (5, "", "x"), (5, "", "x"), (None, _text(2, 80), "x"),
    (7, _text(3, 40) + "\n" + _text(4, 60), "x"), (8, "Zwölf Ärzte, ΟΔΟΣ <|endoftext|> 日本 \x1c x's", "x"), (9, "one two", "x"), (10, "one  two ", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, score string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_near_copies_match_all_pairs(spark, docs, empty):
    def plain(text):
        return near_copies.fingerprint((text or "").encode(), 4) % (1 << 64)

    prints, group = [plain(text) for _, text, _ in ROWS], list(range(len(ROWS)))
    for _ in ROWS:
        for a in range(len(ROWS)):
            for b in range(len(ROWS)):
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    least = {g: min((ROWS[i][0] for i in range(len(ROWS)) if group[i] == g and ROWS[i][0] is not None), default=None) for g in group}
    got = near_copies.group_near_copies(docs).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter((ROWS[i][0], least[group[i]]) for i in range(len(ROWS)))
    kept = near_copies.keep_one_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert near_copies.group_near_copies(empty).count() == near_copies.keep_one_each(empty).count() == 0


def test_large_buckets_are_linked_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BUCKET_PART", 7)
    r = np.random.default_rng(5)
    prints = sorted({int(np.int64(3) ^ sum(np.int64(1) << np.int64(b) for b in r.choice(60, k, False))) for k in (1, 2, 3) for _ in range(25)})
    links = near_copies.print_links(spark.createDataFrame([(p,) for p in prints], "print long"), 4)
    found = {row.node: row.component for row in connected_components(links).collect()}
    root = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            root[a] = min(root[b] for b in prints if ((a ^ b) % (1 << 64)).bit_count() <= 4)
    assert {p: found.get(p, p) for p in prints} == root


def test_benchmark_overlap_matches_window_search(spark, docs, empty, monkeypatch):
    items = [("a", LONG[200:500]), ("b", LONG[300:420]), ("c", "One two"), ("d", None), ("e", "!?"), (None, "never there")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    words = lambda text: benchmark_overlap.normal_words((text or "").encode())
    windows = [(name or "", w[i : i + 10]) for name, text in items if (w := words(text)) for i in range(max(1, len(w) - 9))]

    def plain(text):
        w, hit, names = words(text), set(), set()
        for name, window in windows:
            for i in range(len(w) - len(window) + 1):
                if w[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    names.add(name)
        return len(w), len(hit), tuple(sorted(names))

    expected = Counter((row[0], *plain(row[1])) for row in ROWS)
    for block in (benchmark_overlap.BLOCK_WORDS, 5):  # all items in one automaton, and one each
        monkeypatch.setattr(benchmark_overlap, "BLOCK_WORDS", block)
        got = benchmark_overlap.find_overlaps(docs, bench).collect()
        assert Counter((r.doc_id, r.n_words, sum(h.end - h.start for h in r.hits), tuple(r["items"])) for r in got) == expected
    cleaned = benchmark_overlap.remove_overlaps(docs, bench)
    assert cleaned.columns == docs.columns
    assert {r.doc_id for r in cleaned.collect()} == {1, 2, 3, 4, 5, 7, 8, None}
    # One Python step, as each keeps a process with memory of its own.
    assert cleaned._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert benchmark_overlap.find_overlaps(cleaned, bench).where("size(hits) > 0").count() == 0
    assert benchmark_overlap.find_overlaps(empty, bench.where("false")).count() == 0


def test_tokens_match_the_library(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = word_pieces.decode_documents(word_pieces.encode_documents(docs, path), path).collect()
    expected = [library.encode(text or "", add_special_tokens=False).ids for _, text, _ in ROWS]
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in got) == Counter(
        (row[0], tuple(ids), library.decode(ids, skip_special_tokens=False)) for row, ids in zip(ROWS, expected, strict=True)
    )
    encoded = word_pieces.encode_documents(docs, path)
    assert encoded.exceptAll(word_pieces.decode_documents(encoded, path)).count() == 0
    assert word_pieces.decode_documents(word_pieces.encode_documents(empty, path), path).count() == 0


def test_repeated_passages_keep_the_first_occurrence(spark, empty):
    passage = " ".join(f"Sentence {n} tells of {WORDS[n]} and of {WORDS[n + 3]} in words." for n in range(8))
    rows = [(1, f"A start here. {passage} An end."), (2, f"other words para {passage}"), (3, "Short one. Short one."), (4, None), (4, None), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    assert got[1].text == rows[0][1] and got[3].text == rows[2][1] and got[4].text is None
    assert got[2].text == "other words para " and got[2].n_removed == 8
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_language_model_matches_plain_counts(docs, empty):
    r = np.random.default_rng(3)
    for n, top in ((1, 1), (900, 1 << 40), (900, 950)):
        values = np.unique(r.integers(0, top, n).astype(np.uint64))
        sequence = EliasFano(values)
        assert (sequence[np.arange(len(values))] == values).all() and (sequence.find(values) == np.arange(len(values))).all()
    held = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 7 == 2
    texts = [(i, (text or "").encode().lower().split() + [b""]) for i, text, _ in ROWS]
    words, pairs = Counter(), Counter()
    for i, w in texts:
        if not held(i):
            words.update(w)
            pairs.update(zip([b"", *w], w, strict=False))
    n, prior = sum(words.values()), ngram_model.PRIOR_TOKENS
    expected = {}
    for i, w in texts:
        base = [(words[x] + 1) / (n + len(words) + 1) for x in w]
        full = [(pairs[a, b] + prior * p) / (words[a] + prior) for a, b, p in zip([b"", *w], w, base, strict=False)]
        expected[i] = held(i), len(w), sum(words[x] > 0 for x in w), n, sum(map(math.log10, base)), sum(map(math.log10, full))
    got = ngram_model.score_documents(docs, id_bucket("doc_id", 7) == 2).collect()
    assert len(got) == len(ROWS)
    for row in got:
        assert tuple(row)[1:] == pytest.approx(expected[row.doc_id], rel=1e-3)
    assert ngram_model.score_documents(empty, F.lit(False)).count() == 0


def test_toxicity_is_learnt_from_positives(spark, empty):
    rows = [(i, _text(i, 60) + (" vile vile fool" if i % 4 == 0 else ""), "x") for i in range(240)] + [(900, None, "x"), (None, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 240)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, F.col("doc_id") < 120)
    got = toxicity.score(docs, model)
    assert got.columns == docs.columns
    for row in got.collect():
        assert 0 <= row.score <= 1 and (row.score >= 0.5) == (row.doc_id not in (None, 900) and row.doc_id % 4 == 0)
    assert toxicity.score(empty, toxicity.train(empty, labels.where("false"), F.lit(True))).count() == 0


def test_quality_measures_match_plain_counts(docs, empty):
    word = re.compile(r"[^\x20\x09-\x0D]+")

    def plain(text):
        w = word.findall(text or "")
        windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        twice = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if word.search(line)]
        return len(w), sum(map(len, w)), sum((text or "").count(c) for c in quality_rules.SYMBOLS), len(lines) - len(set(lines)), len(twice)

    ledger = quality_rules.assess(docs)
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in ledger.collect())
    assert got == Counter((row[0], *plain(row[1])) for row in ROWS)
    alone = {r.rule: r.n_only_this_rule for r in quality_rules.ablation(ledger, quality_rules.BASE_RULES).collect()}
    assert alone["too_few_words"] == ledger.where("failures & 3 = 1").count()
    assert quality_rules.assess(empty).count() == 0


def test_urls_take_the_longest_rule(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x", "allow"), ("a.org", "/xy/", "allow")], "host string, path string, verdict string")
    urls = {"http://B.A.ORG/x1?q": ("a.org/x", "block"), "http://a.org/xy/z": ("a.org/xy/", "allow"), "https://q.org/#f": ("org/", "allow"), "http://q.org": (None, "allow"), "org/": (None, "allow"), None: (None, "allow"), "http://xorg/": (None, "allow")}
    pages = spark.createDataFrame([*enumerate(urls), (0, "http://B.A.ORG/x1?q")], "page_id long, url string")
    got = url_filter.judge_urls(pages, rules).collect()
    assert len(got) == len(urls) + 1
    assert {r.page_id: (r.rule, r.verdict) for r in got} == dict(enumerate(urls.values()))
    assert url_filter.judge_urls(pages, rules.where("false")).where("verdict = 'allow'").count() == len(got)


def test_chat_layouts_read_back(spark):
    # Made-up chat turns that hold control strings.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\n<\\|im_end|>", "", None]
    rows = [(1, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(texts)] + [(None, None, None, "q")]
    formatted = chat_format.render(chat_format.turns_of_rows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    read = {r.conv_id: r for r in formatted.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.masked_text(F.col("segments")).alias("loss")).collect()}
    assert [t.text for t in read[1].turns] == [text or "" for text in texts] and read[1].loss == texts[1]
    assert [tuple(t) for t in read[None].turns] == [("", "q")]
    records = ['{"prompt":"a","completion":"b"}', '{"instruction":"a","input":"","output":"b"}', '{"conversations":[{"from":"human","value":"a"},{"from":"gpt","value":"b"}]}', "no json", None]
    turns = chat_format.canonical_turns(spark.createDataFrame([*enumerate(records)], "conv_id long, record string")).collect()
    assert [r.turns and [tuple(t) for t in r.turns] for r in sorted(turns)] == [[("user", "a"), ("assistant", "b")]] * 3 + [None] * 2


def test_filled_columns_select_the_chat_mapping(spark):
    # Made-up turns in three layouts of one table.
    names = ["conv_id", "turn", "role", "text", "from", "value", "prompt", "response", "score"]
    rows = [
        (1, 1, "assistant", "b", None, None, None, None, 1), (1, 0, "user", "a", None, None, None, None, None), (1, 2, None, None, None, None, None, None, 5),
        (2, 0, None, None, "human", "a", None, None, 1), (2, 1, None, None, "gpt", None, None, None, 1), (3, 0, None, None, None, None, "a", "b", 1),
        (4, 0, "user", "a", None, None, "a", None, 1), (1, 0, None, None, None, None, "z", "y", 1),
    ]
    table = spark.createDataFrame(rows, ", ".join(f"`{name}` {'long' if name in ('conv_id', 'turn', 'score') else 'string'}" for name in names))
    got = {r.conv_id: (r.layouts, [tuple(t) for t in r.turns]) for r in chat_format.turns_of_rows(table).collect()}
    assert got == {
        1: (["prompt_response", "role_text"], [("user", "a"), ("user", "z"), ("assistant", "y"), ("assistant", "b"), ("", "")]),
        2: (["from_value"], [("user", "a"), ("assistant", "")]),
        3: (["prompt_response"], [("user", "a"), ("assistant", "b")]),
        4: ([], []),
    }
    assert chat_format.conversation_digests(table.where("false")).collect() == []


def test_articles_in_several_sections_stay_whole():
    part = lambda name, n: "<section><div>" + "".join(f"<p>{name} {i}, told slowly, and at length, with many commas.</p>" for i in range(n)) + "</div></section>"
    menu = "<div><a href=/>Home</a> <a href=/b>About</a></div>"
    two, three = part("One", 5) + part("Two", 4), part("One", 4) + part("Two", 4) + part("Three", 4)
    short = part("One", 9) + "<section><h2>End</h2><p>Bye.</p></section>"
    for story in (two, three, short):
        text = " ".join(re.sub(r"<[^>]+>", " ", story).split())
        assert main_text.main_text(f"<body>{menu}<div>{story}</div><div class=sidebar><p>Other, things.</p></div></body>") == text


def test_clashing_columns_stay(spark):
    names = ["n_words", "items", "hits", "_row", "_cuts", "score", "n_removed", "rest", "id", "key", "cuts"]
    passage = " ".join(f"Sentence {n} tells of {WORDS[n]} and of {WORDS[n + 3]} in words." for n in range(8))
    rows = [(1, f"A start. {passage}"), (2, f"Something else here. {passage}"), (3, LONG), (4, LONG), (5, None)]
    docs = spark.createDataFrame([(i, text, *(f"{i}{name}" for name in names)) for i, text in rows], ", ".join(["doc_id long", "text string", *(f"{name} string" for name in names)]))
    items = spark.createDataFrame([("a", " ".join(LONG.split()[:12]))], "item_id string, text string")
    one_each = near_copies.keep_one_each(docs)
    assert {r.doc_id for r in one_each.collect()} == {1, 2, 3, 5}
    for cleaned in (one_each, benchmark_overlap.remove_overlaps(docs, items), repeated_passages.remove_repeats(docs)):
        kept = [name for name in docs.columns if name != "n_removed" or cleaned is one_each]
        found = cleaned.select(*docs.columns).collect()
        assert found and all(row[name] == f"{row.doc_id}{name}" for row in found for name in kept[2:])


def test_page_text_is_the_article(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies, many, many.</div>"
        "<article><h1>Title &amp; more</h1><p>First, with <b>bold</b>words,<br>and a\n line.<p>Second one.</p><form>Name</form></article>"
        "<div id=comments><p>Great, great, great post, really, I liked it.</p></div><footer>Foot</footer></body></html>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (None, "u", "<p"), (3, "u", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got[1] == "Title & more First, with boldwords, and a line. Second one." and got[2] == got[3] == ""


def test_marked_wrappers_keep_the_article():
    story = "<p>First, a long story, told slowly.</p><p>Second, it goes on, and on.</p>"
    text, aside = "First, a long story, told slowly. Second, it goes on, and on.", "<div class='sidebar'><p>Read more, here.</p></div>"
    replies = "<div id='comments'>" + "<p>Great, great, great, really, great.</p>" * 4 + "</div>"
    widgets = "".join(f"<div class='page-widget w{i}'><p>{part}" for i, part in enumerate(story.split("<p>")[1:])).replace("</p>", "</p></div>")
    for page in (
        f"<div class='content has-sidebar'><article>{story}</article>{aside}</div>{replies}",
        f"<div class='content has-sidebar'><div>{story}</div>{aside}</div>{replies}",
        f"<form id='page'><div>{story}</div>{aside}</form>",
        f"<div>{widgets}</div>{aside}",
        f"<div>{story}</div>{replies}",
    ):
        assert main_text.main_text(f"<html><head><title>T</title><body>{page}</body></html>") == text


def test_short_parts_beside_the_best_container_stay():
    story = "".join(f"<p>Part {n}, told slowly, and at length, with commas.</p>" for n in range(9))
    page = f"<body><div><h1>Title</h1><p>Short intro.</p><p><a href=/>Home</a></p><div>{story}<figure><img><figcaption>A hill.</figcaption></figure></div></div></body>"
    text = main_text.main_text(page)
    assert text.startswith("Title Short intro. Part 0") and text.endswith("A hill.")


def test_repeated_passages_go_up_to_their_ends(spark):
    long, short = (" ".join(f"{kind}{i}" for i in range(n)) + "." for kind, n in (("a", 30), ("b", 24)))
    passage = " ".join(f"Part {n} has {WORDS[n]} and {WORDS[n + 4]}." for n in range(9))
    rows = [(1, f"{long} {short} {passage}"), (2, f"Before it came {long} {short} Other words follow."), (3, f"Quite new. {passage} And it goes on. With more.")]
    got = {r.doc_id: r.text for r in repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: f"Before it came {long} Other words follow.", 3: "Quite new. And it goes on. With more."}


def test_repeated_passages_in_scripts_without_spaces(spark):
    # Made-up strings of letters, not real sentences.
    r = np.random.default_rng(6)
    word = lambda first, n: "".join(chr(first + i) for i in r.integers(0, 40, n))
    chinese = "".join(word(0x4E00, 20) + "。" for _ in range(8))
    thai = " ".join(word(0x0E01, 40) for _ in range(8))
    rows = [(1, f"{chinese}{word(0x4E00, 9)}。"), (2, f"{word(0x5E00, 9)}。{chinese}{word(0x5E00, 9)}。"), (3, thai), (4, f"{word(0x0E01, 30)} {thai} {word(0x0E01, 30)}")]
    got = {r.doc_id: r.text for r in repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: rows[1][1].replace(chinese, ""), 3: thai, 4: rows[3][1].replace(thai + " ", "")}


def test_language_model_sees_two_previous_words(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    held = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 7 == 2
    texts = [(i, [b"", b"", *(text or "").encode().lower().split(), b""]) for i, text, _ in ROWS]
    grams = [Counter(tuple(w[k - n : k + 1]) for i, w in texts if not held(i) for k in range(2, len(w))) for n in range(3)]
    n, prior, starts = grams[0].total(), ngram_model.PRIOR_TOKENS, sum(not held(i) for i, _ in texts)
    expected = {}
    for i, w in texts:
        score = 0.0
        for k in range(2, len(w)):
            chance = (grams[0][(w[k],)] + 1) / (n + len(grams[0]) + 1)
            for m in (1, 2):
                context = starts if k == 2 else grams[m - 1][tuple(w[k - m : k])]
                chance = (grams[m][tuple(w[k - m : k + 1])] + prior * chance) / (context + prior)
            score += math.log10(chance)
        expected[i] = score
    got = queries.language_model_scores(spark, scratch).collect()
    assert len(got) == len(ROWS) and {r.doc_id: r.score for r in got} == pytest.approx(expected, rel=1e-3)


def test_rare_toxic_words_are_learnt(spark):
    # Made-up insults: one kind stands in 2.5 percent of the toxic examples.
    insult = lambda i: " grobian grobian" if i % 400 == 0 else " vile fool" if i % 10 == 0 else ""
    docs = spark.createDataFrame([(i, _text(i, 30) + insult(i)) for i in range(4000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(4000)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, F.lit(True))
    assert any(term.startswith("grobian") and weight > 0 for term, weight in model.items())


def test_long_conversations_keep_their_turns(spark):
    # Made-up chat turns; one text is longer than JSON readers take.
    rows = spark.createDataFrame([(1, 0, "user", "q"), (1, 1, "assistant", "a"), (2, 0, "user", "q")], "conv_id long, turn long, role string, text string")
    rows = rows.withColumn("text", F.when(F.col("role") == "assistant", F.repeat("text", F.lit(21_000_000))).otherwise(F.col("text")))
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat_format.conversation_digests(rows).collect()}
    assert got == {1: (2, 21_000_000), 2: (1, 0)}


def test_keys_of_ngrams_pack_as_well_over_many_shards():
    # Made-up words, so that the n-grams differ as in real text.
    rng = np.random.default_rng(0)
    hashes, tokens, sizes = ngram_model.encode_chunk([b" ".join(b"w%d" % i for i in rng.zipf(1.3, 200_000) % 50_000)])

    def packed(shards):
        grams = ngram_model.Grams(hashes, tokens, sizes, 3, shards)
        return sum(len(ngram_model.pack_planes(np.diff(grams.keys[part], prepend=np.uint64(0)))) for _, part in grams.parts)

    assert packed(50) < 1.12 * packed(1)
