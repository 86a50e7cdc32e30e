"""The training-corpus operators against brute force, on small rows that include odd ones.  All texts are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.llm import bpe, decontamination, html_text, line_dedup, neighbours, quality, secrets, simhash, toxicity, warc
from cartwise.llm.labels import with_labels
from cartwise.llm.ngrams import discounts, ngram_counts
from cartwise.llm.page_layouts import labelled_pages
from cartwise.llm.queries import tokenizer_file

WORDS = "the of and river stone window letter garden seven candle paper winter silver market".split()


def some_text(seed: int, words: int = 60) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + rnd.choice(["", "", "s", "ed"]) + str(rnd.randint(0, 9)) * (rnd.random() < .1)
                    for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    base = some_text(1)
    rows = [(1, base), (2, base), (3, base + " end"), (4, None), (5, ""), (6, " \t\n"), (7, "one two"), (8, some_text(2, 20_000)),
            (None, some_text(3)), (9, some_text(4)), (9, some_text(4))]
    return spark.createDataFrame([(i, t, "en", 1, "x") for i, t in rows],
                                 "doc_id long, text string, lang string, count int, line string")


def test_encoding_equals_the_tokenizers_library():
    from tokenizers import Tokenizer
    plain, codec = Tokenizer.from_file(tokenizer_file()), bpe.ForcedBoundaryCodec(open(tokenizer_file()).read())
    rnd, parts = random.Random(5), ["'", "'s", "'ll", " ", "  ", "\n", "　", "\xa0", "é", "a", "Th", "12", "!", "日", "😀", "Ж",
                                    "<|endoftext|>", "́", "\r\n", "-"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 30))) for _ in range(3000)] + ["x" * 5000, some_text(1)]
    for text, packed in zip(texts, codec.encode(texts)):
        ids = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packed, "<u4").tolist() == ids
        assert codec.decode(packed) == text


def test_encoding_reads_null_as_empty(spark, odd_docs):
    codec = bpe.Codec(spark, tokenizer_file())
    rows = bpe.encode_documents(odd_docs, codec).withColumn("back", codec.decode(F.col("token_ids"))).collect()
    assert all(r.back == (r.text or "") for r in rows) and len(rows) == 11
    together = odd_docs.select(codec.encode_and_decode(F.col("text")).alias("by")).select("by.*").collect()
    assert sorted(map(tuple, together)) == sorted((r.token_ids, r.back) for r in rows)


@pytest.mark.parametrize("min_docs", [2, 10])
def test_shared_lines_equal_brute_force(spark, min_docs):
    rows = [(k, "\n".join(["Same line ", f"own {k}", "", " É", "same LINE"][k % 3:])) for k in range(12)]
    rows += [(90, None), (91, ""), (92, "\n".join(f"long {k}" for k in range(300)) + "\nSAME line")]
    docs = spark.createDataFrame([(i, t, "h") for i, t in rows], "doc_id long, text string, pos string")

    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    seen = Counter(k for _, t in rows for k in {key(x) for x in (t or "").split("\n")} if k)
    got = {r.doc_id: r for r in line_dedup.drop_shared_lines(docs, min_docs=min_docs, n_lines="a", n_dropped="b").collect()}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if seen[key(x)] < min_docs]
        assert (got[i].text, got[i].a, got[i].b, got[i].pos) == ("\n".join(kept), len(lines), len(lines) - len(kept), "h")


def test_spanning_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(2)
    centre = rng.integers(0, 2**63, 6).astype(np.uint64)
    prints = np.unique(np.concatenate([c ^ (np.uint64(1) << rng.integers(0, 64, (80, 2)).astype(np.uint64)).sum(axis=1)
                                       for c in centre]))
    table = np.column_stack([np.bitwise_count(prints ^ np.uint64(p & (2**64 - 1))) for p in simhash.PIVOTS])
    order = np.argsort(table[:, 0], kind="stable")
    prints, table = prints[order], table[order]
    root = simhash.spanning_links(np.zeros(len(prints)), prints, table, 3)
    expected = np.arange(len(prints))
    for _ in range(20):
        for i, p in enumerate(prints):
            expected[i] = expected[np.bitwise_count(prints ^ p) <= 3].min()
    assert len(set(root)) == len(set(expected))
    assert {(a, b) for a, b in zip(root, expected)} == {(a, a) for a in set(expected)}


def test_near_duplicates_group_copies_and_keep_one(spark, odd_docs):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(odd_docs).collect()}
    assert groups[1] == groups[2] == 1 and groups[4] == groups[5] == groups[6] == 4
    assert groups[8] == 8 and groups[9] == 9
    kept = [r.doc_id for r in simhash.keep_one_each(odd_docs).collect()]
    assert 2 not in kept and 5 not in kept and None in kept and {1, 4, 7, 8, 9} <= set(kept)
    assert simhash.near_duplicate_groups(odd_docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_told_apart_by_text(spark):
    rows = [(1, some_text(1)), (2, some_text(1)), (2, some_text(2)), (3, some_text(3)), (3, some_text(3)), (None, some_text(4)),
            (None, some_text(4))]
    kept = simhash.keep_one_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[3], rows[5], rows[6]], key=str)


def test_neighbours_reach_the_recall_and_break_ties_by_id(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 8))
    vectors[100:160] = vectors[7]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None] * 4), (904, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).collect()
    found = {q: [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)] for q in range(0, 600, 20)}
    share = []
    for q, ids in found.items():
        scores = (vectors * vectors[q]).sum(axis=1)
        best = [int(i) for i in np.lexsort((np.arange(600), -scores)) if i != q][:10]
        assert len(ids) == 10 and q not in ids
        share.append(len(set(ids) & set(best)) / 10)
    assert np.mean(share) >= 0.9
    few = neighbours.nearest_neighbours(table.where("vec_id < 3"), F.lit(True), k=10)
    assert few.groupBy("query_id").count().where("count = 2").count() == 3
    assert neighbours.nearest_neighbours(table.where("vec_id >= 900 and vec_id < 904"), F.lit(True)).count() == 0


def test_centroid_search_ends_beyond_the_wanted_distance():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 4)).repeat(10, axis=0) * 10 + rng.normal(size=(400, 4))
    rows = centres[::7] + rng.normal(size=(58, 4)) / 10
    order, distance = neighbours.CentroidGraph(centres).within(rows, 1.5, 3)
    assert np.isfinite(distance).mean() < 0.5
    exact = np.sqrt(((rows[:, None] - centres) ** 2).sum(axis=2))
    wanted = [set(np.flatnonzero(d <= max(1.5 * d.min(), np.sort(d)[2]))) for d in exact]
    found = [set(o[np.isfinite(d)]) for o, d in zip(order, distance)]
    assert np.mean([len(w & f) / len(w) for w, f in zip(wanted, found)]) >= 0.95


def test_toxicity_tells_held_out_texts_apart(spark):
    rows = [(some_text(k) + (" you vile blockhead" if k % 4 == 0 else ""), int(k % 4 == 0), k % 5 == 4) for k in range(400)]
    labelled = spark.createDataFrame(rows, "text string, toxic int, held_back boolean")
    model = toxicity.train(labelled)
    new = spark.createDataFrame([(some_text(1000) + " you vile blockhead " + some_text(1002), 1), (some_text(1001), 0), (None, 0), ("", 0)], "text string, y int")
    assert all((r.toxicity >= 0.5) == r.y for r in model.score(new).collect())
    alone = toxicity.train(labelled.where("toxic = 0"))
    assert {r.toxicity for r in alone.score(new).collect()} == {0.0}


def test_toxicity_tells_words_of_other_scripts_apart(spark):
    # Made up for the test: two short words, one of them only in texts labelled toxic.
    rows = [(f"{some_text(k)} {'гад' if k % 2 else 'жаз'} {some_text(k + 500)}", k % 2, k % 5 == 4) for k in range(300)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int, held_back boolean"))
    new = spark.createDataFrame([(f"{some_text(k)} {w} {some_text(k + 1)}", y) for k in range(900, 910)
                                 for w, y in (("гад", 1), ("жаз", 0))], "text string, y int")
    assert all((r.toxicity >= 0.5) == r.y for r in model.score(new).collect())


def test_evidence_equals_the_formula(spark):
    texts = {1: [some_text(k, 20) + " злой 12" for k in range(5)], 0: [some_text(k, 20) + " добрый 34" for k in range(20, 30)]}
    grams = {y: Counter() for y in texts}
    for y, bodies in texts.items():
        for body in bodies:
            data = b"   " + body.encode()
            grams[y].update(data[k:k + 4] for k in range(len(data) - 3))
    levels = [set(grams[0]) | set(grams[1])]
    for _ in range(3):
        levels.append(Counter(g[1:] for g in levels[-1]))

    def mixed(counts, gram, lower):
        sizes = Counter(counts.values())
        steps = discounts(*[sizes[k] for k in (1, 2, 3, 4)])
        row = [n for g, n in counts.items() if g[:-1] == gram[:-1]]
        if not row:
            return lower
        return (counts[gram] - steps[min(counts[gram], 3)] + sum(steps[min(n, 3)] for n in row) * lower) / sum(row)

    rows = [(t, y) for y, bodies in texts.items() for t in bodies]
    table = toxicity.compare_classes(ngram_counts(spark.createDataFrame(rows, "text string, toxic int"), "text", "toxic"))
    for gram in [*random.Random(1).sample(sorted(levels[0]), 40), "злой"[:2].encode(), b"the#", b"####"]:
        shared = 1 / 256
        for level, size in zip(reversed(levels[1:]), (1, 2, 3)):
            shared = mixed(level, gram[-size:], shared)
        wanted = math.log(mixed(grams[1], gram, shared)) - math.log(mixed(grams[0], gram, shared))
        assert table.of(np.array([int.from_bytes(gram, "big")], np.uint32))[0] == pytest.approx(wanted, abs=1e-5)


def test_every_label_reaches_its_text(spark):
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(50)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(10, 60)], "doc_id long, toxic int")
    found = sorted(tuple(r) for r in with_labels(docs, labels, "doc_id", 15).collect())
    assert found == [(k, f"text {k}", k % 2) for k in range(10, 50)]


def test_quality_rejects_noise_and_keeps_clean_texts(spark):
    rows = [(k, some_text(k), "en") for k in range(300)] + [(900, "#%&" * 80, "en"), (901, "QX!! ZK!! " * 40, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality.keep_good(docs, docs.where("doc_id < 200").select("doc_id")).collect()}
    assert not kept & {900, 901} and len(kept) >= 295


def bits_per_word(trusted, text):
    """Word pairs with Kneser-Ney smoothing, straight from the formula."""
    def pairs_of(body):
        words = (body or "").split()
        return list(zip(["<s>", *words], [*words, "</s>"]))

    pairs = Counter(p for body in trusted for p in pairs_of(body))
    contexts, total = Counter(b for _, b in pairs), Counter()
    for (a, _), n in pairs.items():
        total[a] += n

    def steps(counts):
        sizes = Counter(counts.values())
        return discounts(*[sizes[k] for k in (1, 2, 3, 4)])

    high, low = steps(pairs), steps(contexts)
    spare = sum(low[min(n, 3)] for n in contexts.values()) / len(pairs)
    left_over = Counter()
    for (a, _), n in pairs.items():
        left_over[a] += high[min(n, 3)] / total[a]

    def chance(a, b):
        lower = (contexts[b] - low[min(contexts[b], 3)]) / len(pairs) + spare / (len(contexts) + 1)
        n = pairs[a, b]
        return (n - high[min(n, 3)]) / total[a] + left_over[a] * lower if a in total else lower

    return -sum(math.log2(chance(*p)) for p in pairs_of(text)) / len(pairs_of(text))


@pytest.mark.parametrize("frequent", [1 << 20, 20, 0])
def test_perplexity_equals_the_formula_whatever_is_sent_or_joined(spark, odd_docs, frequent):
    trusted = [some_text(k) for k in range(40)] + [None, ""]
    model = quality.train(spark.createDataFrame([(t,) for t in trusted], "text string"))
    found = quality.perplexities(odd_docs, model, frequent=frequent).collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert {r.doc_id for r in found} == set(texts)
    for row in found:
        assert row.bits == pytest.approx(bits_per_word(trusted, texts[row.doc_id]))


def test_pairs_seen_once_are_known_to_the_quality_model(spark):
    trusted = [some_text(k) for k in range(40)] + ["violet harbour lantern"]
    model = quality.train(spark.createDataFrame([(t,) for t in trusted], "text string"))
    docs = spark.createDataFrame([(1, "violet harbour lantern", "en"), (2, "lantern violet harbour", "en")],
                                 "doc_id long, text string, lang string")
    bits = {r.doc_id: r.bits for r in quality.perplexities(docs, model).collect()}
    assert bits[1] < bits[2] - 1


def test_without_trusted_texts_or_documents_nothing_is_rejected(spark, odd_docs):
    nobody = odd_docs.where("false").select("doc_id")
    assert quality.keep_good(odd_docs, nobody).count() == odd_docs.count()
    assert quality.keep_good(odd_docs.where("false"), odd_docs.select("doc_id")).count() == 0


def test_fewest_edits_is_the_best_substring_distance():
    assert decontamination.fewest_edits("abcdef", "xxabcdefyy") == 0
    assert decontamination.fewest_edits("abcdef", "xxabXdefyy") == 1
    assert decontamination.fewest_edits("abcdef", "xxabdefyy") == 1
    assert decontamination.fewest_edits("abc", "") == 3


def test_leaks_are_found_edited_and_anywhere(spark):
    items = [(k, some_text(500 + k, 25)) for k in range(20)] + [(50, "too short"), (51, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    edited = items[3][1].split()
    edited[12] = "changed"
    rows = [(k, f"{some_text(k, k)} {items[k][1].upper()} {some_text(k + 50)}", [k]) for k in range(20)]
    rows += [(100, " ".join(edited), [3]), (101, some_text(77, 3000), []), (102, None, []), (103, "too short", [50])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, expected array<long>")
    leaks = decontamination.leak_finder(benchmark)
    assert all([x.item_id for x in r.leaks] == r.expected for r in docs.withColumn("leaks", leaks(F.col("text"))).collect())


def with_typos(text: str, share: float, seed: int) -> str:
    """A share of the characters replaced, doubled or left out at random places, as made-up typing errors."""
    rnd, chars = random.Random(seed), list(text)
    for k in rnd.sample(range(len(chars)), int(share * len(chars))):
        chars[k] = rnd.choice([rnd.choice("abcdefghijklmnopqrstuvwxyz"), chars[k] * 2, ""])
    return "".join(chars)


@pytest.mark.parametrize("share", [0.04, 0.08, 0.12, 0.19])
def test_copies_with_scattered_typos_are_found(share):
    items = [(k, some_text(500 + k, 15 + k % 40)) for k in range(100)]
    index = decontamination.ItemIndex(items, 0.2, 0.9)
    texts = [f"{some_text(k, 80)} {with_typos(text, share, k)} {some_text(k + 50, 30)}" for k, text in items]
    assert sum(k in [x["item_id"] for x in row] for k, row in enumerate(index.matches(texts))) >= 90


@pytest.mark.parametrize("apart", [5, 6])
@pytest.mark.parametrize("change", ["#", "", "#{}"])
def test_copies_with_evenly_spread_edits_are_found(apart, change):
    # Made-up errors: every fifth or sixth character replaced, left out, or with another before it.
    items = [(k, some_text(500 + k, 15 + k % 40)) for k in range(100)]
    index = decontamination.ItemIndex(items, 0.2, 0.9)
    copies = ["".join(change.format(c) if k % apart == apart - 1 else c for k, c in enumerate(text)) for _, text in items]
    # Where a blank is left out beside another edit, more than a fifth may have changed.
    within = [k for k, text in items if decontamination.fewest_edits(text, " ".join(copies[k].split())) <= 0.2 * len(text)]
    found = index.matches([f"{some_text(k, 80)} {copies[k]} {some_text(k + 50, 30)}" for k in within])
    assert len(within) >= 50 and sum(k in [x["item_id"] for x in row] for k, row in zip(within, found)) >= 0.9 * len(within)


def test_items_of_few_or_unspaced_words_are_found():
    # Made-up sentences.
    items = [(1, "窓の外では静かな川が石の橋の下を流れ、古い時計が七時を知らせた。"), (2, "red red red red red red blue blue"), (3, "Quixotry"),
             (4, " "), (5, None), (6, "川")]
    texts = [f"前置き。{items[0][1]}続き。", items[0][1].replace("静か", "賑や"), "so red red red red red red blue blue it was", "mere quixotri", "", None]
    found = decontamination.ItemIndex(items, 0.2, 0.9).matches(texts)
    assert [[(x["item_id"], x["edits"]) for x in row] for row in found] == [[(1, 0), (6, 0)], [(1, 2), (6, 0)], [(2, 0)], [(3, 1)], [], []]


def test_an_item_that_repeats_one_character_is_found():
    found = decontamination.ItemIndex([(1, "x" * 300), (2, "word " * 60)], 0.2, 0.9).matches(["x" * 400, "word " * 70, ""])
    assert [[x["item_id"] for x in row] for row in found] == [[1], [2], []]


def test_edits_side_by_side_equal_edits_one_by_one():
    pairs = [(some_text(k, 1 + k % 30), some_text(k + k % 3, k % 50)) for k in range(80)]
    each = decontamination.fewest_edits_each([a for a, _ in pairs], [b for _, b in pairs])
    assert each.tolist() == [decontamination.fewest_edits(*pair) for pair in pairs]


def test_archives_give_back_every_payload(spark, scratch_dir):
    rows = [(k, f"http://x/{k}", "same" if k % 3 else f"page {k} é") for k in range(40)] + [(50, None, None), (51, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_archive(pages, f"file://{scratch_dir}/archive")
    got = {r.record_id: r for r in warc.read_archive(index, f"file://{scratch_dir}/archive").collect()}
    assert len(got) == len(rows)
    for number, _, html in rows:
        last = max(i for i, _, h in rows if (h or "") == (html or ""))
        record = got[number]
        assert record.refers_to == (None if last == number else last)
        assert bytes(got[record.refers_to or number].payload).decode() == (html or "")
        assert record.payload_bytes == len((html or "").encode())


def test_main_text_of_layouts_and_odd_pages():
    model = html_text.ContentModel.fit(labelled_pages())
    page = ("<body><div class='nav'><a href=x>Home</a></div><div class='entry-content'><h1>A &amp; B</h1><p>One\n  two<p>Three"
            "<script>var p='</p>'</script></div><div id='comments'><p>Nonsense!</p></div><footer>Imprint</footer>")
    assert model.texts([page, None, "", "<article><p>cut <b", "<p" * 50]) == ["A & B\nOne two\nThree", "", "", "cut", ""]


def test_closed_pictures_and_formulas_keep_the_article():
    model = html_text.ContentModel.fit(labelled_pages())
    page = ('<body><article><h1>Title<svg class="i"/></h1><p>Energy <math><mi>E</mi><mo>=</mo><mi>m</mi></math> here.</p>'
            "<p>Next <math/>line<svg><text>label</text></svg>.</p></article></body>")
    assert model.texts([page]) == ["Title\nEnergy E=m here.\nNext line."]


def test_assigned_values_and_long_runs_are_candidates():
    # Made-up values; none of them opens anything.
    texts = {"password=hunter2": ["hunter2"], "secret: correcthorsebatterystaple, then": ["correcthorsebatterystaple"],
             'password="P@ssw0rd!2024#x"': ["P@ssw0rd!2024#x"], "id QWERTYUIOPASDFGHJKLZ end": ["QWERTYUIOPASDFGHJKLZ"],
             "{'api_key': 'a b', \"token\": \"c\"}": ["a b", "c"], "the key to it": [], "commit 0123456789abcdef": ["0123456789abcdef"]}
    describer = secrets.Describer(WORDS)
    assert {t: [t[start:end] for start, end, *_ in describer.findings(t)] for t in texts} == texts


def test_long_runs_of_names_take_little_time():
    describer = secrets.Describer(WORDS)
    begin = time.monotonic()
    for made_up in ("key", "key=", "key: ", "key='", 'key="\\"', "token-", "key \n"):
        describer.findings(made_up * (200_000 // len(made_up)))
    assert time.monotonic() - begin < 20


def test_common_words_are_counted_over_all_texts(spark):
    docs = spark.createDataFrame([("River stone river",), ("stone river a1b2c3 the été",), (None,), ("",), ("birch apple",)], "text string")
    assert secrets.common_words(docs, words=3) == ["river", "stone", "apple"]
    assert secrets.common_words(docs.limit(0)) == []


def test_secret_scanner_learns_from_labelled_findings(spark):
    # Made-up values in made-up sentences; none of them opens anything.
    def row(k):
        digest = hashlib.sha256(str(k).encode()).hexdigest()
        return (f"the river password={digest[:20]} stone", 1) if k % 2 else (f"the river commit {digest[:40]} stone", 0)
    scanner = secrets.SecretScanner(spark, WORDS).train(spark.createDataFrame([row(k) for k in range(300)], "text string, is_secret int"))
    docs = spark.createDataFrame([(k, *row(k)) for k in range(1000, 1040)] + [(1, None, 0), (2, "", 0)], "doc_id long, text string, y int")
    found = {r.doc_id: r.is_secret for r in scanner.scan(docs).collect()}
    assert found == {k: bool(k % 2) for k in range(1000, 1040)}
    assert os.path.isfile(tokenizer_file())


@pytest.fixture(scope="module")
def content_model():
    return html_text.ContentModel.fit(labelled_pages())


@pytest.mark.parametrize("page,text", [
    ("<html><body><p>Only a text here.</p></body></html>", "Only a text here."), ("<body>Plain text.</body>", "Plain text."),
    ("Just text", "Just text"), ("<section>In a section</section>", "In a section"), ("<div><div><p>Deep</p></div></div>", "Deep"),
    ("<body><nav><ul><li><a href=x>Home</a></li></ul></nav><p>Text.</p><footer>Imprint</footer></body>", "Text."),
    ('<article><h1 class="headline">A</h1><h2 id="head-office">B</h2><p id="share-price">C</p><p>D</p></article>', "A\nB\nC\nD"),
    ("<p title='a>b'>One</p><p class=\"x>Two</p>", "One\nTwo"), ("<p>a < b <a hre", "a < b")])
def test_pages_without_a_marked_article_keep_their_text(content_model, page, text):
    assert content_model.texts([page]) == [text]


@pytest.mark.parametrize("broken", ["<p", '<a "', "<p '\"", "</", "<!", "<script", "<p>"])
def test_broken_tags_take_linear_time(broken):
    import time
    started = time.process_time()
    html_text.Page(broken * (100_000 // len(broken)))
    assert time.process_time() - started < 2


def test_messages_give_the_exact_marginals_of_a_small_tree():
    from itertools import product
    rng = np.random.default_rng(4)
    forest = html_text.Forest([html_text.Page("<div>a<p class=ad>b</p><ul><li>c<li><a>d</a></ul></div><nav>e</nav>")])
    weights, pairs = rng.normal(size=html_text.FEATURES), rng.normal(size=(2, 2))
    own, size = forest.features @ weights, len(forest.parents)
    total, content, joint = 0.0, np.zeros(size), np.zeros((size, 2, 2))
    for states in product([0, 1], repeat=size):
        links = [(k, states[parent], states[k]) for k, parent in enumerate(forest.parents) if parent >= 0]
        weight = math.exp(own @ np.array(states) + sum(pairs[above, below] for _, above, below in links))
        total += weight
        content += weight * np.array(states)
        for k, above, below in links:
            joint[k, above, below] += weight
    likely, both = forest.marginals(weights, pairs)
    assert size == 7 and np.allclose(likely, content / total) and np.allclose(both, joint / total)
